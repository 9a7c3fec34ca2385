"""A persisted compound library that accepts out-of-order inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession

from ligandry.operators.descriptors import DescriptorCalculator
from ligandry.session import materialize, repartition_for_compute
from ligandry.sources.keyed_table import KeyedTable

_ENTRY_COLUMNS = ["source_pos", "input_smiles", "supplier"]


class StoredLibrary:
    """Keeps the latest change per ``source_pos``, ordered by ``changed_at`` and then ``change_id``.

    A withdrawal is stored as a tombstone without descriptors, so a late-arriving older change
    cannot restore the entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        describer: DescriptorCalculator | None = None,
    ):
        self.table = KeyedTable(
            spark, path, ["source_pos"], ("changed_at", "change_id")
        )
        self._describer = describer or DescriptorCalculator(columns=())

    def start_from(self, entries: DataFrame) -> None:
        """Overwrite the table with the valid entries and their descriptors."""
        compounds = self._describer.describe(entries.select(_ENTRY_COLUMNS))
        null_change_columns = [
            "bigint(NULL) AS change_id",
            "timestamp(NULL) AS changed_at",
        ]
        self.table.replace(
            compounds.selectExpr("*", *null_change_columns, "false AS withdrawn")
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Upsert the valid changes and return the invalid ones, with a ``reason``, for quarantine."""
        deduplicated = repartition_for_compute(changes.distinct())
        smiles_expr = "IF(change_kind = 'put', input_smiles, NULL)"
        reason = """CASE change_kind WHEN 'withdraw' THEN NULL WHEN 'put' THEN error
            ELSE 'unknown kind of change' END AS reason"""
        with_descriptors = self._describer.describe_all(deduplicated, text=smiles_expr)
        validated = materialize(with_descriptors.selectExpr("*", reason))
        self.table.upsert(
            validated.where("reason IS NULL").selectExpr(
                *_ENTRY_COLUMNS,
                *self._describer.columns,
                *["change_id", "changed_at", "change_kind = 'withdraw' AS withdrawn"],
            )
        )
        return validated.where("reason IS NOT NULL").select(*changes.columns, "reason")

    def entries(self) -> DataFrame:
        return self.table.read().where("NOT withdrawn").drop("withdrawn")
