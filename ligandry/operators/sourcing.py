"""Extract offers from supplier SDF catalogues and select the best one per candidate compound."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.functions.structure_text import data_fields
from ligandry.operators.decoding import decode_records
from ligandry.operators.skew import salted_join

STOCK_FIELD = "STOCK_MG"
CODE_FIELD = "ORDER_CODE"

RECORD_KEY = ("file_name", "file_path", "record_no")


def decode_catalogue(records: DataFrame) -> DataFrame:
    """Add ``error``, ``flat_smiles`` and ``fields``. Only rejected records keep ``record_text``."""
    return decode_records(records, "flat_smiles").withColumns(
        {
            "fields": F.expr(f"IF(error IS NULL, {data_fields('record_text')}, NULL)"),
            "record_text": F.expr("nvl2(error, record_text, NULL)"),
        }
    )


def explode_fields(catalogue: DataFrame) -> DataFrame:
    """Return one row per data field of each valid record, numbered from 1, keeping duplicates."""
    return catalogue.selectExpr(
        *RECORD_KEY, "posexplode(fields) AS (place, field)"
    ).selectExpr(*RECORD_KEY, "place + 1 AS field_no", "field.name", "field.value")


def extract_in_stock_offers(
    catalogue: DataFrame, stock_field: str = STOCK_FIELD, code_field: str = CODE_FIELD
) -> DataFrame:
    """Return valid records with positive integer stock, using the first of any duplicate fields."""

    def get_field_value(name: str) -> Column:
        return F.get(F.filter("fields", lambda field: field["name"] == name), 0)[
            "value"
        ]

    stock = F.regexp_extract(get_field_value(stock_field), r"\A[0-9]++\z", 0).try_cast(
        "bigint"
    )
    offer_columns = stock.alias("stock_mg"), get_field_value(code_field).alias(
        "order_code"
    )
    return catalogue.select(*RECORD_KEY, "flat_smiles", *offer_columns).where(
        "stock_mg > 0"
    )


def attach_best_offers(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Left-join the best offer to a materialized table of ``candidate_id`` and ``flat_smiles``.

    The best offer has the most stock, with ties broken by file and record order. ``n_offers`` is
    null for a candidate without a structure. Offers are aggregated per structure before the join.
    """
    offer_struct = f"struct({', '.join(RECORD_KEY)}, stock_mg, order_code)"
    best_offers = offers.groupBy("flat_smiles").agg(
        F.count("*").alias("n_offers"),
        F.expr(f"min(struct(-stock_mg, {offer_struct} AS details)).details AS best"),
    )
    return salted_join(
        candidates, best_offers, ["flat_smiles"], "candidate_id", "left"
    ).selectExpr(
        *candidates.columns,
        "nvl2(flat_smiles, zeroifnull(n_offers), NULL) AS n_offers",
        "best.*",
    )
