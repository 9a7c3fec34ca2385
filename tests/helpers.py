"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from numbers import Real
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ligandry.sources.storage import create_small_dataframe
from tests.brute_force.structures import Structure, from_smiles


def make_utc_datetime(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=UTC)


def make_table_like(template: pa.Table, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(template.column_names, row)) for row in rows]
    return pa.Table.from_pylist(records, template.schema)


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_entries_df(spark: SparkSession, smiles: Iterable[str]) -> DataFrame:
    return create_small_dataframe(
        spark, list(enumerate(smiles)), "source_pos bigint, input_smiles string"
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding."""

    def sort_key(row):
        return [
            (round(v, 7), "") if isinstance(v, Real) else (math.inf, str(v))
            for v in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, Real):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(
        actual if isinstance(actual, list) else rows_of(actual), key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(values_match, a, e))
    ]
    assert not mismatches[:3]
    assert list(map(len, actual)) == list(map(len, expected))


def assert_matches_reference(
    result, expected: Iterable[dict], ignored_columns: Iterable[str] = ()
) -> None:
    """Assert that the result matches the brute-force reference rows.

    Structures are compared by ``Structure.identity`` rather than by SMILES string.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = table.drop_columns(list(ignored_columns)).to_pydict()
    for name in columns.keys() & {"smiles", "scaffold"}:
        smiles = columns[name]
        columns[name] = [
            (from_smiles(s) if s else Structure([], {})).identity for s in smiles
        ]
        assert len(set(smiles)) == len(
            set(columns[name])
        ), "one structure has two spellings"
    assert_same_rows(
        list(zip(*columns.values())), [[row[c] for c in columns] for row in expected]
    )


def r_squared(rows) -> float:
    mean = sum(row["activity"] for row in rows) / len(rows)
    sum_squared_errors = sum((row["activity"] - row["prediction"]) ** 2 for row in rows)
    return 1 - sum_squared_errors / sum((row["activity"] - mean) ** 2 for row in rows)
