import os
from itertools import chain, cycle
from math import inf, nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ligandry.session import build_session
from ligandry.sources.tables import SCHEMAS
from tests import odd_rows
from tests.brute_force.library import ReferenceLibrary
from tests.helpers import make_utc_datetime, make_table_like, write_tables

FIRST_EDGE_CASE_ID = 10**12


@pytest.fixture(scope="session")
def spark():
    """A small local session, set to a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Path to a dataset with enough labelled compounds to measure model accuracy or search recall."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tables(data_root) -> dict[str, pa.Table]:
    """The smallest sample tables, extended with synthetic edge-case rows."""
    samples = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in SCHEMAS
    }
    texts = [
        *chain(*odd_rows.EQUIVALENT_SMILES),
        *odd_rows.OTHER_STRUCTURES,
        *odd_rows.INVALID_SMILES,
    ]
    suppliers = cycle(["a", "B", None, "é", ""])
    labs = cycle(["lab1", None, "lab2"])
    timestamps = cycle(
        [
            make_utc_datetime(3, 31, 23),
            None,
            make_utc_datetime(1, 1),
            make_utc_datetime(4, 1),
        ]
    )
    activity_values = cycle([7.0, 5.5, nan, 6.25, None, 8.0, inf])
    boundary_descriptors = (
        500.0,
        5.0,
        5,
        10,
        140.0,
        10,
        1,
        1,
        3,
        0.5,
        30,
        2,
        90.0,
        2.0,
        700.0,
    )
    lead_like_descriptors = (
        350.0,
        3.5,
        3,
        6,
        90.0,
        7,
        1,
        1,
        3,
        0.0,
        30,
        2,
        90.0,
        2.0,
        700.0,
    )
    invalid_descriptors = (
        inf,
        -0.25,
        None,
        11,
        nan,
        11,
        0,
        0,
        0,
        -inf,
        None,
        0,
        nan,
        None,
        -inf,
    )
    edge_case_rows = {
        "smiles_list": [
            (t, next(suppliers), None, next(timestamps)) for t in texts + ["CCO"] * 300
        ],
        "smiles_lines": [
            ("Odd 100%+é.smi", "a", line) for line in odd_rows.SMILES_FILE_LINES
        ],
        "sdf_records": [
            ("Odd 100%+é.sdf", "a", record) for record in odd_rows.SDF_RECORDS
        ],
        "candidates": [
            (text, next(timestamps)) for text in [*texts[::3], "OB(O)C", "C1CSSSS1"]
        ],
        "activities": [
            (text, next(activity_values), next(labs), next(timestamps))
            for text in texts
        ],
        "screen_queries": [(None, "OCC"), ("ions", "[K+]"), ("stereo", "C[C@H](N)O")],
        "library_changes": [
            (FIRST_EDGE_CASE_ID, "withdraw", "C(", None, make_utc_datetime(6, 2)),
            (FIRST_EDGE_CASE_ID, "put", "CCN", "late", make_utc_datetime(6, 1)),
            (FIRST_EDGE_CASE_ID + 1, "withdraw", None, None, make_utc_datetime(6, 1)),
            (FIRST_EDGE_CASE_ID + 1, "put", " OB(O)C ", None, make_utc_datetime(6, 1)),
            (FIRST_EDGE_CASE_ID + 1, "put", "C1CC", "a", make_utc_datetime(7, 1)),
            (FIRST_EDGE_CASE_ID + 2, "PUT", "CCC", "a", make_utc_datetime(7, 1)),
            (FIRST_EDGE_CASE_ID + 2, None, "CCC", "a", make_utc_datetime(7, 1)),
            (-5, "withdraw", None, None, make_utc_datetime(7, 1)),
            (-6, "put", "CCCl", "a", make_utc_datetime(7, 1)),
        ],
        "external_descriptors": [
            (
                "at limits",
                "sub",
                *boundary_descriptors,
                7.0,
                make_utc_datetime(3, 31, 23),
            ),
            ("lead-like", "sub", *lead_like_descriptors, 5.0, make_utc_datetime(4, 1)),
            (None, None, *invalid_descriptors, inf, None),
            ("empty", "alone", *[None] * 15, nan, make_utc_datetime(12, 31, 23)),
        ],
        "external_fingerprints": [
            ("ext_2048", [9, 8, 7, 6, 5, 4, 3, 2, 1, 0, 0, None]),
            ("ext_2048", [0, 1, 2, 3, 4, 5, 6]),
            ("ext_1024", [0, 1, 2, 3, 4, 5, 6]),
            ("ext_2048", [None]),
            ("ext_2048", None),
            ("ext_2048", [0, 1, 2]),
            ("ext_2048", [2, 1, 0]),
        ],
        "external_queries": [
            (None, "ext_2048", [None, *range(10), 3]),
            ("other", "none", [1]),
        ],
        "key_patterns": [
            (["Li"], [], 0),
            (["C", "C"], ["any", "any"], 1),
            (["*"] * 10, ["any"] * 10, 1),
            (["C"] * 9, ["single"] * 8, 2),
        ],
    }
    for name, rows in edge_case_rows.items():
        edge_case_table = make_table_like(
            samples[name], [(n, *row) for n, row in enumerate(rows, FIRST_EDGE_CASE_ID)]
        )
        n_copies = (
            2
            if name in ("activities", "library_changes", "external_fingerprints")
            else 1
        )
        samples[name] = pa.concat_tables(
            [edge_case_table, samples[name], edge_case_table][: 1 + n_copies]
        )
    return samples


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def expected(data_dir) -> ReferenceLibrary:
    return ReferenceLibrary(data_dir)


@pytest.fixture(scope="session")
def database(tables):
    """An in-process DuckDB connection with the tables registered as views."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        yield connection
