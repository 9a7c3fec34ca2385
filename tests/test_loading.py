"""Tests for the load entry point, the file readers and the stored library."""

import gzip
import json
import logging

import pyarrow.parquet as pq
import pytest

from ligandry.operators.changes import StoredLibrary
from ligandry.operators.decoding import decode_records, decode_smiles
from ligandry.operators.descriptors import DescriptorCalculator
from ligandry.plans import describing, loading
from ligandry.sources.keyed_table import KeyedTable
from ligandry.sources.storage import create_small_dataframe
from ligandry.sources.tables import SCHEMAS
from tests import odd_rows
from tests.brute_force.library import group_rows
from tests.helpers import (
    assert_matches_reference,
    assert_same_rows,
    make_utc_datetime,
    settings,
)


def override_split_size(spark, n_bytes: int):
    """Force Spark to read files in many input splits, as it does for very large files."""
    overrides = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.files.maxPartitionNum": 6,
    }
    return settings(spark, overrides)


def write_files(folder, rows, format_row) -> str:
    folder.mkdir()
    for file_name, file_rows in group_rows(rows, "file_name").items():
        (folder / file_name).write_bytes("".join(map(format_row, file_rows)).encode())
    return str(folder)


def test_smiles_files_preserve_order_across_splits(spark, expected, tmp_path):
    input_dir = write_files(
        tmp_path / "in", expected.lines, lambda row: row["line_text"] + "\n"
    )
    with override_split_size(spark, 97):
        loaded_df = loading.load_smiles_folder(spark, input_dir, str(tmp_path / "out"))
    assert_matches_reference(loaded_df, expected.load_smiles_files())
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert len(rejects) == sum(not row["structure"] for row in expected.lines)
    assert {row.line_no for row in rejects if row.file_name.startswith("Odd")} == {
        1,
        3,
        5,
        14,
    }


@pytest.mark.parametrize("closing", ["$$$$\n", "$$$$\r\n"])
def test_sdf_files_preserve_order_across_splits(spark, expected, tmp_path, closing):
    input_dir = write_files(
        tmp_path / "in", expected.records, lambda r: r["record_text"] + closing
    )
    with override_split_size(spark, 611):
        loaded_df = loading.load_sdf_folder(spark, input_dir, str(tmp_path / "out"))
    assert_matches_reference(loaded_df, expected.load_sdf_files())
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert len(rejects) == sum(not row["structure"] for row in expected.records)
    record_numbers = {
        row.record_no for row in rejects if row.file_name.startswith("Odd")
    }
    assert record_numbers == {5, 11, 12, 13, 14, 15, 16, 18}


def test_extended_notation_is_parsed_or_rejected_with_reason(spark):
    smiles = [
        "[Cu+2].[O-]S([O-])(=O)=O",
        "C[S@](=O)CC",
        "[CH3:1]O",
        "[2H]C",
        "[H][H]",
        "*C",
    ]
    entries_df = create_small_dataframe(
        spark, [(text,) for text in smiles], "input_smiles string"
    )
    errors = [row.error for row in decode_smiles(entries_df).collect()]
    assert errors[:3] == [None] * 3 and all(errors[3:])
    benzene = odd_rows.make_sdf_record(
        "", "C C C C C C", [(n, n % 6 + 1, 4) for n in range(1, 7)]
    )
    records = [(benzene,), (benzene.replace("V2000", "V3000"),), (None,)]
    decoded_df = decode_records(
        create_small_dataframe(spark, records, "record_text string"), "smiles"
    )
    outcomes = [row.smiles or row.error for row in decoded_df.collect()]
    assert outcomes == [
        "c1ccccc1",
        "V3000 records are not supported",
        "no structure text",
    ]


def test_applying_changes_is_idempotent_and_leaves_no_stale_descriptors(
    spark, tmp_path
):
    library = StoredLibrary(
        spark, str(tmp_path), DescriptorCalculator(columns=["molwt"])
    )
    entries = [(1, "C", "a"), (2, "CC", "a"), (3, "C(", "a")]
    library.start_from(create_small_dataframe(spark, entries, SCHEMAS["smiles_list"]))
    rows = [
        (1, 1, "put", "O", None),
        (2, 2, "withdraw", None, None),
        (3, 1, "hold", "N", "b"),
    ]
    changes_df = create_small_dataframe(
        spark,
        [(*row, make_utc_datetime(1, 1)) for row in rows],
        SCHEMAS["library_changes"],
    )
    for _ in range(2):
        quarantined_df = library.apply(changes_df).select("change_id", "reason")
        assert_same_rows(quarantined_df, [(3, "unknown kind of change")])
        molwt_df = library.table.read().select("source_pos", "molwt")
        assert_same_rows(molwt_df, [(1, 18.015), (2, None)])
    assert_same_rows(
        library.entries().select("input_smiles", "supplier"), [("O", None)]
    )


def test_keyed_table_compacts_and_ignores_uncommitted_writes(spark, tmp_path):
    schema = "id int, value string"
    table = KeyedTable(
        spark, str(tmp_path), ["id"], schema=schema, max_change_folders=2
    )
    assert table.read().isEmpty() and not table.is_written()
    for rows in [(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d")], [(1, "lost")]:
        table.upsert(create_small_dataframe(spark, rows, schema))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert len(list(tmp_path.glob("*-merged"))) == 1
    assert_same_rows(table.read(), [(1, "d"), (2, "b"), (3, "c")])


def test_keyed_table_rewrites_only_changed_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], n_buckets=8)
    table.replace(spark.range(100).selectExpr("id", "'old' AS value"))
    for key in 7, 100:
        table.upsert(spark.range(key, key + 1).selectExpr("id", "'new' AS value"))
        table.compact()
        assert len(list(max(tmp_path.iterdir()).glob("bucket*"))) == 1
    assert_same_rows(
        table.read(), [(n, "new" if n in (7, 100) else "old") for n in range(101)]
    )
    assert [name[-9:] for name in table.superseded_folders()] == [
        "4-changes",
        "2-changes",
    ]
    with pytest.raises(ValueError, match="buckets"):
        KeyedTable(spark, str(tmp_path), ["id"], n_buckets=4).read()


@pytest.mark.parametrize(
    "job", [describing.descriptor_table, describing.drug_like_filter]
)
def test_job_logs_output_path_for_rejects(spark, data_dir, expected, caplog, job):
    caplog.set_level(logging.INFO, "ligandry")
    job(spark, data_dir)
    output_dir = [
        record.args[1] for record in caplog.records if record.msg.startswith("Writing")
    ][-1]
    n_invalid = len(expected.entries) - len(expected.compounds)
    assert spark.read.parquet(f"{output_dir}/rejects").count() == n_invalid
