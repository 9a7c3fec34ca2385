"""Tests for report write failures and the command-line interface."""

import math
import shutil
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from ligandry import command_line
from ligandry.models.forest import ForestSettings
from ligandry.plans import describing
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import rows_of
from tests.odd_rows import ASPIRIN, CAFFEINE, IBUPROFEN, PARACETAMOL, make_sdf_record

DRUGS = [
    ASPIRIN,
    CAFFEINE,
    IBUPROFEN,
    PARACETAMOL,
    "CCO",
    "c1ccccc1",
    "CCCCO",
    "CC(=O)O",
    "CCN",
]


def test_report_write_error_fails_job(spark, data_dir, tmp_path):
    (tmp_path / "taken.txt").mkdir()
    with pytest.raises(Py4JJavaError):
        describing.library_report(spark, data_dir, str(tmp_path), file_name="taken.txt")


def test_cli_passes_options_to_job(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "bins")
    command_line.main(
        ["molwt_histogram", data_dir, "--n-bins", "12", "--save-as", output_path]
    )
    assert spark.read.parquet(output_path).count() == 12
    assert "virtual_screen" in command_line.build_parser().format_help()
