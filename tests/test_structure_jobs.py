"""Compare each structure job with its brute-force reference on tables containing edge-case rows."""

import pytest

from ligandry.plans import describing, loading, screens, series
from tests.helpers import assert_matches_reference

JOBS = [
    loading.load_smiles_list,
    loading.merged_registry,
    loading.library_upsert,
    loading.atom_table,
    loading.bond_table,
    loading.structure_groups,
    loading.candidate_novelty,
    loading.supplier_scorecard,
    loading.supplier_overlap,
    describing.descriptor_table,
    describing.drug_like_filter,
    describing.descriptor_composition,
    describing.descriptor_logp_mr,
    describing.descriptor_hbond,
    describing.descriptor_tpsa,
    describing.descriptor_rotatable,
    describing.descriptor_rings,
    describing.descriptor_balaban,
    describing.descriptor_bertz,
    describing.fp_keys,
    series.assign_scaffolds,
    series.scaffold_analysis,
    series.scaffold_members,
    series.label_join,
    series.label_audit,
    series.lab_agreement,
    series.scaffold_activity,
    series.series_expansion,
    screens.key_screen,
    screens.scaffold_hops,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_brute_force(spark, data_dir, expected, job):
    expected_rows = list(getattr(expected, job.__name__)())
    assert expected_rows
    assert_matches_reference(job(spark, data_dir), expected_rows)


def test_rejects_are_quarantined_with_text_and_reason(
    spark, data_dir, expected, tmp_path
):
    rejects_df = loading.ingest_rejects(spark, data_dir, str(tmp_path))
    assert_matches_reference(rejects_df, expected.ingest_rejects(), ["reason"])
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert all(row.reason for row in quarantined_rows)
    reasons = {row.original_text: row.reason for row in quarantined_rows}
    assert reasons[None] == reasons[""] == "no structure text"
    assert reasons["C1CC\tbroken"] == "a ring is left open"


def test_report_includes_all_sections_and_top_scaffolds(
    spark, data_dir, expected, tmp_path
):
    metrics_df = describing.library_report(
        spark, data_dir, str(tmp_path), project="kinases"
    )
    assert_matches_reference(metrics_df, expected.library_report())
    report_text = (tmp_path / "kinases_report.txt").read_text()
    for substring in (
        "kinases",
        "UTC",
        "Overview",
        "numhdonors",
        "violations",
        "(no ring)",
        "c1ccccc1",
    ):
        assert substring in report_text


def test_dashboard_tables_are_written_under_the_project_name(
    spark, data_dir, expected, tmp_path
):
    panels_df = describing.dashboard_tables(
        spark, data_dir, str(tmp_path), project="kinases"
    )
    assert_matches_reference(panels_df, expected.dashboard_tables())
    points_df = spark.read.parquet(
        str(tmp_path / "kinases_dashboard" / "chemical_space")
    )
    assert_matches_reference(
        points_df, [row for row in expected.described if row["logp"] is not None]
    )
    assert dict(points_df.dtypes)["drug_like"] == "int"


def test_growth_estimates_are_close_to_exact_counts(spark, data_dir, expected):
    def get_month_start(row):
        return row["listed_at"].date().replace(day=1)

    dated_rows = [row for row in expected.compounds if row["listed_at"]]
    monthly_rows = loading.approx_library_growth(spark, data_dir).collect()
    assert sorted(row.month_start for row in monthly_rows) == sorted(
        set(map(get_month_start, dated_rows))
    )
    for month_start, n_entries, *estimates in monthly_rows:
        cumulative_rows = [
            row for row in dated_rows if get_month_start(row) <= month_start
        ]
        exact_counts = [
            len({row[key] for row in cumulative_rows}) for key in ("smiles", "scaffold")
        ]
        assert n_entries == len(cumulative_rows)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)
