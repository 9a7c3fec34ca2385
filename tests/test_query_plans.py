"""Tests for the physical plan properties that determine how jobs scale to large tables."""

from unittest.mock import Mock, patch

import pytest

from ligandry import session
from ligandry.operators import screening, similarity_joins
from ligandry.operators.descriptors import DescriptorCalculator
from ligandry.operators.fingerprints import Fingerprinter, normalise_fingerprints
from ligandry.plans import inputs, modelling, profiles
from ligandry.sources.tables import read_table
from tests.helpers import get_query_plan, settings


def test_descriptor_calculation_decodes_once_without_shuffle(spark, data_dir):
    plan = get_query_plan(
        DescriptorCalculator().describe(
            read_table(spark, data_dir, "smiles_list"), "smiles"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("kind", ["circular", "path"])
def test_hashed_fingerprints_never_shuffle(spark, data_dir, kind):
    entries_df = read_table(spark, data_dir, "smiles_list")
    plan = get_query_plan(Fingerprinter(kind).fingerprint(entries_df, "source_pos"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<source_pos:bigint,input_smiles:string>" in plan


def test_pattern_matches_are_aggregated_before_any_shuffle(spark, data_dir):
    entries_df = read_table(spark, data_dir, "smiles_list")
    plan = get_query_plan(Fingerprinter("maccs").fingerprint(entries_df, "source_pos"))
    first_stage = plan[plan.rindex("Exchange hashpartitioning") :]
    assert first_stage.index("partial_") < first_stage.index("Generate")
    assert first_stage.count("Generate") == plan.count("Generate")
    assert first_stage.count("ArrowEvalPython") == plan.count("ArrowEvalPython") == 1


def test_screen_computes_sketches_once_and_shuffles_only_hits(spark, data_dir):
    library_df = normalise_fingerprints(
        read_table(spark, data_dir, "external_fingerprints")
    )
    queries_df = normalise_fingerprints(read_table(spark, data_dir, "external_queries"))
    plan = get_query_plan(screening.top_hits(screening.screen(library_df, queries_df)))
    assert plan.count("ArrowEvalPython") == plan.count("array_intersect") == 1
    assert "Exchange hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]
    assert "row_number(), 100, Partial" in plan


def test_self_join_uses_equi_join(spark, data_dir):
    """Candidate pairs are materialized first, so the plan that produces them is checked too."""
    with patch.object(
        similarity_joins, "materialize", wraps=similarity_joins.materialize
    ) as materialize_spy:
        pairs_df = similarity_joins.find_similar_pairs(
            inputs.read_collection_fingerprints(spark, data_dir), 0.7
        )
    plan = get_query_plan(materialize_spy.call_args.args[0]) + get_query_plan(pairs_df)
    assert "SortMergeJoin [tile" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_summaries_prune_unused_columns(spark, data_dir):
    plan = get_query_plan(profiles.violation_distribution(spark, data_dir))
    assert "struct<molwt:double,logp:double,numhdonors:int,numhacceptors:int>" in plan


def test_training_split_is_assigned_without_shuffle(spark, data_dir):
    plan = get_query_plan(modelling.training_split(spark, data_dir))
    assert "Exchange" not in plan and "PushedFilters: [IsNotNull(" in plan


def test_output_dir_defaults_to_checkpoint_subdirectory(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert session.resolve_output_dir(spark, None, "job").startswith(
            f"{tmp_path}/job-"
        )


def test_cluster_session_never_falls_back_to_local_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
