import pyarrow as pa
import pytest

import corpus_pipeline
from tests.helpers import rows_of, write_tables
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text


def write_corpus(folder, rows, labels, benchmark_items):
    def make_table(records, **columns):
        return pa.Table.from_pylist(
            [dict(zip(columns, r)) for r in records], pa.schema(columns)
        )

    extra_columns = dict.fromkeys(
        ["n_lines_removed", *CONFLICTING_COLUMNS], pa.string()
    )
    rows = [(doc_id, text, text and len(text) or 0) for doc_id, text in rows]
    tables = {
        "documents": make_table(
            rows,
            doc_id=pa.int64(),
            text=pa.string(),
            n_chars=pa.int64(),
            **extra_columns,
        ),
        "labels": make_table(labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": make_table(benchmark_items, item_id=pa.int64(), text=pa.string()),
    }
    return write_tables(folder, tables)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The toxic word and the benchmark item are synthetic.
    texts = {n: generate_text(n, 90) + " blargost" * (n % 8 == 0) for n in range(200)}
    labels = [(n, int(n % 8 == 0)) for n in range(160)]
    passage = "\n".join(generate_text(n, 8) for n in range(300, 308))
    benchmark_text = generate_text(400, 12)
    texts |= {201: f"first\n{passage}", 202: f"{passage}\nsecond", 203: texts[1]}
    texts |= {
        204: generate_text(500, 30_000),
        205: generate_text(500, 30_000) + " more",
    }
    texts |= {
        206: f"{generate_text(401, 40)} {benchmark_text.upper()}",
        207: None,
        208: "",
    }
    rows = [*texts.items(), (2, texts[2]), (None, generate_text(600, 20))]
    data_dir = write_corpus(tmp_path / "tables", rows, labels, [(1, benchmark_text)])

    result_df = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path / "out"))

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = [list(range(0, 200, 8)), [203], [2, 205, 208], [206]]
    for (stage_name, _), expected_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        output_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}.parquet")
        removed_df = input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        assert output_df.schema == input_df.schema
        assert sorted(doc_id for (doc_id,) in rows_of(removed_df)) == expected_ids
        input_df = output_df
    changed_rows = [row for row in rows_of(output_df) if row[:2] not in rows]
    assert [row[:3] for row in changed_rows] == [(202, "second", 6)]
    assert (
        result_df.where("round_trips AND n_tokens = size(token_ids)").count()
        == output_df.count()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_tables(spark, tmp_path, stage):
    data_dir = write_corpus(tmp_path, [], [], [])
    assert stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).isEmpty()
