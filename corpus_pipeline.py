"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve their
input columns, regardless of name. Every stage processes the full text and returns an empty table
for empty input. Rows with null or duplicate ids are evaluated individually on their own text.
Exact duplicate rows pass through until the near-duplicate stage, which keeps one copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.llm import bpe, decontamination, line_dedup, simhash, toxicity
from ligandry.llm.tables import pack_document, read_corpus, read_table, unpack_document
from ligandry.session import resolve_output_dir
from ligandry.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return unpack_document(
        model.scored(pack_document(docs, F.col("text"))).where("score < 0.5")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that are left with no words.

    ``n_chars`` is recomputed for shortened texts. Null and empty input texts are unchanged.
    """
    return line_dedup.drop_repeated_chunks(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an n-gram from a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check that it round-trips. Null texts have no tokens."""
    tokenizer = bpe.Tokenizer(spark, bpe.Vocabulary.read())
    return docs.withColumn("tokens", tokenizer.round_trip(F.col("text"))).selectExpr(
        "doc_id",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read."""
    output_dir = resolve_output_dir(spark, output, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        result = storage.write_table(
            stage(spark, docs, sf_dir), output_dir, f"{name}.parquet"
        )
        docs = read_corpus(spark, output_dir, name)
    return result
