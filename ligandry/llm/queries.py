"""Queries that apply each corpus operator to a full table with production settings.

Each result has one narrow row per document, page, vector or word. Long values are replaced with
digests so that two runs, or two versions of a corpus, can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    line_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    spans,
    spelling_variants,
    token_alignment,
    toxicity,
    warc,
)
from ligandry.llm.labelled import is_held_out
from ligandry.llm.subword_models import read_model
from ligandry.llm.tables import read_corpus, read_table
from ligandry.session import resolve_output_dir


def _span_report(
    rows: DataFrame, column: str, kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    spans_col = F.col(column)
    return rows.select(
        "doc_id",
        *[
            F.size(spans.filter_by_kind(spans_col, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(spans.listed(spans.filter_by_kind(spans_col, *kinds)), 256).alias(
            "base_sha256"
        ),
        spans.listed(spans_col).alias("spans"),
        *extra_cols,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, with counts and a digest of the three generic kinds."""
    annotated = secret_scan.find_secrets(read_corpus(spark, data_dir))
    return _span_report(
        annotated, "secrets", [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the passages that occur earlier in the corpus."""
    deduplicated = line_dedup.remove_repeated_chunks(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines_removed", "n_paragraph_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data, with counts and a digest of the four core kinds."""
    annotated = personal_data.find_personal_data(read_corpus(spark, data_dir))
    core_kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]
    return _span_report(
        annotated, "personal_data", core_kinds, F.expr("personal_data.score AS scores")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams that also occur in benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(
        read_corpus(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, then read them back and report each record."""
    output_dir = resolve_output_dir(spark, output, "archives")
    manifest = warc.write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, bpe.Vocabulary.read(rank_file))
    encoded = read_corpus(spark, data_dir).withColumn(
        "tokens", tokenizer.round_trip(F.col("text"))
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text and site.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path. Labels in the
    20% holdout set are not used.
    """
    documents = read_corpus(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    classifier = quality_classifier.DocumentClassifier.fit(documents, labels)
    scored = quality_classifier.score_with_site_priors(
        documents, classifier, F.col("source"), F.col("lang")
    )
    return scored.withColumn("kept", F.expr("score >= 0.5"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    return simhash.near_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by rule-based quality, always rejecting short or repetitive ones."""
    scored, _ = quality_rules.score_with_weak_supervision(read_corpus(spark, data_dir))
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return scored.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND quality >= 0.5 AS kept",
        "quality",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    documents = read_corpus(spark, data_dir)
    scored = toxicity.fit(documents, read_table(spark, data_dir, "labels")).scored(
        documents
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    a: str = "byte_bpe_50k.json",
    b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align two tokenizers' output for each document and report how typical its alignments are."""

    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligner = token_alignment.Aligner(
        read_model(a, tokenizer_dir), read_model(b, tokenizer_dir)
    )
    documents = read_table(spark, data_dir, "documents")
    aligned = token_alignment.align_corpus(documents, aligner, digest)
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.95) and the lowest id in its component."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the corpus to its much more frequent canonical spelling."""
    occurrences = spelling_variants.word_occurrences(read_corpus(spark, data_dir))
    return spelling_variants.group_variants(occurrences)
