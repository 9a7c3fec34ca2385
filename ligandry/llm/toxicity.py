"""Score toxicity with a weighted lexicon learned from labelled documents.

A text's match density is the total weight of its lexicon matches per word. Terms, weights and
exception phrases are learned from aggregated counts over the training examples. Scoring is a
single pass with no shuffle and depends only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ligandry.functions.sql import double, let
from ligandry.llm import words
from ligandry.llm.labelled import sample_training_examples
from ligandry.llm.lexicon import STEM_WILDCARD, Lexicon, fold, readings
from ligandry.operators.skew import Lookup
from ligandry.session import materialize

# Added to every word count so that a single match cannot dominate the score of a short text.
SMOOTHING_WORDS = 100
DEFAULT_THRESHOLD = 0.005

# The whole lexicon is broadcast, so fitting fails if its terms or phrases exceed this size.
MAX_LEXICON_BYTES = 64 << 20

_MIN_STEM_LENGTH = 4
_MAX_STEM_LENGTH = 12
_MIN_RATE_RATIO = 10
_MIN_LOG_LIKELIHOOD_RATIO = 6
_MIN_BENIGN_USES = 3
_N_MINHASHES = 8

_MATCHES_SCHEMA = (
    "n_words bigint, hits array<struct<weight: double, phrases: array<string>>>"
)
_HIT_TYPE = pa.struct({"weight": pa.float64(), "phrases": pa.list_(pa.string())})


def _fold_texts(texts: pa.StringArray) -> pa.Array:
    return pa.array(map(fold, texts.to_pylist()), pa.string())


def _matches(text: Column, lexicon: Lexicon) -> Column:
    broadcast_lexicon = SparkSession.active().sparkContext.broadcast(lexicon)

    def match_texts(texts: pa.StringArray) -> pa.Array:
        rows = [
            (
                text.count(" ") + bool(text),
                broadcast_lexicon.value.hits(text, *variants),
            )
            for text, *variants in map(readings, texts.to_pylist())
        ]
        return pa.array(
            rows, pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})
        )

    return words.apply_text_udf(match_texts, text, _MATCHES_SCHEMA)


def _match_density(matches: Column) -> Column:
    weight = F.aggregate(matches.hits.weight, F.lit(0.0), lambda acc, x: acc + x)
    return weight / (matches.n_words + SMOOTHING_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its decision threshold, the match density where both classes are equally likely."""

    lexicon: Lexicon
    threshold: float = DEFAULT_THRESHOLD

    def scored(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1, where 0.5 corresponds to the threshold.

        Returns one row per input row, scored on its full text, even if its id is null or duplicated.
        Null or empty text scores 0. An existing ``score`` column is overwritten; other columns pass
        through and do not affect the score. Empty input produces empty output.
        """
        matched = documents.withColumn("score", _matches(F.col("text"), self.lexicon))
        odds = (_match_density(F.col("score")) / self.threshold) ** 2
        return matched.withColumn("score", 1 - 1 / (1 + odds))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_per_class: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic), excluding the 20% holdout set.

    Samples at most ``max_per_class`` documents per class. The lexicon contains every term and
    exception phrase supported by the sample, plus the given ``exceptions``. If either class has no
    examples, the lexicon is empty and every text scores 0.
    """
    examples = sample_training_examples(documents, labels, "toxic", max_per_class)
    folded = words.apply_text_udf(_fold_texts, F.col("text"), "string")
    examples = _drop_near_duplicate_examples(
        materialize(examples.withColumn("text", folded).distinct())
    )
    weights = _learn_term_weights(examples)
    benign_phrases = _find_benign_phrases(examples, Lexicon(weights))
    lexicon = Lexicon(weights, (*exceptions, *benign_phrases))
    return ToxicityModel(lexicon, _fit_threshold(examples, lexicon))


def _collect_entries(entries: DataFrame) -> list[Row]:
    lookup = Lookup.store(entries)
    if lookup.n_bytes > MAX_LEXICON_BYTES:
        raise ValueError(
            f"The lexicon would take {lookup.n_bytes} bytes; lower max_per_class"
        )
    return sorted(lookup.rows.collect())


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would otherwise make all their words look predictive of the label.

    An example is dropped if over a third of its word 5-gram MinHashes are assigned to other examples.
    """
    shingles = """transform(slice(words, 1, greatest(size(words) - 4, 1)),
        (word, i) -> xxhash64(slice(words, i + 1, 5)))"""
    min_per_bin = f"""transform(sequence(0, {_N_MINHASHES - 1}),
        bin -> array_min(filter(shingles, h -> pmod(h, {_N_MINHASHES}) = bin)))"""
    signatures = let(
        "shingles", let("words", "split(text, ' ')", shingles), min_per_bin
    )
    keyed = examples.withColumn("key", F.xxhash64("text", "label"))
    representatives = (
        keyed.selectExpr("key", "label", f"array_compact({signatures}) AS signatures")
        .selectExpr(
            "*", "size(signatures) AS n", "explode_outer(signatures) AS signature"
        )
        .groupBy("label", "signature")
        .agg(F.expr("min(key) AS key"), F.expr("min_by(n, key) AS n"))
        .groupBy("key", "n")
        .count()
        .where("3 * count >= 2 * n")
    )
    return (
        Lookup.store(representatives.select("key"))
        .join_to(keyed, ["key"], "semi")
        .drop("key")
    )


def _learn_term_weights(examples: DataFrame) -> dict[str, float]:
    """Return weights for the words and stems significantly overrepresented in toxic examples.

    A weight is the squared toxic fraction of a term's occurrences, smoothed with benign pseudocounts.
    """
    count_aggs = [F.expr("sum(n_toxic) AS n_toxic"), F.expr("sum(n_clean) AS n_clean")]
    word_exprs = [
        "explode(array_distinct(split(text, ' '))) AS word",
        "label AS n_toxic",
    ]
    word_counts = examples.selectExpr(*word_exprs, "1 - label AS n_clean").where(
        "word != ''"
    )
    word_counts = materialize(word_counts.groupBy("word").agg(*count_aggs))
    total_toxic, total_clean = word_counts.agg(*count_aggs).first()
    if not (total_toxic and total_clean):
        return {}

    def llr_term(count_col: str, class_total: int) -> str:
        expected = (
            f"(n_toxic + n_clean) * {double(class_total / (total_toxic + total_clean))}"
        )
        return f"IF({count_col} = 0, 0, {count_col} * ln({count_col} / ({expected})))"

    stems = f"""transform(filter(sequence({_MIN_STEM_LENGTH}, {_MAX_STEM_LENGTH}), n -> n <= length(word)),
        n -> concat(left(word, n), '{STEM_WILDCARD}'))"""
    min_odds = double(_MIN_RATE_RATIO * total_toxic / total_clean)
    llr = f"{llr_term('n_toxic', total_toxic)} + {llr_term('n_clean', total_clean)}"
    terms = (
        word_counts.selectExpr(
            f"explode(array_append({stems}, word)) AS term", "n_toxic", "n_clean"
        )
        .groupBy("term")
        .agg(*count_aggs)
        .where(f"n_toxic >= {min_odds} * (n_clean + 0.5D)")
        .where(f"{llr} >= {_MIN_LOG_LIKELIHOOD_RATIO}")
        .selectExpr(
            "term", f"pow(n_toxic / (n_toxic + n_clean + {_MIN_BENIGN_USES}), 2)"
        )
    )
    return dict(_collect_entries(terms))


def _find_benign_phrases(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    """Find phrases (a match plus an adjacent word) seen in several clean examples but no toxic ones."""
    phrases = (
        examples.select("label", _matches(F.col("text"), lexicon).alias("found"))
        .selectExpr(
            "label", "explode(array_distinct(flatten(found.hits.phrases))) AS phrase"
        )
        .groupBy("phrase")
        .agg(F.expr("count(*) AS n_uses"), F.expr("max(label) AS is_toxic"))
        .where(
            f"is_toxic = 0 AND n_uses >= {_MIN_BENIGN_USES} AND contains(trim(phrase), ' ')"
        )
    )
    return [row.phrase for row in _collect_entries(phrases.select("phrase"))]


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between adjacent densities that minimizes misclassifications.

    Ties resolve to the lowest threshold, favouring recall over precision.
    """
    histogram = (
        examples.select("label", _matches(F.col("text"), lexicon).alias("found"))
        .groupBy(F.round(_match_density(F.col("found")), 4).alias("density"))
        .agg(F.expr("sum(2 * label - 1) AS more_toxic"))
        .collect()
    )
    if len(histogram) < 2:
        return DEFAULT_THRESHOLD
    densities, net_toxic_counts = np.array(sorted(histogram)).T
    best_index = net_toxic_counts.cumsum()[:-1].argmin()
    return float(densities[best_index : best_index + 2].mean())
