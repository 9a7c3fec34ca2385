"""Score document quality from text features and site-level priors.

Logistic regression on text signals gives each document a log-likelihood ratio, its evidence. Hosts
and their paths then get beta posteriors from their documents' probabilities, with each path shrunk
towards its host and each host towards the corpus mean. The shrinkage strength is estimated from the
corpus (empirical Bayes), so a site's influence depends on how much sites actually differ. The
leave-one-out posterior of a document's path is the prior that its own evidence updates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import double
from ligandry.llm.labelled import sample_training_examples, get_training_labels
from ligandry.llm.quality_signals import per_word, compute_signals
from ligandry.operators.skew import Lookup
from ligandry.session import materialize

_RATIO_SIGNALS = (
    """n_distinct_words n_top_word n_echoes n_repeat_words n_plain_words n_short_words
    n_capital_words n_letterless_words n_mark_runs n_sentence_ends""".split()
)

FEATURES = (
    *map(per_word, _RATIO_SIGNALS),
    f"log1p({per_word('n_symbols')})",
    f"log1p({per_word('word_chars')})",
    "n_dup_lines / greatest(n_lines, 1)",
    "log1p(n_words)",
    "1 / sqrt(1 + n_words)",
)

# Minimum and maximum prior strength at each level, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression ``weights`` for ``FEATURES``, with the ``base_rate`` of good labels."""

    base_rate: float
    intercept: float = 0.0
    weights: Sequence[float] = (0.0,) * len(FEATURES)

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_per_class: int = 20_000
    ) -> "DocumentClassifier":
        """Train on ``labels`` (doc_id, quality), excluding the 20% holdout set.

        At most ``max_per_class`` documents are read per class. If either class has no examples,
        the model gives every text zero evidence.
        """
        training_labels = get_training_labels(labels, "quality")
        n_good, n_labels = training_labels.agg(F.sum("label"), F.count("*")).first()
        base_rate = ((n_good or 0) + 1) / (n_labels + 2)
        examples = compute_signals(
            sample_training_examples(documents, labels, "quality", max_per_class),
            "label",
        )
        examples = Lookup.store(
            examples.selectExpr("label", f"array({', '.join(FEATURES)}) AS x")
        )
        n_good = examples.rows.where("label = 1").count()
        if n_good in (0, examples.n_rows):
            return cls(base_rate)
        regression = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        model = regression.fit(
            examples.rows.withColumn("features", array_to_vector(F.col("x")))
        )
        sample_odds = n_good / (examples.n_rows - n_good)
        return cls(
            base_rate,
            model.intercept - math.log(sample_odds),
            tuple(model.coefficients),
        )

    def evidence(self) -> str:
        """Return SQL for the good-to-bad log-likelihood ratio of a ``quality_signals`` row."""
        terms = [
            f"{double(weight)} * ({feature})"
            for weight, feature in zip(self.weights, FEATURES)
        ]
        return " + ".join([double(self.intercept), *terms])


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host and first path directory. Both are null for invalid URLs."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def _posterior(prior: str) -> str:
    return f"1 / (1 + exp(-evidence) * (1 - {prior}) / {prior})"


def _estimate_prior_strength(
    groups: DataFrame, n_parents: int, parent_mean: str, variance: float
) -> float:
    """Estimate the parent mean's weight as a document pseudo-count, by the method of moments.

    Groups of ``n`` documents are overdispersed around their parent mean to a degree set by the
    intraclass correlation. A beta prior of strength s implies a correlation of 1 / (s + 1).
    """
    sum_squares, n_groups, weight = groups.selectExpr(
        f"sum(n * pow(good / n - {parent_mean}, 2))",
        "count(*)",
        "sum(n - n * n / n_in_parent)",
    ).first()
    dof = n_groups - n_parents
    if dof <= 0 or weight - dof < 1e-6 or variance < 1e-12:
        return _PRIOR_STRENGTH_BOUNDS[1]
    correlation = (sum_squares / variance - dof) / (weight - dof)
    return max(
        1 / max(correlation, 1 / _PRIOR_STRENGTH_BOUNDS[1]) - 1,
        _PRIOR_STRENGTH_BOUNDS[0],
    )


def score_with_site_priors(
    documents: DataFrame, classifier: DocumentClassifier, host: Column, path: Column
) -> DataFrame:
    """Return each ``doc_id`` with its probability of being good (``score``) and its components.

    ``text_score`` is the probability from the text alone. ``host_prior`` and ``path_prior`` are the
    leave-one-out posterior means of the document's host and path.

    Each input row is returned once and counted once for its site, even if its id is null or
    duplicated. A null text, host or path is treated as an empty string. Other columns are ignored,
    and empty input produces empty output.
    """
    site_cols = {"host": host, "path": path}
    site_cols = [
        F.coalesce(value.cast("string"), F.lit("")).alias(name)
        for name, value in site_cols.items()
    ]
    scored = materialize(
        compute_signals(documents, "doc_id", *site_cols)
        .selectExpr("doc_id", "host", "path", f"{classifier.evidence()} AS evidence")
        .withColumn("text_score", F.expr(_posterior(double(classifier.base_rate))))
    )
    sums = [F.expr("sum(n) AS n"), F.expr("sum(good) AS good")]
    doc_stats = scored.selectExpr("host", "path", "1D AS n", "text_score AS good")
    path_stats = Lookup.store(doc_stats.groupBy("host", "path").agg(*sums))
    host_stats = Lookup.store(path_stats.rows.groupBy("host").agg(*sums))
    parent_stats = host_stats.select(
        "host", "n AS n_in_parent", "good AS good_in_parent"
    )
    site_stats = Lookup.store(
        parent_stats.join_to(path_stats.rows, ["host"], salt_by="path")
    )

    n_rows, mean, variance = doc_stats.agg(
        F.count("*"), F.avg("good"), F.var_pop("good")
    ).first()
    mean = double(mean if n_rows else classifier.base_rate)
    hosts_with_total = host_stats.rows.withColumn("n_in_parent", F.lit(n_rows))
    corpus_strength = double(
        _estimate_prior_strength(hosts_with_total, 1, mean, variance)
    )
    host_strength = _estimate_prior_strength(
        site_stats.rows, host_stats.n_rows, "good_in_parent / n_in_parent", variance
    )

    def leave_one_out_mean(strength: str, prior: str, score_sum: str, n: str) -> Column:
        posterior_mean = f"({strength} * {prior} + {score_sum} - text_score) / ({strength} + {n} - 1)"
        return F.expr(f"least(greatest({posterior_mean}, 1e-9), 1 - 1e-9)")

    return (
        site_stats.join_to(scored, ["host", "path"], salt_by="doc_id, evidence")
        .withColumn(
            "host_prior",
            leave_one_out_mean(corpus_strength, mean, "good_in_parent", "n_in_parent"),
        )
        .withColumn(
            "path_prior",
            leave_one_out_mean(double(host_strength), "host_prior", "good", "n"),
        )
        .withColumn("score", F.expr(_posterior("path_prior")))
        .select("doc_id", "score", "text_score", "host_prior", "path_prior")
    )
