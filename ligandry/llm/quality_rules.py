"""Score document quality by weak supervision, inferring each rule's accuracy from vote agreement.

No labels are needed. Documents are counted by vote pattern, and expectation-maximisation on those
counts estimates how each rule votes on good and bad documents (Dawid and Skene 1979). The score is
the posterior probability of being good, so a single negative vote need not reject a document.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.llm.quality_signals import per_word, compute_signals
from ligandry.session import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2

# 13 rules give at most 1.6 million vote patterns, so their counts fit in memory.
MAX_RULES = 13

# The prior assumes that rules are mostly correct. Its weight is a few documents plus a fixed
# fraction of the corpus, which keeps the two latent classes anchored to bad and good.
_PRIOR_VOTE_PROBS = np.array([[0.4, 0.05, 0.55], [0.02, 0.5, 0.48]])
_PRIOR_DOCUMENTS = 10
_PRIOR_SHARE = 0.01
_MAX_STEPS = 10_000
_TOLERANCE = 1e-10

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A labelling rule of two SQL predicates on ``quality_signals``. It abstains if neither holds."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("symbols", f"{per_word('n_symbols')} > 0.1"),
    Rule("mark_runs", f"{per_word('n_mark_runs')} > 0.1"),
    Rule("capitals", f"{per_word('n_capital_words')} > 0.3"),
    Rule("letterless_words", f"{per_word('n_letterless_words')} > 0.2"),
    Rule(
        "plain_words",
        f"{per_word('n_plain_words')} < 0.7",
        f"{per_word('n_plain_words')} > 0.9",
    ),
    Rule("word_length", f"{per_word('word_chars')} NOT BETWEEN 3 AND 10"),
    Rule(
        "function_words",
        f"{per_word('n_short_words')} < 0.1",
        f"{per_word('n_short_words')} BETWEEN 0.2 AND 0.6",
    ),
    Rule(
        "sentences",
        f"{per_word('n_sentence_ends')} < 0.01",
        f"{per_word('n_sentence_ends')} BETWEEN 0.03 AND 0.25",
    ),
    Rule(
        "top_word",
        f"{per_word('n_top_word')} > 0.25",
        f"{per_word('n_top_word')} < 0.12",
    ),
    Rule("echoes", f"{per_word('n_echoes')} > 0.2"),
    Rule("repeated_phrases", f"{per_word('n_repeat_words')} > 0.4"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) and conditional probabilities ``vote_chances[rule, class, vote]``."""

    rules: Sequence[Rule]
    class_shares: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, signals: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> "LabelModel":
        """Fit the model to the rules' votes on every row of a ``quality_signals`` table."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"Give from 1 to {MAX_RULES} rules")
        votes = [
            rule.vote().cast("tinyint").alias(f"vote_{i}")
            for i, rule in enumerate(rules)
        ]
        *patterns, pattern_counts = (
            c.to_numpy() for c in signals.groupBy(*votes).count().toArrow()
        )
        return cls(rules, *expectation_maximisation(np.stack(patterns), pattern_counts))

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy when it does not abstain."""
        joint = self.vote_chances[:, :, :ABSTAIN] * self.class_shares[:, None]
        rule_accuracies = np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, rule_accuracies)
        }

    def quality(self) -> Column:
        """Return the posterior probability that a ``quality_signals`` row is a good document."""
        log_ratios = np.log(
            self.vote_chances[:, GOOD] / self.vote_chances[:, BAD]
        ).tolist()
        log_odds = F.lit(
            float(np.log(self.class_shares[GOOD] / self.class_shares[BAD]))
        )
        for rule, rule_log_ratios in zip(self.rules, log_ratios):
            log_odds += F.lit(rule_log_ratios)[rule.vote()]
        return 1 / (1 + F.exp(-log_odds))


def expectation_maximisation(
    votes: np.ndarray, pattern_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate class priors and vote probabilities from counts of ``votes[rule, pattern]``.

    If the estimates do not converge within ``_MAX_STEPS``, log a warning and return the latest ones.
    """
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_SHARE * pattern_counts.sum()
    class_priors = np.array([0.5, 0.5])
    vote_probs = np.stack([_PRIOR_VOTE_PROBS] * len(votes))
    for _ in range(_MAX_STEPS):
        joint = class_priors[:, None] * np.ones(len(pattern_counts))
        for rule_probs, rule_votes in zip(vote_probs, votes):
            joint *= rule_probs[:, rule_votes]
        expected_counts = joint / joint.sum(axis=0) * pattern_counts
        vote_counts = np.array(
            [
                [np.bincount(row, weights, 3) for weights in expected_counts]
                for row in votes
            ]
        )
        class_counts = expected_counts.sum(axis=1) + prior_weight
        previous_probs = vote_probs
        class_priors = class_counts / class_counts.sum()
        vote_probs = (vote_counts + prior_weight * _PRIOR_VOTE_PROBS) / class_counts[
            :, None
        ]
        if (max_delta := np.abs(vote_probs - previous_probs).max()) < _TOLERANCE:
            break
    else:
        logger.warning(
            "Rule accuracies did not converge: the last step moved one by %.1e",
            max_delta,
        )
    return class_priors, vote_probs


def score_with_weak_supervision(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> tuple[DataFrame, LabelModel]:
    """Return each ``doc_id`` with its signals and posterior ``quality``, plus the fitted model.

    Each input row is returned once and counted once in the fit, even if its id is null or
    duplicated. Null or empty text has no words, which the default rules vote bad. Other columns are
    ignored. Empty input produces empty output and a model equal to the prior.
    """
    signals = materialize(compute_signals(documents, "doc_id"))
    model = LabelModel.fit(signals, rules)
    return signals.withColumn("quality", model.quality()), model
