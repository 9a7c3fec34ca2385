import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from ligandry.llm import quality_rules, queries
from ligandry.llm.labelled import is_held_out
from ligandry.llm.quality_classifier import (
    FEATURES,
    DocumentClassifier,
    parse_host_and_path,
    score_with_site_priors,
)
from ligandry.llm.quality_rules import (
    ABSTAIN,
    expectation_maximisation,
    score_with_weak_supervision,
)
from ligandry.llm.tables import read_table
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text):
    def tokenize(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = tokenize(text or "")
    lines = list(filter(tokenize, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_signals_match_reference_on_edge_case_rows(spark):
    rng = random.Random(6)
    texts = ["a b c", "a b c", "a b", "c a b c", "a a a a", generate_text(1, 300_000)]
    texts += [
        "".join(rng.choices("aAé#\xa0  \n\r", k=rng.randrange(80))) for _ in range(200)
    ]
    rows = with_edge_case_rows(texts)
    scored, _ = score_with_weak_supervision(make_documents_df(spark, rows))
    expected = [(n, *compute_reference_counts(text)) for n, text in rows]
    assert_same_rows(scored.select("doc_id", *BASE_COUNTS), expected)
    assert scored.where("quality IS NULL OR quality NOT BETWEEN 0 AND 1").isEmpty()
    repetition_signals = scored.where("doc_id = 4").select(
        "n_distinct_words", "n_top_word", "n_echoes"
    )
    assert_same_rows(repetition_signals, [(1, 4, 3)])


def test_em_recovers_rule_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    labels = rng.random(200_000) < 0.7
    votes = labels ^ (rng.random((5, len(labels))) > accuracies[:, None])
    votes = np.where(rng.random(votes.shape) < 0.3, ABSTAIN, votes)
    class_priors, vote_probs = expectation_maximisation(
        *np.unique(votes, axis=1, return_counts=True)
    )
    assert class_priors[1] == pytest.approx(0.7, abs=0.02)
    assert vote_probs[:, 1, 1] / vote_probs[:, 1, :2].sum(axis=1) == pytest.approx(
        accuracies, abs=0.02
    )


def test_em_logs_failure_to_converge(monkeypatch, caplog):
    votes = np.array([[0, 1, 1], [0, 1, 0], [2, 1, 0]])
    n_documents = np.array([300, 600, 100])
    expectation_maximisation(votes, n_documents)
    assert not caplog.text
    monkeypatch.setattr(quality_rules, "_MAX_STEPS", 2)
    expectation_maximisation(votes, n_documents)
    assert "did not converge" in caplog.text


def test_tolerates_single_failed_rule_but_rejects_junk(spark):
    # The junk documents are synthetic, built by corrupting generated text.
    good = [generate_text(n, 200) + "\nMenu" * 4 * (n % 5 == 0) for n in range(100)]
    junk = [generate_text(n, 200).replace(" ", "### ") for n in range(10)]
    junk += ["buy " * 200, generate_text(1, 200).upper().replace(" ", "!! "), None, ""]
    scored, model = score_with_weak_supervision(
        make_documents_df(spark, enumerate(good + junk))
    )
    assert_same_rows(
        scored.where("quality >= 0.5").select("doc_id"), [(n,) for n in range(100)]
    )
    assert (
        model.accuracies()["repeated_lines"] < 0.5 < 0.9 < model.accuracies()["symbols"]
    )
    assert score_with_weak_supervision(make_documents_df(spark, []))[0].collect() == []


def test_verdicts_match_reference_and_labels_on_sample_corpus(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    texts = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    counts = [(n, *compute_reference_counts(text)) for n, text in texts]
    assert_same_rows(
        verdicts.drop("kept", "quality"),
        [(*c, c[1] < 50 or 2 * c[5] > c[1]) for c in counts],
    )
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = verdicts.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    correct = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert np.mean(correct) >= 0.98


def score_pages_by_site(spark, sites):
    """Score one borderline page per URL, given each URL's counts of clearly good and bad pages."""
    texts = ["a b c d e f g h", "a a a a a a a a", "a a b b c c d d"]
    rows = [
        (doc_id, text, url)
        for n, (url, counts) in enumerate(sites.items())
        for doc_id, text, count in zip([None, None, n], texts, [*counts, 1])
        for _ in range(count)
    ]
    pages = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, url string"
    )
    diversity_classifier = DocumentClassifier(
        0.5, -10, [20] + [0] * (len(FEATURES) - 1)
    )
    scored = score_with_site_priors(
        pages, diversity_classifier, *parse_host_and_path(F.col("url"))
    )
    return [
        row.score
        for row in scored.where("doc_id IS NOT NULL").orderBy("doc_id").collect()
    ]


def test_site_priors_shrink_towards_host_and_corpus_by_sample_size(spark, either_join):
    sites = {
        "http://good.example/a/1": (190, 10),
        "http://GOOD.example/b/1": (180, 20),
        "http://good.example/new/1": (0, 0),
        "http://good.example/forum/1": (10, 40),
        "http://bad.example/a/1": (20, 330),
        "http://small.example/a/1": (0, 1),
        "not a url": (0, 0),
    }
    good, _, new_path, forum, bad, small, unknown = score_pages_by_site(spark, sites)
    assert bad < 0.1 and bad < small < unknown < new_path < good and forum < 0.3
    assert unknown == pytest.approx(0.5, abs=0.01)


def test_site_priors_ignore_sampling_noise(spark):
    sites = {
        f"http://host{n % 4}.example/{n}/": (10 + n % 3, 12 - n % 3) for n in range(12)
    }
    assert score_pages_by_site(spark, sites) == pytest.approx([0.5] * 12, abs=0.01)


def test_classifier_handles_edge_case_rows_and_missing_labels(spark):
    rows = with_edge_case_rows(
        [generate_text(1, 100_000), "x x x", generate_text(2, 50), "$$ $$"]
    )
    labels = [(0, 1), (1, 0), (2, 1), (2, 1), (3, 0), (4, 0), (None, 1), (5, None)]
    labels = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    for input_rows, train_labels in [
        (rows, labels),
        (rows, labels.limit(0)),
        ([], labels),
    ]:
        documents = make_documents_df(spark, input_rows)
        classifier = DocumentClassifier.fit(documents, train_labels)
        scored = score_with_site_priors(
            documents, classifier, F.lit(None), F.col("score")
        )
        expected = [(doc_id, True) for doc_id, _ in input_rows]
        assert_same_rows(scored.selectExpr("doc_id", "score BETWEEN 0 AND 1"), expected)


def test_classifier_held_out_accuracy(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).where(is_held_out()).collect()
    assert (
        np.mean([r.kept == labels[r.doc_id] for r in rows if r.doc_id in labels])
        >= 0.97
    )


def compute_smoothed_scores(rows, base_rate):
    """Yield the smoothed score and hierarchical priors for each (doc_id, host, path, text_score) row."""
    site_scores = defaultdict(list)
    variance = pvariance([row[3] for row in rows])
    for _, host, path, score in rows:
        for site in (), (host,), (host, path):
            site_scores[site].append(score)

    def estimate_prior_strength(level):
        sites = [
            (scores, site_scores[site[:-1]])
            for site, scores in site_scores.items()
            if len(site) == level
        ]
        dof = len(sites) - sum(len(site) == level - 1 for site in site_scores)
        sum_squares = sum(
            len(scores) * (fmean(scores) - fmean(parent)) ** 2
            for scores, parent in sites
        )
        weight = sum(
            len(scores) * (1 - len(scores) / len(parent)) for scores, parent in sites
        )
        correlation = dof and (sum_squares / variance - dof) / (weight - dof)
        return max(1 / max(correlation, 1e-6) - bool(dof), 1)

    strengths = [estimate_prior_strength(1), estimate_prior_strength(2)]
    for doc_id, host, path, text_score in rows:
        priors = [fmean(site_scores[()])]
        for strength, scores in zip(
            strengths, (site_scores[host,], site_scores[host, path])
        ):
            priors.append(
                (strength * priors[-1] + sum(scores) - text_score)
                / (strength + len(scores) - 1)
            )
        good = text_score * priors[2] / base_rate
        bad = (1 - text_score) * (1 - priors[2]) / (1 - base_rate)
        yield doc_id, good / (good + bad), text_score, *priors[1:]


def test_report_matches_reference_shrinkage(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir)
    text_scores = dict(scored.select("doc_id", "text_score").collect())
    labels = read_sample_rows(medium_dir, "labels", "doc_id", "quality")
    train_labels = [
        label for doc_id, label in labels if zlib.crc32(str(doc_id).encode()) % 5
    ]
    sites = read_sample_rows(medium_dir, "documents", "doc_id", "source", "lang")
    expected = compute_smoothed_scores(
        [(*row, text_scores[row[0]]) for row in sites], fmean([*train_labels, 0, 1])
    )
    assert_same_rows(scored.drop("kept"), expected)


def test_url_site_priors_match_reference_on_sample_pages(spark, medium_dir):
    tables = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels", "pages")
    )
    classifier = DocumentClassifier.fit(next(tables), next(tables))
    strip_tags_expr = "regexp_replace(html, '<[^>]*>', ' ') AS text"
    pages = next(tables).selectExpr("page_id AS doc_id", "url", strip_tags_expr)
    site_cols = [
        F.coalesce(part, F.lit("")) for part in parse_host_and_path(F.col("url"))
    ]
    scored = score_with_site_priors(pages, classifier, *site_cols)
    text_scores = dict(scored.select("doc_id", "text_score").collect())
    rows = [
        (*row, text_scores[row[0]])
        for row in pages.select("doc_id", *site_cols).collect()
    ]
    assert_same_rows(scored, compute_smoothed_scores(rows, classifier.base_rate))
