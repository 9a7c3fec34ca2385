import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from ligandry.llm import line_dedup, queries
from ligandry.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def lines(prefix, count):
    return [f"{prefix} line {n}" for n in range(count)]


def run_line_dedup(spark, texts, chunking=ChunkingConfig()):
    rows = enumerate("\n".join(text) for text in texts)
    result = remove_repeated_chunks(make_documents_df(spark, rows), chunking).orderBy(
        "doc_id"
    )
    return [row.text.split("\n") for row in result.collect()]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, reach=4)]
)
def test_removes_long_duplicate_passage_at_any_position(spark, chunking):
    texts, expected = [], []
    for n in range(30):
        passage = lines(
            f"passage {n}", 2 * chunking.reach + chunking.window - 1 + n % 3
        )
        for copy, (n_before, n_after) in enumerate(
            [(n % 4, 3), (0, 2), (5, 0), (1, 1), (7, 9)]
        ):
            before = lines(f"before {n} {copy}", n_before)
            after = lines(f"after {n} {copy}", n_after)
            texts.append(before + passage + after)
            expected.append(before + after if copy else texts[-1])
    assert run_line_dedup(spark, texts, chunking) == expected


def test_removes_duplicate_passage_over_fifty_words_with_any_line_wrapping(spark):
    rng, texts, expected = random.Random(4), [], []
    for n in range(120):
        words = [f"word{n}x{i}" for i in range(rng.choice([51, 52, 70, 130]))]
        line_breaks = sorted(rng.sample(range(1, len(words)), n % 6))
        passage = [
            " ".join(words[a:b]) for a, b in pairwise([0, *line_breaks, len(words)])
        ]
        for copy in range(3):
            before = lines(f"before {n} {copy}", rng.randrange(4))
            after = lines(f"after {n} {copy}", rng.randrange(not before, 4))
            texts.append(before + passage + after)
            expected.append(before + after if copy else texts[-1])
    assert run_line_dedup(spark, texts) == expected


def test_removes_duplicate_paragraphs_but_keeps_isolated_and_blank_lines(spark):
    paragraph = generate_text(1, 51)
    shorter = generate_text(2, 50)
    texts = [
        [tag, "Home", tag, *[""] * 8, tag, paragraph, tag, shorter] for tag in "abc"
    ]
    without_paragraph = [[line for line in text if line != paragraph] for text in texts]
    assert run_line_dedup(spark, texts) == [texts[0], *without_paragraph[1:]]


def test_counts_lines_removed_only_by_paragraph_rule_separately(spark):
    paragraph = generate_text(1, 51)
    passage = [*lines("shared", 3), generate_text(2, 60), *lines("also", 3)]
    texts = [
        ["a", *passage, "b", paragraph, "c"],
        ["d", *passage, "e", paragraph],
        [paragraph],
    ]
    result = remove_repeated_chunks(
        make_documents_df(spark, enumerate(map("\n".join, texts)))
    )
    counts = result.select("doc_id", "n_lines_removed", "n_paragraph_lines")
    assert_same_rows(counts, [(0, 0, 0), (1, 8, 1), (2, 1, 1)])


def test_handles_edge_case_rows(spark, either_join):
    text = "\n".join(lines("é", 9))
    other = "\n".join(lines("twice", 2))
    rows = [
        (None, text),
        (7, text),
        (5, text),
        (5, text),
        (5, other),
        (6, other),
        (None, None),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2, 10)
    documents = make_documents_df(spark, rows)
    result = remove_repeated_chunks(documents)
    assert result.columns == [
        *documents.columns,
        "n_lines_removed",
        "n_paragraph_lines",
    ]
    n_removed = {(None, text): 9, (7, text): 9, (6, other): 2}
    expected = [
        (row[0], "", n_removed[row]) if row in n_removed else (*row, 0) for row in rows
    ]
    assert_same_rows(result.select("doc_id", "text", "n_lines_removed"), expected)
    assert not re.search("Python|Arrow", get_query_plan(result))
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_deduplicates_within_long_document(spark):
    unique_lines = lines("long", 20_000)
    assert run_line_dedup(spark, [unique_lines * 2]) == [unique_lines]


def test_preserves_first_occurrence_of_every_distinct_line(spark):
    rng = random.Random(3)
    texts = [
        rng.choices(lines("pool", 3 + n // 10), k=rng.randrange(1, 40))
        for n in range(80)
    ]
    results = run_line_dedup(spark, texts)
    seen = set()
    assert sum(map(len, results)) < sum(map(len, texts))
    for text, result in zip(texts, results):
        remaining = iter(text)
        assert result == [""] or all(line in remaining for line in result)
        assert set(text) - seen <= set(result)
        seen.update(text)


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    original = line_dedup.line_chunks
    constant_hash = F.lit(0).cast("bigint")
    monkeypatch.setattr(
        line_dedup,
        "line_chunks",
        lambda *args: original(*args).withColumn("chunk_hash", constant_hash),
    )
    texts = [lines("one", 8), lines("two", 8), lines("one", 8)]
    assert run_line_dedup(spark, texts) == [*texts[:2], [""]]


def get_chunk_spans(text, with_paragraphs):
    """Return the first and last line index of each chunk under the default chunking config."""
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in text]
    n_words = [len(x.split()) for x in text]
    rolling_hashes = [
        (a ^ (b << 1 | b >> 63) ^ 2**63) % 2**64 for a, b in pairwise(hashes)
    ]
    minimizers = {i + (b < a) for i, (a, b) in enumerate(pairwise(rolling_hashes))}
    boundaries = sorted({0, *minimizers, max(len(rolling_hashes) - 1, 0)})
    spans = [(a, b + 1) for a, b in pairwise(boundaries)] or [(0, len(text) - 1)]
    chunks = {(a, b) for a, b in spans if sum(map(bool, n_words[a : b + 1])) > 1}
    for i in range(len(text) if with_paragraphs else 0):
        for windows in [(i, i + k) for k in range(4)], [
            (i - k, i) for k in range(min(4, i + 1))
        ]:
            chunks.update(
                [(a, b) for a, b in windows if sum(n_words[a : b + 1]) > 50][:1]
            )
    return chunks


def get_candidate_chunks(texts, with_paragraphs):
    spans_by_doc = {
        doc_id: get_chunk_spans(text, with_paragraphs) for doc_id, text in texts.items()
    }
    occurrences = defaultdict(list)
    for doc_id, text in texts.items():
        for a, b in get_chunk_spans(text, with_paragraphs=True):
            occurrences[tuple(text[a : b + 1])].append((doc_id, a, b))
    candidates, passages = set(), defaultdict(set)
    for copies in (copies for copies in occurrences.values() if len(copies) > 1):
        odd_count_docs = frozenset(
            n for n, count in Counter(c[0] for c in copies).items() if count % 2
        )
        for doc_id, a, b in (
            chunk for chunk in copies if chunk[1:] in spans_by_doc[chunk[0]]
        ):
            candidates.add((doc_id, a, b))
            passages[doc_id, len(copies), odd_count_docs].update(range(a, b + 1))
    for (doc_id, *_), covered in passages.items():
        edges = (
            n
            for n in range(len(texts[doc_id]) - 1)
            if (n in covered) != (n + 1 in covered)
        )
        candidates.update((doc_id, n, n + 1) for n in edges)
    return candidates


def deduplicate_brute_force(rows):
    texts = {doc_id: text.encode().split(b"\n") for doc_id, text in rows}
    seen = set()
    removed_by_doc = defaultdict(set)
    removed_by_boundaries = defaultdict(set)
    boundary_chunks = get_candidate_chunks(texts, with_paragraphs=False)
    for doc_id, a, b in sorted(
        boundary_chunks | get_candidate_chunks(texts, with_paragraphs=True)
    ):
        if (content := tuple(texts[doc_id][a : b + 1])) in seen:
            removed_by_doc[doc_id].update(range(a, b + 1))
            if (doc_id, a, b) in boundary_chunks:
                removed_by_boundaries[doc_id].update(range(a, b + 1))
        seen.add(content)
    for doc_id, text in texts.items():
        removed = removed_by_doc[doc_id]
        retained = [line for n, line in enumerate(text) if n not in removed]
        yield doc_id, b"\n".join(retained).decode(), len(removed), len(
            removed - removed_by_boundaries[doc_id]
        )


def test_report_matches_reference_on_sample_corpus(spark, medium_dir):
    expected = list(
        deduplicate_brute_force(
            read_sample_rows(medium_dir, "documents", "doc_id", "text")
        )
    )
    assert any(
        n_removed > n_paragraph_lines for *_, n_removed, n_paragraph_lines in expected
    )
    assert_same_rows(queries.deduplicated_lines(spark, medium_dir), expected)
