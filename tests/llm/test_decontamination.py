import hashlib
import random
import re
from collections import Counter, defaultdict

import xxhash

from ligandry.llm import queries
from ligandry.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_phrase_matches,
)
from ligandry.llm.positional_index import POSTINGS_PER_BLOCK, PositionalIndex
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import make_documents_df, read_sample_rows, with_edge_case_rows


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination_brute_force(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(
            max(len(tokenize_words(text)) - window + 1, 1)
            if tokenize_words(text)
            else 0
        ):
            item_ids_by_ngram[tokenize_words(text)[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for start, length in (
            (s, n) for n in ngram_lengths for s in range(len(words) - n + 1)
        ):
            if words[start : start + length] in item_ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def test_exact_matches_agree_with_brute_force(spark, either_join):
    rng = random.Random(5)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aAbcÉé") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(n % 9, make_random_text(rng.randrange(3, 9))) for n in range(12)]
    items += [
        (20, "One"),
        (21, None),
        (22, "?!"),
        (None, "low id"),
        (23, "absent word"),
        items[0],
    ]
    items += [(24, "x x x x x x")]
    rows = with_edge_case_rows(
        [make_random_text(rng.randrange(200)) for _ in range(40)] + ["x " * 20_000]
    )
    result_df = measure_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window=5
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        find_contamination_brute_force(rows, items, 5),
    )


def test_stored_full_index_finds_exact_and_near_phrase_matches(spark, tmp_path):
    texts = [
        "so w1 w2 w3 w4 w5",
        "w1 w2 and w3 w4 w5",
        "w1 w3 w2 w4 w5",
        "w1 w2 far too far w3 w4 w5",
        "w2 w3 w4 w5 alone",
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    index = PositionalIndex.build(documents_df, folder=str(tmp_path))
    phrases_df = create_small_dataframe(spark, [("w1 w2 w3 w4 w5",)], "phrase string")
    matches_df = find_phrase_matches(index, phrases_df, slop=2).select(
        "doc_id", "start", "exact"
    )
    assert_same_rows(matches_df, [(0, 1, True), (1, 0, False), (2, 0, False)])
    result_df = measure_contamination(
        documents_df, make_benchmark_df(spark, [(8, "W1 w2, w3 w4 w5")]), index=index
    )
    assert_same_rows(
        result_df.select("doc_id", "item_ids", "near_item_ids"),
        [(0, [8], []), (1, [], [8]), (2, [], [8]), (3, [], []), (4, [], [])],
    )


def test_index_stores_all_postings_in_bounded_blocks_and_counts_without_reading_positions(
    spark,
):
    rows = list(enumerate([None, "", "?!", "B a, é b", "x " * 1000 + "a", "a"]))
    expected_postings = [
        (int.from_bytes(xxhash.xxh64_digest(word, 42), signed=True), doc_id, position)
        for doc_id, text in rows
        for position, word in enumerate(tokenize_words(text))
    ]
    index = PositionalIndex.build(make_documents_df(spark, rows))
    documents_df = index.documents()
    frequencies_df = index.frequencies()
    postings_df = index.postings_of(frequencies_df).join(documents_df, "doc_no")
    assert_same_rows(
        postings_df.select("term", "doc_id", "position"), expected_postings
    )
    assert_same_rows(
        frequencies_df, Counter(term for term, *_ in expected_postings).items()
    )
    assert_same_rows(
        documents_df.select("doc_id", "n_words"),
        [(n, len(tokenize_words(t))) for n, t in rows],
    )
    assert index.rows.where(f"size(positions) > {POSTINGS_PER_BLOCK}").isEmpty()
    assert "positions" not in get_query_plan(
        documents_df, "formatted"
    ) + get_query_plan(frequencies_df, "formatted")


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark, either_join):
    clean_rows = [("a", "plain words"), (None, None), ("b", "leaked"), ("b", "leaked")]
    rows = [*clean_rows, ("a", "a leaked item"), (None, "Leaked item!")]
    documents_df = create_small_dataframe(spark, rows, "doc_id string, text string")
    assert_same_rows(
        drop_contaminated(documents_df, make_benchmark_df(spark, [(1, "leaked item")])),
        clean_rows,
    )


def test_empty_tables(spark):
    assert (
        measure_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = measure_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "contaminated"), [(1, 2, False)]
    )


def test_benchmark_overlap_report_matches_brute_force_on_sample_corpus(
    spark, medium_dir
):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    items = read_sample_rows(medium_dir, "benchmark", "item_id", "text")
    expected = []
    for *id_and_counts, item_ids, is_contaminated in find_contamination_brute_force(
        rows, items, 10
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*id_and_counts, len(item_ids), digest, is_contaminated))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, medium_dir).drop("n_near_items"), expected
    )
