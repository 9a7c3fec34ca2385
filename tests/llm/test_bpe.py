import hashlib
import random
import struct
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ligandry.llm import queries
from ligandry.llm.bpe import Tokenizer, Vocabulary
from ligandry.llm.rank_queue import RankBucketQueue
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents_df, read_sample_rows, with_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_edge_case_rows_and_long_pre_tokens_round_trip(spark, vocabulary):
    rng = random.Random(2)
    texts = ["It's 12345 <|endoftext|>   日本語 \r\n\n ", "a" * 300_001, "th" * 50_000]
    texts += [" " * 9_000, "".join(rng.choices("etaoinshrdlué", k=200_000))]
    rows = with_edge_case_rows(texts)
    reference_encode = make_tiktoken_encoder(vocabulary)
    tokenizer = Tokenizer(spark, vocabulary)
    encoded_df = make_documents_df(spark, rows).withColumn(
        "ids", tokenizer.encode(F.col("text"))
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids", tokenizer.decode(F.col("ids"))),
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert (
        make_documents_df(spark, []).select(tokenizer.encode(F.col("text"))).collect()
        == []
    )


@pytest.mark.parametrize("neighbour", ["a", "1", "!", "\n"])
def test_unicode_pre_tokenization_matches_tiktoken(neighbour):
    """Each byte merges with the preceding neighbour unless a pre-token boundary separates them."""
    ranks = {bytes([code]): code for code in range(256)}
    vocabulary = Vocabulary(
        ranks | {neighbour.encode() + b: 256 + n for b, n in ranks.items()}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    texts = [
        "".join(neighbour + chr(code) for code in batch)
        for batch in batched(code_points, 128)
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert encoded == list(map(make_tiktoken_encoder(vocabulary), texts))


def test_decode_handles_null_and_rejects_unknown_ids(vocabulary):
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aabb ", max_size=40), max_size=4),
)
def test_encode_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    """Includes rankings that training never produces, where a merge creates a lower-rank pair."""
    ranks = {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    vocabulary = Vocabulary(ranks | {bytes([code]): code for code in range(256)})
    encoded = vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == list(map(make_tiktoken_encoder(vocabulary), texts))


def test_queue_pops_buckets_in_rank_order_across_levels():
    ranks = np.array([300_000, 0, 64, 4096, 63, 64, 4095, 262_144])
    queue, popped = RankBucketQueue(300_001), []
    queue.push(ranks, np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [
        (rank, list(np.flatnonzero(ranks == rank))) for rank in sorted(set(ranks))
    ]


def test_token_round_trip_report_matches_tiktoken_on_sample_corpus(
    spark, medium_dir, vocabulary
):
    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        ids = reference_encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(p).hexdigest() for p in payloads])
        )
    assert_same_rows(queries.token_round_trip(spark, medium_dir), expected)
