import json
import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ligandry.llm import queries
from ligandry.llm.bpe import Vocabulary
from ligandry.llm.subword_models import ByteLevelModel, read_model
from ligandry.llm.token_alignment import Aligner, align_corpus
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"

TEXTS = [
    "Tokenizers disagree about unbelievably long words.",
    "It's  they're \t tabbed\n\n  and   spaced ",
    "trailing  ",
    " ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a\u2581b is not spelled by its pieces",
    "日本語のテキスト, русский текст \U0001f9ea\U0001f9ea é \xa0 x",
    "1234567 3.14 x" + "=" * 300,
    *["copied many times"] * 40,
]


@pytest.fixture
def aligner():
    return Aligner(read_model(A), read_model(B))


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{tokenizer_dir}/{A}")
    a.encode_special_tokens = True
    ranks = Vocabulary.read(f"{tokenizer_dir}/byte_bpe_50k.tiktoken").ranks
    return (
        a,
        {n: token for token, n in ranks.items()},
        SentencePieceProcessor(f"{tokenizer_dir}/{B}"),
    )


def get_token_spans(text):
    """Encode the whole text at once and return (id, start, end) token spans for each tokenizer."""
    if not text:
        return [], []
    a, a_bytes, b = libraries()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if b.is_byte(n)
            else piece.replace("\u2581", " ").encode()
        )
        for n, piece in zip(b_ids, b.id_to_piece(b_ids))
    ]
    encodings = [(a_ids, [a_bytes[n] for n in a_ids]), (b_ids, pieces)]
    if any(b"".join(tokens) != f" {text}".encode() for _, tokens in encodings):
        return [], []
    return [
        [
            (n, *span)
            for n, span in zip(ids, pairwise([0, *accumulate(map(len, tokens))]))
        ]
        for ids, tokens in encodings
    ]


@cache
def aligned(text):
    a, b = get_token_spans(text)
    a_by_byte, b_by_byte = (
        [t for t in spans for _ in range(t[1], t[2])] for spans in (a, b)
    )
    boundaries = sorted({t[2] for t in a} & {t[2] for t in b})
    groups = [
        "|".join(
            ",".join(str(t[0]) for t in dict.fromkeys(tokens[start:end]))
            for tokens in (a_by_byte, b_by_byte)
        )
        for start, end in pairwise([0, *boundaries])
    ]
    return (
        len(a),
        len(b),
        groups,
        [(x[0], y[0]) for x, y in set(zip(a_by_byte, b_by_byte))],
    )


def expected_tables(rows):
    counts = Counter(pair for _, text in rows for pair in set(aligned(text)[3]))
    max_counts = Counter()
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    documents = []
    for doc_id, text in rows:
        n_a, n_b, groups, links = aligned(text)
        sums = sum(counts[p] == max_counts[p[0]] for p in links), sum(
            counts[p] for p in links
        )
        documents.append(
            (doc_id, n_a, n_b, len(groups), len(links), *sums, ";".join(groups))
        )
    return documents, [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    ]


@pytest.mark.parametrize(
    ("either_join", "n_pairs"),
    [("shuffled", 0), ("broadcast", 500), ("broadcast", 10**6)],
    indirect=["either_join"],
)
def test_edge_case_rows_match_bytewise_reference_alignment(
    spark, aligner, either_join, n_pairs
):
    rows = with_edge_case_rows([*TEXTS, generate_text(1, 20_000), "z" * 5000])
    result = align_corpus(
        make_documents_df(spark, rows), aligner, max_broadcast_pairs=n_pairs
    )
    documents, pair_counts = expected_tables(rows)
    assert_same_rows(result.documents, documents)
    assert_same_rows(result.pair_counts, pair_counts)


@pytest.mark.parametrize("texts", [[""], ["\u2581"], ["", "x", ""], ["x ", "", "y"]])
def test_batches_with_few_or_no_tokens(aligner, texts):
    groups = aligner.align(pa.array(texts)).field("groups").to_pylist()
    assert groups == [";".join(aligned(text)[2]) for text in texts]


def test_word_splitting_preserves_tokenization(aligner):
    rng = random.Random(5)
    fragments = [*"aé×я1.'s\n\t\xa0\x85\u2003\u3000日", "'ll", *[" "] * 6]
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(3000)]
    texts += [f"{chr(codepoint)} {chr(codepoint)}  x" for codepoint in range(0x800)]
    groups = aligner.align(pa.array(texts)).field("groups").to_pylist()
    assert groups == [";".join(aligned(text)[2]) for text in texts]


def test_rejects_tokenizer_with_multiword_tokens(aligner):
    definition = json.loads(aligner.a.definition)
    definition["added_tokens"][0]["content"] = "of the"
    with pytest.raises(ValueError, match="several words"):
        Aligner(ByteLevelModel(json.dumps(definition)), aligner.b).align(
            pa.array(["x"])
        )


def test_handles_empty_input(spark, aligner):
    result = align_corpus(make_documents_df(spark, []), aligner)
    assert result.documents.collect() == result.pair_counts.collect() == []


def test_report_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    documents, _ = expected_tables(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*row, text and sha256(text.encode()).hexdigest()) for *row, text in documents
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, data_dir), expected)
