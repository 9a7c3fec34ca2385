"""Byte-level BPE encoding and decoding as Spark columns, without a shuffle.

Texts are split into pre-tokens by a regex. Each batch's pre-tokens are deduplicated and BPE-merged
together using the rank queue, and the results are mapped back to their original positions. Token
ids match those of the tiktoken library.
"""

import base64
import hashlib
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ligandry.llm import words
from ligandry.llm.rank_queue import PairRanks, merge_pairs
from ligandry.session import distribute_package

# The split pattern used to train the GPT-2 family's rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Code points assigned after Unicode 16: letters first, then numbers. The regex module recognises
# them, but tiktoken's patterns treat them as unassigned.
_NEWER_UNICODE_RANGES = """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1
    AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
    1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"""
_NEWER_UNICODE_CLASS = (
    "["
    + regex.sub(
        r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)
_NONCHARACTER = "\uffff"

_SLICE_BYTES = 8 << 20
_SLICE_IDS = 1 << 18


@dataclass
class Vocabulary:
    """Tokens and their ranks, which also serve as ids. Each worker builds its lookup tables once."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local file of ``<token in base64> <rank>`` lines, by default in ``$TOKENIZER_DIR``."""
        with open(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANK_FILE}", "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _pairs(self) -> PairRanks:
        return PairRanks(self.ranks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        has_newer_unicode = pc.match_substring_regex(
            texts, _NEWER_UNICODE_CLASS
        ).to_pylist()
        pieces_per_text = [
            self._split(text.as_py(), flag)
            for text, flag in zip(texts, has_newer_unicode)
        ]
        pieces = (
            pa.chunked_array(pieces_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        piece_offsets = np.cumsum([0, *map(len, pieces_per_text)])
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _split(self, text: str, has_newer_unicode: bool) -> pa.StringArray:
        if not has_newer_unicode:
            return pa.array(self._splitter.findall(text), pa.string())
        matches = self._splitter.finditer(
            regex.sub(_NEWER_UNICODE_CLASS, _NONCHARACTER, text)
        )
        return pa.array([text[slice(*match.span())] for match in matches], pa.string())

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode in-vocabulary pre-tokens directly; split the rest into bytes and apply BPE merges."""
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        data, byte_offsets = words.get_bytes_and_offsets(
            pc.if_else(piece_ids >= 0, b"?", pieces)
        )
        tokens = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)[
            data
        ]
        tokens[byte_offsets[:-1][piece_ids >= 0]] = piece_ids[piece_ids >= 0]
        tokens = merge_pairs(
            np.insert(tokens, byte_offsets, self._pairs.none), self._pairs
        )
        is_separator = tokens == self._pairs.none
        token_offsets = np.flatnonzero(is_separator) - np.arange(len(byte_offsets))
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), tokens[~is_separator]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        return words.apply_in_chunks(
            self._spelled, ids, ids.offsets.to_numpy(), _SLICE_IDS
        )

    def _spelled(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        data, byte_offsets = words.get_bytes_and_offsets(tokens)
        token_offsets = np.append(
            0, ids.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        return words.from_bytes(data, byte_offsets[token_offsets], pa.binary())


class Tokenizer:
    """BPE tokenizer that broadcasts its vocabulary, so executors need no access to the rank file.

    Each row is encoded independently and in full, regardless of other columns or duplicate rows;
    an empty table stays empty. Ties between pairs are merged leftmost first. Null text is encoded
    as an empty string, and null decodes to empty bytes. There are no special tokens.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        distribute_package(spark)
        self._vocabulary: Broadcast = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        broadcast_vocab = self._vocabulary
        return words.apply_text_udf(
            lambda t: broadcast_vocab.value.encode(t), text, "array<int>", _SLICE_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("binary")
        def decode_ids(batch: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(batch)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids``, their ``ids_sha256`` and the ``decoded`` bytes.

        The digest covers the ids in token file format: 32-bit little-endian integers. Computing all
        three in one UDF uses one Python worker per task, whereas separate calls use two.
        """
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
            ids = broadcast_vocab.value.encode(texts)
            digests = [
                hashlib.sha256(np.asarray(row.values, "<u4")).hexdigest() for row in ids
            ]
            fields = [
                ids,
                pa.array(digests, pa.string()),
                broadcast_vocab.value.decode(ids),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "ids_sha256", "decoded"])

        schema = "ids array<int>, ids_sha256 string, decoded binary"
        return words.apply_text_udf(encode_and_decode, text, schema, _SLICE_BYTES)
