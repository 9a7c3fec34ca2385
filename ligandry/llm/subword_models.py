"""Tokenizers of two libraries behind one interface: token ids, and the bytes that each id spells.

A model holds only the content of its file, so it can be broadcast. Workers load it on first use.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Byte-level vocabularies write these bytes as themselves, and the others from U+0100 onwards.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_SPACE_MARK = "\u2581"
_WORDS_PER_CALL = 4096


class SubwordModel(Protocol):
    @property
    def token_bytes(self) -> pa.BinaryArray:
        """What each token spells, by id."""

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of texts that start with a space. Special tokens are read as plain text."""


@dataclass
class ByteLevelModel:
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    definition: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        moved = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        restored = dict(zip(count(0x100), moved))
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            entry.translate(restored).encode("latin-1", "replace") for entry in entries
        )

    def encode(self, words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(words), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                words[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]


@dataclass
class SentencePieceModel:
    """A SentencePiece model, which puts the leading space before a text by itself."""

    definition: bytes

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        def spelled(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(map(spelled, range(self._processor.vocab_size())), pa.binary())

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._processor.encode([word[1:] for word in words], num_threads=1)


def read_model(file_name: str, folder: str | None = None) -> SubwordModel:
    """A ``.json`` or ``.model`` file in a local folder, by default ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    if path.suffix == ".json":
        return ByteLevelModel(path.read_text(encoding="utf-8"))
    if path.suffix == ".model":
        return SentencePieceModel(path.read_bytes())
    raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
