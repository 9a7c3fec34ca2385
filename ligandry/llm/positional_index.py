"""A persisted positional inverted index that maps each word to its documents and positions.

Each batch of documents is indexed within its input partition, so the build needs no shuffle. Posting
lists are stored as bounded-size blocks, one per row. Term frequencies and document lengths are
stored in columns separate from the postings, so they can be read without scanning any postings.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Its term in
the index is its 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.llm import words
from ligandry.llm.tables import document_key, text_or_empty
from ligandry.operators.bloom import BloomFilter
from ligandry.session import materialize, resolve_output_dir
from ligandry.sources import storage

# Spark reads thousands of rows per batch, so rows must stay small even for the most frequent word.
POSTINGS_PER_BLOCK = 256


def _lower_case_words(texts: pa.StringArray) -> pa.ListArray:
    return words.split_words(pc.ascii_lower(texts), words.NOT_ALPHANUMERIC)


def tokenize(text: Column) -> Column:
    return words.apply_text_udf(_lower_case_words, text, "array<string>")


def _build_posting_blocks(texts: pa.ListArray, doc_nos: np.ndarray) -> pa.Table:
    """Build posting lists for a batch of tokenized texts, each sorted by document and position."""
    encoded = texts.flatten().dictionary_encode()
    doc_indices = words.get_parent_indices(texts)
    sort_order = pc.sort_indices(encoded.indices).to_numpy().astype(np.int32)
    word_ids = encoded.indices.to_numpy()[sort_order]
    doc_indices = doc_indices[sort_order]
    is_block_start = np.diff(word_ids, prepend=-1) != 0
    is_block_start[::POSTINGS_PER_BLOCK] = True
    block_offsets = np.append(np.flatnonzero(is_block_start), len(word_ids)).astype(
        np.int32
    )
    return pa.table(
        {
            "word": encoded.dictionary.take(word_ids[is_block_start]),
            "n": np.diff(block_offsets),
            "doc_nos": pa.ListArray.from_arrays(block_offsets, doc_nos[doc_indices]),
            "positions": pa.ListArray.from_arrays(
                block_offsets, sort_order - texts.offsets.to_numpy()[doc_indices]
            ),
        }
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _lower_case_words(batch["text"].cast(pa.string()))
        doc_metadata = (
            pa.table(batch)
            .drop_columns("text")
            .append_column("n", texts.value_lengths())
        )
        tables = [
            doc_metadata,
            _build_posting_blocks(texts, batch["doc_no"].to_numpy()),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index backed by a persisted table.

    Each of the ``rows`` is either a block of ``n`` postings for a ``term`` or a document of ``n``
    words. Postings reference documents by ``doc_no``. A single task writes a document's row and its
    postings to the same file, so ``doc_no`` stays consistent across task retries.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        vocabulary: DataFrame | None = None,
        folder: str | None = None,
    ) -> "PositionalIndex":
        """Index every row of ``documents``, writing to ``folder`` (default: the shared directory).

        If ``vocabulary`` is given, postings are limited to its ``word`` values plus Bloom filter
        false positives, which is enough for phrase searches over those words. Positions always
        count every word in the text.
        """
        spark, (_, text_key) = documents.sparkSession, document_key()
        words.configure_workers(spark)
        doc_no = F.monotonically_increasing_id().alias("doc_no")
        texts = documents.select(
            "doc_id", text_key, doc_no, text_or_empty().alias("text")
        )
        doc_schema = f"doc_id {texts.schema[0].dataType.simpleString()}, text_key bigint, doc_no bigint"
        posting_schema = "word string, doc_nos array<bigint>, positions array<int>"
        rows = texts.mapInArrow(
            _build_inverted_index, f"{doc_schema}, n int, {posting_schema}"
        ).selectExpr(
            "* EXCEPT (word)", "IF(word IS NULL, NULL, xxhash64(word)) AS term"
        )
        if vocabulary is not None:
            null_term = storage.create_small_dataframe(spark, [(None,)], "term bigint")
            terms = vocabulary.selectExpr("xxhash64(word) AS term").union(null_term)
            rows = BloomFilter.of(terms).admitted(rows)
        folder = resolve_output_dir(spark, folder, "positional_index")
        return cls(storage.write_table(rows, folder, "postings"))

    def documents(self) -> DataFrame:
        """Return the ``doc_no``, ``doc_id``, document key and ``n_words`` of each indexed row."""
        id_key, _ = document_key()
        doc_metadata = self.rows.where("term IS NULL")
        return doc_metadata.select(
            "doc_no", "doc_id", id_key, "text_key", F.expr("bigint(n) AS n_words")
        )

    def frequencies(self) -> DataFrame:
        """Return each ``term`` with its posting count ``n``."""
        return (
            self.rows.where("term IS NOT NULL")
            .groupBy("term")
            .agg(F.sum("n").alias("n"))
        )

    def narrowed_to(self, terms: DataFrame) -> "PositionalIndex":
        """Materialize a sub-index of all postings for ``terms``, plus Bloom filter false positives."""
        return replace(self, rows=materialize(self._pieces_of(terms)))

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the ``doc_no`` and ``position`` of every occurrence of each ``term``.

        The result may include other terms because of Bloom filter false positives.
        """
        zipped = "inline(arrays_zip(doc_nos, positions)) AS (doc_no, position)"
        return self._pieces_of(terms).selectExpr("term", zipped)

    def _pieces_of(self, terms: DataFrame) -> DataFrame:
        return BloomFilter.of(terms.select("term")).admitted(
            self.rows.where("term IS NOT NULL")
        )
