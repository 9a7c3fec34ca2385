"""Deduplicate repeated multi-line passages across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a boundary is placed wherever it is the
minimum of ``reach`` consecutive values. Boundaries therefore depend only on nearby lines and are
stable under insertions elsewhere. A chunk spans two consecutive boundaries, including the lines
that define both, so any passage of ``2 * reach + window - 1`` lines contains a complete chunk.
Passages with fewer but longer lines are chunked by word count, which is also shift-invariant.

The first pass shuffles only chunk hashes. Chunks with a duplicate hash are then compared byte for
byte, and only the first occurrence is kept. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import let
from ligandry.llm.tables import (
    DOCUMENT_KEY,
    pack_document,
    document_key,
    unpack_document,
)
from ligandry.operators.skew import Lookup
from ligandry.session import materialize, with_shuffle_reuse

_LINES = r"split(text, '\n')"
_LOW_32_MASK = 2**32 - 1
# Bit set on a packed chunk that was produced only by the word-count rule.
_BY_WORDS_FLAG = 2**31


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Each rolling hash covers ``window`` lines, and boundaries are at most ``reach`` lines apart.
    A run of lines too short to guarantee two boundaries also counts as a chunk if it has more than
    ``paragraph_words`` words. A single line is removed on its own only if it exceeds that limit.
    """

    window: int = 2
    reach: int = 2
    paragraph_words: int = 50

    def __post_init__(self):
        if min(self.window, self.reach, self.paragraph_words) < 1:
            raise ValueError("window, reach and paragraph_words must be positive")

    def boundaries(self) -> str:
        """Return SQL for the start line of each boundary window, given the line ``hashes``."""
        # Cyclic polynomial hash: rotate each line's hash by its offset in the window.
        rotated = [
            f"(shiftleft(hashes[i + {k}], {k}) | shiftrightunsigned(hashes[i + {k}], {64 - k}))"
            for k in range(self.window)
        ]
        n_windows = f"greatest(size(hashes) - {self.window - 1}, 0)"
        rolling_hashes = (
            f"transform(slice(hashes, 1, {n_windows}), (h, i) -> {' ^ '.join(rotated)})"
        )
        neighbours = f"slice(rolling, i + 1, {self.reach})"
        min_positions = f"""transform(slice(rolling, 1, greatest(size(rolling) - {self.reach - 1}, 0)),
            (r, i) -> i + int(array_position({neighbours}, array_min({neighbours}))) - 1)"""
        with_endpoints = (
            f"concat(array(0), {min_positions}, array(greatest(size(rolling) - 1, 0)))"
        )
        return let("rolling", rolling_hashes, f"array_distinct({with_endpoints})")

    def paragraphs(self) -> str:
        """Return SQL for the shortest runs of ``lines`` that exceed ``paragraph_words``.

        Runs are searched both forwards and backwards from each line.
        """

        def shortest_runs(step: int) -> str:
            cases, n_words = [], "0"
            for k in range(2 * self.reach + self.window - 2):
                n_words += f" + get(sizes, i + {step * k})"
                first, last = sorted([0, step * k])
                run = f"struct(i + {first} AS first, i + {last} AS last)"
                cases.append(f"WHEN {n_words} > {self.paragraph_words} THEN {run}")
            return f"transform(sizes, (n, i) -> CASE {' '.join(cases)} END)"

        word_counts = r"transform(lines, line -> regexp_count(line, '\\S++'))"
        return let(
            "sizes",
            word_counts,
            f"array_compact(concat({shortest_runs(1)}, {shortest_runs(-1)}))",
        )

    def chunks(self) -> str:
        """Return SQL for all chunks in ``_unpack_chunks`` format, given ``lines`` and ``hashes``."""
        last_line = f"least(get(cuts, k + 1) + {self.window}, size(lines)) - 1"
        spans = f"""transform(slice(cuts, 1, greatest(size(cuts) - 1, 1)),
            (cut, k) -> struct(cut AS first, {last_line} AS last))"""
        multi_line = (
            f"filter({let('cuts', self.boundaries(), spans)}, c -> c.first < c.last)"
        )
        return _unpack_chunks(
            _merge_and_flag_chunks(
                _pack_chunks(multi_line), _pack_chunks(self.paragraphs())
            )
        )


def _pack_chunks(chunks: str) -> str:
    """Pack each distinct chunk into a bigint, which is smaller and faster to compare than a struct."""
    return f"array_distinct(transform({chunks}, c -> shiftleft(bigint(c.first), 32) + c.last))"


def _merge_and_flag_chunks(boundary_chunks: str, other_chunks: str) -> str:
    """Merge packed chunk arrays, setting ``_BY_WORDS_FLAG`` on those not in ``boundary_chunks``."""
    flagged = (
        f"transform(array_except({other_chunks}, bounded), c -> c + {_BY_WORDS_FLAG})"
    )
    return let("bounded", boundary_chunks, f"concat(bounded, {flagged})")


def _unpack_chunks(chunks: str) -> str:
    """Unpack each chunk into its ``first`` line, ``last`` line and ``by_words`` flag."""
    return f"""transform({chunks}, c -> struct(int(shiftright(c, 32)) AS first,
        int(c & {_BY_WORDS_FLAG - 1}) AS last, c & {_BY_WORDS_FLAG} != 0 AS by_words))"""


def line_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk: document key, ``first`` and ``last`` line, and ``chunk_hash``.

    ``by_words`` flags chunks produced only by the word-count rule. A multi-line chunk must contain
    at least two non-blank lines.
    """
    n_non_blank = rf"size(filter({_chunk_slice('lines')}, line -> line RLIKE '\\S'))"
    hashed = f"""transform(
        filter({chunking.chunks()}, c -> c.first = c.last OR {n_non_blank} > 1),
        c -> struct(c.first, c.last, c.by_words, xxhash64({_chunk_slice("hashes")}) AS chunk_hash))"""
    chunks = let(
        "lines",
        _LINES,
        let("hashes", "transform(lines, line -> xxhash64(line))", hashed),
    )
    return documents.select(*document_key(), "text").selectExpr(
        *DOCUMENT_KEY, f"inline({chunks})"
    )


def _chunk_slice(line_values: str) -> str:
    return f"slice({line_values}, c.first + 1, c.last - c.first + 1)"


def _with_edge_line_pairs(chunks: str, chunking: ChunkingConfig) -> str:
    """Pack ``chunks`` together with the line pairs that extend past the edges of each passage.

    A repeated passage starts and ends fewer than ``reach`` lines from its outermost boundaries.
    Chunks of the same passage share a ``holders`` hash, used here to tag their line numbers.
    """

    def tag_lines(start: str, end: str) -> str:
        return f"flatten(transform(given, c -> sequence(c.holders + {start}, c.holders + {end})))"

    def edge_pairs(lines: str, offset: int) -> str:
        first = f"int(line & {_LOW_32_MASK}) + {offset}"
        uncovered_lines = f"array_except({lines}, {tag_lines('c.first', 'c.last')})"
        return f"transform({uncovered_lines}, line -> struct({first} AS first, {first} + 1 AS last))"

    leading = tag_lines(f"greatest(c.first - {chunking.reach - 1}, 0)", "c.first")
    trailing = tag_lines("c.last", f"c.last + {chunking.reach - 1}")
    spans = "transform(given, c -> struct(c.first, c.last))"
    return let(
        "given",
        chunks,
        _pack_chunks(
            f"concat({spans}, {edge_pairs(leading, 0)}, {edge_pairs(trailing, -1)})"
        ),
    )


def _find_candidate_chunks(documents: DataFrame, chunking: ChunkingConfig) -> Lookup:
    """Return the packed ``chunks`` that need an exact comparison, for each document with any."""
    chunks = materialize(line_chunks(documents, chunking))
    documents_hash = "shiftleft(xxhash64(count(*), bit_xor(id_key), bit_xor(text_key)), 32) AS holders"
    hash_counts = chunks.groupBy("chunk_hash").agg(
        F.expr("count(*) AS n"), F.expr(documents_hash)
    )
    boundary_chunks = _with_edge_line_pairs(
        "filter(chunks, c -> NOT c.by_words)", chunking
    )
    candidates = _merge_and_flag_chunks(
        boundary_chunks, _with_edge_line_pairs("chunks", chunking)
    )
    return Lookup.store(
        Lookup.store(hash_counts.where("n > 1").drop("n"))
        .join_to(chunks, ["chunk_hash"], salt_by="id_key, text_key, first")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("collect_set(struct(first, last, holders, by_words)) AS chunks"))
        .withColumn("chunks", F.expr(candidates))
    )


def _find_repeated_lines(texts: DataFrame, candidates: Lookup) -> DataFrame:
    """Return the zero-based line numbers in duplicate chunks as ``repeated``, per document key.

    ``n_bounded`` counts how many of them were found through rolling-hash boundaries.
    """

    def collect_lines_where(condition: str) -> str:
        spans = f"collect_list(IF({condition}, sequence(first, last), NULL))"
        return f"array_distinct(flatten({spans}))"

    # An edge pair may extend past the text. It then matches nothing and is its own first occurrence.
    chunk_contents = rf"""transform({_unpack_chunks("chunks")}, c -> struct(c.first, c.last,
        IF(c.last < size(lines), array_join({_chunk_slice("lines")}, '\n'), NULL) AS content))"""
    sort_key = (
        "struct(doc_id IS NULL AS unnamed, doc_id, id_key, text_key, first, last)"
    )
    first_occurrences = (
        texts.selectExpr(
            "doc_id", *DOCUMENT_KEY, f"inline({let('lines', _LINES, chunk_contents)})"
        )
        .groupBy("content", F.expr(f"IF(content IS NULL, {sort_key}, NULL)"))
        .agg(F.expr(f"min({sort_key}) AS earliest"))
        .select("earliest.*")
    )
    return (
        candidates.rows.selectExpr(*DOCUMENT_KEY, f"inline({_unpack_chunks('chunks')})")
        .join(first_occurrences, [*DOCUMENT_KEY, "first", "last"], "anti")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(f"{collect_lines_where('true')} AS repeated"),
            F.expr(f"size({collect_lines_where('NOT by_words')}) AS n_bounded"),
        )
    )


def remove_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from each ``text`` and add ``n_lines_removed``.

    ``n_paragraph_lines`` counts the lines removed only by the word-count rule, that is, those
    outside every duplicate chunk found by the rolling hash.

    Lines are split on LF and compared exactly. The first occurrence of each chunk is kept, ordered
    by ``doc_id`` (nulls last), then text hash, then position in the text. Every distinct line
    therefore remains in the corpus at least once.

    Returns one row per input row. Null text stays null, and a text with all its lines removed
    becomes empty. Rows with the same id and text are treated as one document: they get the same
    result and are not deduplicated against each other. The two count columns are overwritten if
    present, and all other columns pass through. Empty input produces empty output.
    """
    return unpack_document(
        _strip_repeated_lines(documents, chunking),
        text=F.col("text"),
        n_lines_removed=F.col("n_removed"),
        n_paragraph_lines=F.expr("n_removed - n_bounded"),
    )


def drop_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Like ``remove_repeated_chunks``, but keep the input schema and drop rows that become blank.

    If an ``n_chars`` column exists, it is recomputed for each modified text.
    """
    updates = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.expr("IF(n_removed > 0, length(text), document.n_chars)")
    deduplicated = _strip_repeated_lines(documents, chunking).where(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    return unpack_document(deduplicated, **updates)


def _strip_repeated_lines(documents: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Remove repeated lines, joining all documents once and only the candidates a second time."""
    candidates = _find_candidate_chunks(documents, chunking)
    keyed = pack_document(documents, *document_key())
    joined = with_shuffle_reuse(candidates.join_to_few(keyed, DOCUMENT_KEY, "left"))
    unchanged_docs = joined.where("chunks IS NULL")
    candidate_docs = joined.where("chunks IS NOT NULL")
    texts = candidate_docs.select(
        *DOCUMENT_KEY, "chunks", "document.doc_id", "document.text"
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), repeated), i -> lines[i])"
    )
    deduplicated_text = let(
        "lines", r"split(document.text, '\n')", rf"array_join({remaining_lines}, '\n')"
    )
    return (
        Lookup.store(_find_repeated_lines(texts, candidates))
        .join_to(candidate_docs.drop("chunks"), DOCUMENT_KEY, "left")
        .selectExpr(
            "document",
            f"IF(repeated IS NULL, document.text, {deduplicated_text}) AS text",
            "bigint(zeroifnull(array_size(repeated))) AS n_removed",
            "zeroifnull(n_bounded) AS n_bounded",
        )
        .union(unchanged_docs.selectExpr("document", "document.text", "0L", "0"))
    )
