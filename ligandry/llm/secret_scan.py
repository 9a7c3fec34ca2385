"""Scan documents for credentials using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Postings are bitmaps over blocks of 64
ids, so queries are evaluated with bitwise AND and OR. Each regex then runs only on its candidate
documents, or on all documents if it has no required trigrams. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.llm import spans, trigram_queries
from ligandry.llm.tables import pack_document, unpack_document
from ligandry.llm.trigram_queries import MATCH_ALL, AllOf, Query
from ligandry.operators.skew import Lookup

_BLOCK_BITS = 6
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule. Matches whose capture ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def _place() -> list[Column]:
    """Return the ``block`` and ``bit`` columns that locate a document in the bitmap index.

    Rows that map to the same position are candidates for the same rules.
    """
    slot = F.coalesce(F.col("doc_id").try_cast("bigint"), F.xxhash64("doc_id", "text"))
    bit_offset = slot.bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    return [F.shiftright(slot, _BLOCK_BITS).alias("block"), bit_mask.alias("bit")]


def trigram_postings(documents: DataFrame) -> DataFrame:
    """Build the inverted index: one document bitmap (``holders``) per ``trigram`` and id ``block``.

    Persist the index to rescan the same documents with other rules. Otherwise, Spark computes only
    the postings that a scan needs.
    """
    ascii_only = F.regexp_replace("text", r"[^\x00-\x7F]", trigram_queries.OTHER_CHAR)
    # Binary allows constant-time access to any offset. Chunking keeps rows small for long texts.
    normalised = documents.select(
        *_place(), F.lower(ascii_only).cast("binary").alias("text")
    )
    chunk_starts = (
        f"explode(sequence(1, greatest(length(text), 1), {_CHUNK_SIZE})) AS start"
    )
    return (
        normalised.selectExpr("*", chunk_starts)
        .selectExpr(
            "block", "bit", f"substring(text, start, {_CHUNK_SIZE + 2}) AS piece"
        )
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(piece) - 2, 1))) AS start"
        )
        .selectExpr("block", "bit", "string(substring(piece, start, 3)) AS trigram")
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("holders"))
    )


def _holders(query: Query) -> Column:
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("postings", F.lit(query)))
    combine = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
    return reduce(combine, map(_holders, sorted(query.parts, key=repr)))


def candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each matching ``block`` with a ``candidates`` array of one bitmap per query."""
    query_trigrams = sorted(set().union(*map(trigram_queries.trigrams_in, queries)))
    return (
        postings.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "holders"))).alias(
                "postings"
            )
        )
        .select("block", F.array(*map(_holders, queries)).alias("candidates"))
        .where(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def _candidate_positions(blocks: DataFrame) -> DataFrame:
    """Return the ``block`` and ``bit`` of each document that is a candidate for any rule."""
    union_bitmap = (
        "aggregate(candidates, 0L, (so_far, bitmap) -> so_far | bitmap) AS in_any"
    )
    return (
        blocks.selectExpr("block", union_bitmap)
        .selectExpr("*", f"explode(sequence(0, {(1 << _BLOCK_BITS) - 1})) AS within")
        .where("bit_get(in_any, within) = 1")
        .selectExpr("block", "shiftleft(1L, within) AS bit")
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        secret = F.regexp_extract(match.value, rule.pattern, rule.group)
        return F.length(secret if rule.group else match.value) >= rule.min_length

    return F.transform(
        F.filter(spans.find_matches(text, rule.pattern), is_long_enough),
        lambda m: F.struct(m.start, F.lit(rule_idx).alias("rule_no"), m.end),
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans, sorted by start and then rule order.

    Each rule yields leftmost non-overlapping matches; matches from different rules may overlap.
    ``postings`` is an optional persisted ``trigram_postings`` index of the same documents.

    Each input row is returned once with the spans for its full text, even if its id is null or
    duplicated. Null and empty texts have no spans. An existing ``secrets`` column is replaced, and
    all other columns pass through. Empty input yields an empty result.
    """
    queries = {
        rule: trigram_queries.build_trigram_query(rule.pattern) for rule in rules
    }
    indexed_rules = [rule for rule in queries if queries[rule] != MATCH_ALL]
    rows = pack_document(documents, *_place())
    if indexed_rules:
        postings = trigram_postings(documents) if postings is None else postings
        blocks = Lookup.store(
            candidates(postings, [queries[rule] for rule in indexed_rules])
        )
        positions = _candidate_positions(blocks.rows)
        rows = blocks.join_to_few(
            rows, ["block"], "left", "bit, document.text", needed_by=positions
        )

    def get_candidate_text(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return F.col("document.text")
        bitmap = F.col("candidates")[indexed_rules.index(rule)]
        return F.when(bitmap.bitwiseAND(F.col("bit")) != 0, F.col("document.text"))

    kinds = F.lit([rule.kind for rule in rules])
    matches = [
        _find_rule_matches(get_candidate_text(rule), rule, i)
        for i, rule in enumerate(rules)
    ]
    secrets = F.transform(
        F.sort_array(F.concat(*matches)),
        lambda span: F.struct(kinds[span.rule_no].alias("kind"), span.start, span.end),
    )
    return unpack_document(rows, secrets=secrets)
