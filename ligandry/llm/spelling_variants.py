"""Group spelling variants by mapping each rare word to a frequent word at edit distance 1.

Candidates are generated with asymmetric q-chunks (Qin, Wang, Lu, Xiao and Lin 2011). One word is
split into two halves as disjoint chunks, and the other into positional q-grams. A single edit
leaves one chunk intact and shifts it by at most one position, so an equi-join of chunks with the
q-grams within that shift finds every matching pair. The candidates are then verified.

Many words can share the same half, which skews the join. Their edit must be in the other half, so
the scheme is applied recursively to that half. This bounds each word's comparisons per join key.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import let
from ligandry.operators.skew import Lookup, salted_join
from ligandry.session import materialize, repartition_for_compute, union_all

LETTERS = "A-Za-z\xc0-\xff"
MIN_LENGTH = 7
MAX_BUCKET_SIZE = 256

# Spark's levenshtein takes time quadratic in word length.
_SHORT_WORD_LENGTH = 64


def word_occurrences(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``.

    Only A-Z are lowercased. Null and empty texts yield no words, duplicate rows yield duplicate
    occurrences, and other columns are ignored.
    """
    runs = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    return documents.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its frequency and ``n_near`` its number of neighbours at edit distance 1.
    ``form`` is the most frequent neighbour, with ties broken by code point order, provided its
    frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is
    the last word in the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, and there is no maximum word length. Empty input
    yields an empty result.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(
        counts.where(f"n >= {min_count} AND length(word) >= {min_length}")
    )
    symmetric_pairs = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = (
        find_single_edit_pairs(counts, max_bucket_size)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-other_n AS rank, other)) AS best"),
        )
    )
    is_dominated = f"-best.rank >= {dominance} * n"
    word_forms = materialize(
        counts.join(neighbours, "word", "left").selectExpr(
            "word",
            "n",
            "zeroifnull(n_near) AS n_near",
            f"IF({is_dominated}, best.other, NULL) AS form",
            f"IF({is_dominated}, -best.rank, NULL) AS form_n",
        )
    )
    return (
        _find_roots(
            word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
        )
        .join_to(word_forms, ["word"], "left")
        .selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
    )


def _find_roots(edges: DataFrame) -> Lookup:
    """Resolve each ``word`` to its final ``root`` by pointer jumping."""
    roots = Lookup.store(edges.withColumn("moved", F.lit(True)))
    while not roots.rows.where("moved").isEmpty():
        next_hops = roots.select("word AS root", "root AS further")
        roots = Lookup.store(
            next_hops.join_to(roots.rows, ["root"], "left", salt_by="word").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots.select("word", "root")


def find_single_edit_pairs(
    counts: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return distinct word pairs that differ by one code point insertion, deletion or substitution.

    ``counts`` is a materialized table of distinct ``word`` values and their frequency ``n``. The
    result adds ``other`` and ``other_n``, where ``other`` is the longer word, or the one that sorts
    last if the lengths are equal. Buckets of more than ``max_bucket_size`` words sharing a chunk are
    split further, which affects the query plan but not the result.
    """
    # Each word has three roles: chunk side (shorter or equal), and q-gram side (equal, or longer).
    roles = "stack(3, true, 0, false, 0, false, 1) AS (gives_chunks, surplus)"
    pending = repartition_for_compute(counts).selectExpr("word", "n", roles)
    pending = pending.selectExpr(
        "* EXCEPT (surplus)",
        "word AS rest",
        "length(word) - surplus AS width",
        "bigint(length(word) - surplus) AS key",
    )
    final_signatures = []
    while True:
        signatures = _expand_signatures(pending)
        bucket_sizes = (
            signatures.where("gives_chunks AND width > 1").groupBy("key").count()
        )
        hot_keys = Lookup.store(
            bucket_sizes.where(f"count > {max_bucket_size}").select("key")
        )
        if not hot_keys.n_rows:
            return _verify_candidate_pairs(union_all([*final_signatures, signatures]))
        final_signatures.append(
            hot_keys.join_to(signatures, ["key"], "anti", salt_by="word")
        )
        # An unedited half remains a prefix or suffix, so only those q-grams need further splitting.
        to_split = hot_keys.join_to(
            signatures.where("keeps_end"), ["key"], "semi", salt_by="word"
        )
        pending = materialize(to_split)


def _expand_signatures(pending: DataFrame) -> DataFrame:
    """Emit one row per chunk or q-gram of ``rest``, with an extended ``key`` and the remainder.

    ``width`` is the length of ``rest`` on the chunk side. Q-grams more than one position from their
    chunk can never match, so they are pruned before the shuffle.
    """
    half = "int(width DIV 2)"
    chunks = f"stack(2, true, 0, {half}, false, {half}, width - {half}) AS (is_first, start, q)"
    positions = "IF(gives_chunks, array(start), sequence(0, length(rest) - q))"
    near_positions = f"filter({positions}, position -> abs(position - start) <= 1)"
    return (
        pending.selectExpr("*", chunks)
        .selectExpr("*", f"explode({near_positions}) AS position")
        .selectExpr(
            "xxhash64(key, is_first, substr(rest, position + 1, q)) AS key",
            "word",
            "n",
            "gives_chunks",
            "IF(is_first, substr(rest, q + 1), left(rest, position)) AS rest",
            "width - q AS width",
            "position = IF(is_first, 0, length(rest) - q) AS keeps_end",
        )
    )


def _verify_candidate_pairs(signatures: DataFrame) -> DataFrame:
    chunks = signatures.where("gives_chunks").select("key", "word", "n")
    qgrams = signatures.where("NOT gives_chunks").selectExpr(
        "key", "word AS other", "n AS other_n"
    )
    char_matches = "zip_with(split(word, ''), split(other, ''), (x, y) -> x <=> y)"
    suffixes_match = let(
        "edit",
        f"int(array_position({char_matches}, false))",
        "substr(other, edit + 1) = substr(word, edit + 1 - length(other) + length(word))",
    )
    is_single_edit = f"""CASE
        WHEN word >= other AND length(word) >= length(other) THEN false
        WHEN octet_length(other) <= {_SHORT_WORD_LENGTH} THEN levenshtein(word, other, 1) = 1
        ELSE length(other) - length(word) IN (0, 1) AND {suffixes_match} END"""
    candidates = salted_join(qgrams, chunks, ["key"], "other")
    return (
        candidates.where(is_single_edit)
        .select("word", "n", "other", "other_n")
        .distinct()
    )
