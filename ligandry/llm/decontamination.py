"""Find benchmark passages in a corpus using a positional inverted index.

Each benchmark item is split into word n-grams. The postings of an n-gram's rarest word, minus that
word's offset, give its candidate start positions. These are intersected with the postings of the
second rarest word, and the few remaining candidates are verified against all the other words.
Postings of common words are therefore shuffled only for candidate documents, and a search scans
the index twice: once to generate candidates from rare words, and once to verify them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.llm.positional_index import PositionalIndex, tokenize
from ligandry.llm.tables import (
    DOCUMENT_KEY,
    pack_document,
    document_key,
    unpack_document,
)
from ligandry.operators.bloom import BloomFilter
from ligandry.operators.skew import Lookup
from ligandry.session import materialize

_POSITION_BUCKET_SIZE = 64


def benchmark_ngrams(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return distinct (item_id, phrase) n-grams of ``window`` words. Shorter items stay whole."""
    if window < 1:
        raise ValueError("window must be positive")
    ngrams_sql = f"""transform(
        slice(words, 1, greatest(size(words) - {window - 1}, 1)),
        (word, i) -> array_join(slice(words, i + 1, {window}), ' '))"""
    return (
        benchmark.select("item_id", tokenize(F.col("text")).alias("words"))
        .selectExpr("item_id", f"explode({ngrams_sql}) AS phrase")
        .distinct()
    )


def _phrase_terms(phrases: DataFrame) -> DataFrame:
    words = phrases.selectExpr(
        "phrase", "posexplode(split(phrase, ' ')) AS (offset, word)"
    )
    return words.withColumn("term", F.xxhash64("word"))


def _plan_phrase_queries(index: PositionalIndex, phrases: DataFrame) -> Lookup:
    """Return phrases whose words are all indexed, with ``steps`` (term, offset), rarest first."""
    frequencies = Lookup.store(index.frequencies())
    terms = _phrase_terms(phrases.select("phrase").distinct())
    sorted_terms_sql = "sort_array(collect_list(struct(n, term, offset)))"
    return Lookup.store(
        frequencies.join_to(terms, ["term"], "left", salt_by="phrase")
        .groupBy("phrase")
        .agg(
            F.expr(f"{sorted_terms_sql} AS steps"),
            F.expr("count(n) = count(*) AS all_occur"),
        )
        .where("all_occur")
        .selectExpr(
            "monotonically_increasing_id() AS phrase_id",
            "phrase",
            "transform(steps, step -> struct(step.term, step.offset)) AS steps",
        )
    )


def _join_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each probe to the postings of its ``term`` within ``slop`` of ``start + offset``.

    The join key includes a position bucket to avoid skew from words repeated throughout a document.
    """
    low, high = (
        f"greatest(start + offset + {shift}, 0) DIV {_POSITION_BUCKET_SIZE}"
        for shift in (-slop, slop)
    )
    probes = probes.withColumn("zone", F.expr(f"explode(sequence({low}, {high}))"))
    postings = postings.withColumn(
        "zone", F.expr(f"position DIV {_POSITION_BUCKET_SIZE}")
    )
    join_keys = ["doc_no", "term", "zone"]
    postings = postings.withColumnsRenamed({key: f"its_{key}" for key in join_keys})
    keys_match = " AND ".join(f"{key} = its_{key}" for key in join_keys)
    within_slop = f"abs(position - start - offset) <= {slop}"
    return probes.join(postings, F.expr(f"{keys_match} AND {within_slop}"), how)


def find_phrase_matches(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return each ``phrase`` match with its ``doc_id``, document key and ``start`` word position.

    In an ``exact`` match all words are consecutive. In a proximity match each word is within
    ``slop`` positions of its expected position relative to the phrase's rarest word, which tolerates
    a few inserted or swapped words.
    """
    documents = index.documents().drop("n_words")
    return documents.join(_matches(index, phrases, slop), "doc_no").drop("doc_no")


def _candidate_starts(index: PositionalIndex, plans: Lookup, slop: int) -> DataFrame:
    """Return the ``start`` positions where a phrase's two rarest words match within ``slop``."""
    first_steps = plans.select(
        "phrase_id",
        "steps[0].term AS term",
        "steps[0].offset AS offset",
        "coalesce(get(steps, 1), steps[0]) AS second",
    )
    rare_term_index = index.narrowed_to(
        plans.rows.selectExpr("inline(slice(steps, 1, 2))")
    )
    starts = first_steps.join_to(
        rare_term_index.postings_of(first_steps.rows),
        ["term"],
        salt_by="doc_no, position",
    ).selectExpr("doc_no", "phrase_id", "position - offset AS start", "second.*")
    second_term_postings = rare_term_index.postings_of(
        first_steps.rows.select("second.term")
    )
    candidates = _join_postings(starts, second_term_postings, slop, "semi")
    return candidates.select("doc_no", "phrase_id", "start").distinct()


def _matches(index: PositionalIndex, phrases: DataFrame, slop: int) -> DataFrame:
    plans = _plan_phrase_queries(index, phrases)
    starts = materialize(_candidate_starts(index, plans, slop))
    probes = plans.join_to(starts, ["phrase_id"], salt_by="doc_no, start")
    probes = probes.selectExpr("doc_no", "phrase_id", "start", "inline(steps)")
    candidate_filter = BloomFilter.of(starts.select("doc_no"))
    postings = candidate_filter.admitted(
        index.postings_of(plans.rows.selectExpr("inline(steps)"))
    )
    match_counts = (
        _join_postings(probes, postings, slop, "inner")
        .groupBy("doc_no", "phrase_id", "start")
        .agg(
            F.expr("size(collect_set(offset)) AS n_near"),
            F.expr(
                "size(collect_set(IF(position = start + offset, offset, NULL))) AS n_in_place"
            ),
        )
    )
    phrase_lookup = plans.select("phrase_id", "phrase", "size(steps) AS n_words")
    return (
        phrase_lookup.join_to(match_counts, ["phrase_id"], salt_by="doc_no, start")
        .where("n_near = n_words")
        .selectExpr(
            "doc_no", "phrase", "start", "n_words", "n_in_place = n_words AS exact"
        )
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure each document's n-gram overlap with the ``benchmark`` (item_id, text).

    Besides ``doc_id`` and the document key, the result has ``n_words``; ``n_hit``, the number of
    words covered by exact n-gram matches; ``item_ids``, the sorted items with an exact match;
    ``near_item_ids``, those with proximity matches only; and ``contaminated``, true if
    ``n_hit > 0``. Pass ``index`` to reuse an index built from the same documents.

    Each input row is returned once and scored on its own full text, even if its id is null or
    duplicated. Null text has no words, and an item without words has no n-grams. Items that share
    an id count once. An item with a null id counts towards ``n_hit`` but is not listed. Other
    columns are ignored. An empty benchmark gives no matches, and an empty corpus gives no rows.
    """
    ngrams = Lookup.store(benchmark_ngrams(benchmark, window))
    index = index or PositionalIndex.build(documents, _phrase_terms(ngrams.rows))
    hits_by_phrase = (
        _matches(index, ngrams.rows, slop)
        .groupBy("doc_no", "phrase")
        .agg(
            F.expr(
                "flatten(collect_list(IF(exact, sequence(start, start + n_words - 1), NULL)))"
            )
        )
        .toDF("doc_no", "phrase", "hit")
    )
    items_by_phrase = ngrams.rows.groupBy("phrase").agg(
        F.expr("collect_set(item_id) AS items")
    )

    def sorted_union_sql(array_sql: str) -> str:
        return f"array_sort(array_distinct(flatten(collect_set({array_sql}))))"

    hits_by_document = (
        Lookup.store(items_by_phrase)
        .join_to(hits_by_phrase, ["phrase"], salt_by="doc_no")
        .groupBy("doc_no")
        .agg(
            F.expr(f"bigint(size({sorted_union_sql('hit')})) AS n_hit"),
            F.expr(
                f"{sorted_union_sql('IF(size(hit) > 0, items, NULL)')} AS exact_items"
            ),
            F.expr(f"{sorted_union_sql('items')} AS all_items"),
        )
    )
    return (
        index.documents()
        .join(hits_by_document, "doc_no", "left")
        .selectExpr(
            "doc_id",
            *DOCUMENT_KEY,
            "n_words",
            "zeroifnull(n_hit) AS n_hit",
            "coalesce(exact_items, array()) AS item_ids",
            "coalesce(array_except(all_items, exact_items), array()) AS near_item_ids",
            "zeroifnull(n_hit) > 0 AS contaminated",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which ``measure_contamination`` finds an exact match, keeping all columns."""
    contaminated = measure_contamination(documents, benchmark, window, slop=0).where(
        "contaminated"
    )
    contaminated_keys = Lookup.store(contaminated.select(*DOCUMENT_KEY).distinct())
    return unpack_document(
        contaminated_keys.join_to_few(
            pack_document(documents, *document_key()), DOCUMENT_KEY, "anti"
        )
    )
