"""DuckDB reference SQL for exact ``neighbourhoods`` results, using all-pairs comparison."""

from ligandry.plans.screens_sql import build_exploded_bits_sql

_PAIRS_CTE = f"""
bits AS ({build_exploded_bits_sql("external_fingerprints", "compound_id")}),
pairs AS MATERIALIZED (
    SELECT x.compound_id AS a, y.compound_id AS b,
        count(*) / (x.n_bits + y.n_bits - count(*)) AS similarity
    FROM bits x JOIN bits y USING (fp_spec, bit_no)
    WHERE x.compound_id != y.compound_id
    GROUP BY a, b, x.n_bits, y.n_bits HAVING similarity >= 0.3
),
compounds AS (SELECT DISTINCT compound_id FROM external_fingerprints),
measured AS (
    SELECT compound_id, activity FROM external_descriptors JOIN compounds USING (compound_id)
    WHERE isfinite(activity)
)"""

SIMILAR_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT a AS compound_a, b AS compound_b, similarity FROM pairs WHERE a < b AND similarity >= 0.7
"""

NEAREST_NEIGHBOURS = f"""
WITH {_PAIRS_CTE}
SELECT a AS compound_id,
    row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INT AS neighbour_rank,
    b AS neighbour_id, similarity
FROM pairs QUALIFY neighbour_rank <= 5
"""

ACTIVITY_CLIFFS = f"""
WITH {_PAIRS_CTE}
SELECT a AS stronger_id, b AS weaker_id, similarity,
    round(x.activity - y.activity, 6) AS activity_gap
FROM pairs JOIN measured x ON x.compound_id = a JOIN measured y ON y.compound_id = b
WHERE similarity >= 0.7 AND activity_gap >= 2
"""

NEIGHBOUR_ESTIMATES = f"""
WITH {_PAIRS_CTE},
nearest AS (
    SELECT a AS compound_id, b, similarity, activity
    FROM pairs JOIN measured ON measured.compound_id = b
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) <= 5
)
SELECT compound_id, count(b)::INT AS n_neighbours,
    first(b ORDER BY similarity DESC, b) AS nearest_id, max(similarity) AS nearest_similarity,
    sum(similarity * activity) / sum(similarity) AS estimate
FROM compounds LEFT JOIN nearest USING (compound_id)
WHERE compound_id NOT IN (SELECT compound_id FROM measured) GROUP BY compound_id
"""

ANALOGUE_SERIES = f"""
WITH RECURSIVE {_PAIRS_CTE},
reaches(compound_id, other) AS (
    SELECT compound_id, compound_id FROM compounds
    UNION
    SELECT compound_id, b FROM reaches JOIN pairs ON a = other AND similarity >= 0.7
),
series AS (SELECT compound_id, min(other) AS series_id FROM reaches GROUP BY compound_id)
SELECT *, count(*) OVER (PARTITION BY series_id) AS series_size FROM series
"""
