"""DuckDB SQL for screening stored fingerprints, over views named after the input tables."""

from ligandry.plans.profiles_sql import FLAGGED_CTE


def build_exploded_bits_sql(table: str, key: str) -> str:
    """Build SQL that explodes each fingerprint into its distinct bits and adds the bit count."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {key}) AS n_bits
    FROM (SELECT DISTINCT {key}, fp_spec, unnest(on_bits) AS bit_no FROM {table})
    WHERE bit_no IS NOT NULL"""


_SCORES = f"""
scores AS (
    SELECT query_id, compound_id, count(*)::INT AS n_shared,
        count(*) / (q.n_bits + c.n_bits - count(*)) AS similarity
    FROM ({build_exploded_bits_sql("external_queries", "query_id")}) q
    JOIN ({build_exploded_bits_sql("external_fingerprints", "compound_id")}) c USING (fp_spec, bit_no)
    GROUP BY query_id, compound_id, q.n_bits, c.n_bits
)"""

STRICT_HITS = f"WITH {_SCORES} SELECT * FROM scores WHERE similarity >= 0.7"

TOP_HITS = f"""
WITH {_SCORES}
SELECT query_id, compound_id, similarity,
    row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, compound_id)::INT AS hit_rank
FROM scores WHERE similarity >= 0.3 QUALIFY hit_rank <= 100
"""

HIT_COUNTS = f"""
WITH {_SCORES},
levels AS (SELECT query_id, query_name, unnest([30, 70]) AS threshold_percent FROM external_queries)
SELECT query_id, threshold_percent, coalesce(query_name, 'Query') AS query_name,
    count(*) FILTER (similarity >= threshold_percent / 100) AS n_hits,
    least(n_hits, 100) AS n_returned
FROM levels LEFT JOIN scores USING (query_id)
GROUP BY query_id, threshold_percent, levels.query_name
"""

FUSED_DRUG_LIKE_HITS = f"""
WITH {FLAGGED_CTE}, {_SCORES},
best AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY compound_id ORDER BY similarity DESC, query_id) = 1
)
SELECT compound_id, compound_name, query_id, similarity,
    row_number() OVER (ORDER BY similarity DESC, compound_id)::INT AS hit_rank
FROM best JOIN flagged USING (compound_id)
WHERE drug_like AND similarity >= 0.3 QUALIFY hit_rank <= 100
"""

ENRICHMENT = f"""
WITH {_SCORES},
measured AS (
    SELECT compound_id, activity >= 7 AS active FROM external_descriptors
    WHERE isfinite(activity) AND compound_id IN (SELECT compound_id FROM external_fingerprints)
),
hits AS (SELECT * FROM scores JOIN measured USING (compound_id) WHERE similarity >= 0.7),
counts AS (
    SELECT query_id, count(compound_id) AS n_hits, count(*) FILTER (active) AS n_active_hits
    FROM external_queries LEFT JOIN hits USING (query_id) GROUP BY query_id
)
SELECT *,
    n_active_hits / (SELECT nullif(count(*) FILTER (active), 0) FROM measured) AS recall,
    n_active_hits / nullif(n_hits, 0) / (SELECT nullif(avg(active::INT), 0) FROM measured)
        AS enrichment
FROM counts
"""
