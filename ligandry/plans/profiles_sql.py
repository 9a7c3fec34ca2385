"""DuckDB reference SQL for the ``profiles`` jobs, over views named after the input tables."""

_DOUBLE_COLUMNS = (
    "molwt",
    "logp",
    "tpsa",
    "fractioncsp3",
    "molmr",
    "balabanj",
    "bertzct",
    "activity",
)

# `collection` replaces non-finite values with null; `flagged` adds the rule columns.
FLAGGED_CTE = f"""
collection AS (
    SELECT * REPLACE ({", ".join(f"IF(isfinite({c}), {c}, NULL) AS {c}" for c in _DOUBLE_COLUMNS)})
    FROM external_descriptors
),
flagged AS (
    SELECT *,
        (molwt > 500)::INT + (logp > 5)::INT + (numhdonors > 5)::INT + (numhacceptors > 10)::INT
            AS lipinski_violations,
        lipinski_violations <= 1 AS drug_like,
        numrotatablebonds <= 10 AND tpsa <= 140 AS veber_compliant,
        molwt <= 350 AND logp <= 3.5 AND numrotatablebonds <= 7 AND numhdonors <= 3
            AND numhacceptors <= 6 AND tpsa <= 90 AS lead_like
    FROM collection
)"""

_RULE_RESULTS_CTE = """
verdicts AS (
    SELECT *,
        unnest(['lipinski', 'veber', 'lead_like']) AS criteria,
        unnest([drug_like, veber_compliant, lead_like]) AS passes
    FROM flagged
)"""

RULE_FLAGS = f"""
WITH {FLAGGED_CTE}
SELECT compound_id, lipinski_violations, drug_like, veber_compliant, lead_like FROM flagged
"""

COMPOUND_SUBSETS_BY_RULE = f"""
WITH {FLAGGED_CTE}, {_RULE_RESULTS_CTE},
sizes AS (
    SELECT DISTINCT compound_id, coalesce(len(list_distinct(on_bits)), 0)::INT AS n_on
    FROM external_fingerprints
)
SELECT criteria, compound_id, compound_name, n_on
FROM verdicts LEFT JOIN sizes USING (compound_id)
WHERE passes
"""

RULE_PASS_RATES = f"""
WITH {FLAGGED_CTE}, {_RULE_RESULTS_CTE}
SELECT sublibrary, criteria,
    count(*) AS n_compounds,
    count(*) FILTER (passes) AS n_passing,
    count(*) FILTER (passes IS NULL) AS n_undecided,
    100 * n_passing / n_compounds AS percent_passing
FROM verdicts GROUP BY sublibrary, criteria
"""

VIOLATION_DISTRIBUTION = f"""
WITH {FLAGGED_CTE}
SELECT lipinski_violations,
    IF(lipinski_violations <= 1, 'Drug-like', 'Not Drug-like') AS drug_class,
    count(*) AS n_compounds,
    100 * count(*) / (SELECT count(*) FROM flagged) AS percent_of_all
FROM flagged WHERE lipinski_violations IS NOT NULL GROUP BY lipinski_violations
"""

DESCRIPTOR_STATISTICS = f"""
WITH {FLAGGED_CTE},
cells AS (
    SELECT
        unnest(['molwt', 'logp', 'tpsa', 'numhdonors', 'numhacceptors', 'numrotatablebonds'])
            AS descriptor_name,
        unnest([molwt, logp, tpsa, numhdonors, numhacceptors, numrotatablebonds]) AS x
    FROM collection
)
SELECT descriptor_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells GROUP BY descriptor_name
"""

WEIGHT_HISTOGRAM = """
WITH weights AS (SELECT molwt FROM external_descriptors WHERE isfinite(molwt)),
span AS (
    SELECT IF(min(molwt) = max(molwt), 0.5, 0) AS margin,
        min(molwt) - margin AS low, max(molwt) + margin AS high
    FROM weights HAVING count(*) > 0
),
filled AS (
    SELECT least(1 + floor(30 * (molwt - low) / (high - low)), 30)::INT AS bin_no, count(*) AS n
    FROM weights, span GROUP BY bin_no
),
bins AS (SELECT unnest(range(1, 31))::INT AS bin_no, low, high FROM span)
SELECT bin_no,
    low + (bin_no - 1) * (high - low) / 30 AS bin_low,
    low + bin_no * (high - low) / 30 AS bin_high,
    coalesce(n, 0) AS n_compounds
FROM bins LEFT JOIN filled USING (bin_no)
"""

DESCRIPTOR_CORRELATIONS = f"""
WITH {FLAGGED_CTE},
cells AS (
    SELECT compound_id,
        unnest(['molwt', 'logp', 'tpsa', 'numrotatablebonds', 'numaromaticrings']) AS descriptor,
        unnest([molwt, logp, tpsa, numrotatablebonds, numaromaticrings]) AS x
    FROM collection
)
SELECT a.descriptor AS descriptor_a, b.descriptor AS descriptor_b, count(a.x + b.x) AS n_rows,
    IF(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (compound_id) GROUP BY a.descriptor, b.descriptor
"""

CHEMICAL_SPACE_GRID = f"""
WITH {FLAGGED_CTE}
SELECT floor(logp / 0.5)::BIGINT AS logp_cell, floor(tpsa / 10)::BIGINT AS tpsa_cell,
    count(*) AS n_compounds, count(*) FILTER (drug_like) AS n_drug_like
FROM flagged WHERE logp IS NOT NULL AND tpsa IS NOT NULL GROUP BY logp_cell, tpsa_cell
"""

COMPLEXITY_BY_SIZE = """
SELECT heavyatomcount, count(*) AS n_compounds, min(bertzct) AS min_bertzct,
    avg(bertzct) AS mean_bertzct, max(bertzct) AS max_bertzct,
    first(compound_id ORDER BY bertzct DESC, compound_id) AS most_complex_id
FROM external_descriptors WHERE heavyatomcount IS NOT NULL AND isfinite(bertzct)
GROUP BY heavyatomcount
"""
