"""DuckDB reference SQL for the ``modelling`` features, over views named after the input tables."""

SCORING_FEATURES = """
WITH raw AS (
    SELECT compound_id,
        [molwt, logp, numhdonors, numhacceptors, tpsa, numrotatablebonds, numaromaticrings,
         numaliphaticrings, numheteroatoms, fractioncsp3, heavyatomcount, ringcount, molmr,
         balabanj, bertzct] AS descriptors
    FROM external_descriptors
)
SELECT compound_id,
    [IF(isfinite(x), x, 0) FOR x IN descriptors] AS features,
    (15 - len([x FOR x IN descriptors IF isfinite(x)]))::INT AS n_imputed,
    n_imputed > 0 AS imputed
FROM raw
"""
