"""DuckDB SQL for the expected final output of a stream, over views named after the input tables."""

from ligandry.plans.profiles_sql import FLAGGED_CTE

DAILY_RULE_RATES = f"""
WITH {FLAGGED_CTE}
SELECT make_timestamp(epoch_us(registered_at))::DATE AS registered_on,
    count(*) AS n_compounds,
    count(*) FILTER (drug_like) AS n_drug_like,
    count(*) FILTER (veber_compliant) AS n_veber,
    count(*) FILTER (lead_like) AS n_lead_like,
    avg(molwt) AS mean_molwt
FROM flagged WHERE registered_at IS NOT NULL GROUP BY registered_on
"""
