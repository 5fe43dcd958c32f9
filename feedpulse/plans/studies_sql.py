"""DuckDB reference query for the linearized study, which involves no random sampling."""

from feedpulse.plans import defaults
from feedpulse.plans.experiments_sql import welch, with_units

_PAIRS = f"""
SELECT arm_a AS experiment, arm_a, arm_b, arm_b AS control_arm,
       DATE '{defaults.AB_WEEK.first}' AS start_date, DATE '{defaults.AB_WEEK.last}' AS end_date
FROM (VALUES (1, 2), (0, 3)) AS pairs (arm_a, arm_b)"""

LINEARIZED_STUDY = f"""{with_units(_PAIRS)}
SELECT arm_a, arm_b, units_a, units_b, control_ctr,
       linearized.t AS linearized_t, linearized.p_value AS linearized_p,
       plain.t AS ctr_t, plain.p_value AS ctr_p
FROM plans
JOIN (
    SELECT experiment, count(*) FILTER (is_a) AS units_a, count(*) FILTER (NOT is_a) AS units_b,
           max(control_ctr) AS control_ctr
    FROM every_plan GROUP BY ALL
) USING (experiment)
JOIN ({welch("every_plan", "linearized_likes", "experiment")}) AS linearized USING (experiment)
JOIN ({welch("every_plan", "ctr", "experiment")}) AS plain USING (experiment)
"""
