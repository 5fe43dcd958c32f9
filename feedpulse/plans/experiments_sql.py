"""DuckDB SQL reference queries for the deterministic experiment jobs."""

from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.plans import defaults
from feedpulse.plans.common_sql import CTR, LIKES, LOGS_CTE, VIEWS, explode_dimensions

# The five primes of the XXH64 specification.
_XXH_PRIME64_1 = 11400714785074694791
_XXH_PRIME64_2 = 14029467366897019727
_XXH_PRIME64_3 = 1609587929392839161
_XXH_PRIME64_4 = 9650029242287828579
_XXH_PRIME64_5 = 2870177450012600261


def _xxh64(table: str) -> str:
    """Build SQL that adds ``h``, the XXH64 hash (seed 0) of ``user_id``; DuckDB has no built-in."""
    modulus = f"{2**64}::UHUGEINT"
    steps = [
        f"h * {_XXH_PRIME64_2}::UHUGEINT",
        "(h << 31) | (h >> 33)",
        f"xor(h * {_XXH_PRIME64_1}::UHUGEINT, {_XXH_PRIME64_5 + 8}::UHUGEINT)",
        "(h << 27) | (h >> 37)",
        f"h * {_XXH_PRIME64_1}::UHUGEINT + {_XXH_PRIME64_4}::UHUGEINT",
        f"xor(h, h >> 33) * {_XXH_PRIME64_2}::UHUGEINT",
        f"xor(h, h >> 29) * {_XXH_PRIME64_3}::UHUGEINT",
        "xor(h, h >> 32)",
    ]
    query = f"SELECT *, (user_id::HUGEINT + {2**64})::UHUGEINT % {modulus} AS h FROM {table}"
    for step in steps:
        query = f"SELECT * REPLACE (({step}) % {modulus} AS h) FROM ({query})"
    return query


def _two_tailed_p_value(lower_limit: str, log_density: str) -> str:
    """Build SQL for twice the tail area above ``lower_limit`` (log-scale trapezoidal rule)."""
    log_density_expr = log_density.replace("{x}", f"({lower_limit} + exp(k / 8))")
    return f"list_sum(list_transform(range(-260, 261), lambda k: exp(k / 8 + {log_density_expr}))) / 4"


_STUDENT_P = _two_tailed_p_value(
    "abs(t)",
    "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2"
    " - (df + 1) / 2 * ln(1 + {x} ** 2 / df)",
)
_NORMAL_P = _two_tailed_p_value("abs(z)", "-ln(2 * pi()) / 2 - {x} ** 2 / 2")


def welch(table: str, value: str, keys: str) -> str:
    """Build SQL for Welch's t-test of ``value`` per ``keys``, with arms split by ``is_a``."""
    arm_stats = ", ".join(
        f"""count(x) FILTER ({condition}) AS n_{arm}, avg(x) FILTER ({condition}) AS mean_{arm},
            var_samp(x) FILTER ({condition}) / n_{arm} AS e_{arm}"""
        for arm, condition in (("a", "is_a"), ("b", "NOT is_a"))
    )
    return f"""
SELECT *, {_STUDENT_P} AS p_value FROM (
    SELECT {keys}, n_a, n_b, mean_a, mean_b,
           (mean_a - mean_b) / sqrt(CASE WHEN e_a + e_b > 1e-28 THEN e_a + e_b END) AS t,
           CASE WHEN t IS NOT NULL
                THEN (e_a + e_b) ** 2 / (e_a ** 2 / (n_a - 1) + e_b ** 2 / (n_b - 1)) END AS df
    FROM (SELECT {keys}, {arm_stats} FROM (SELECT *, {value} AS x FROM {table}) GROUP BY {keys})
)"""


def _mann_whitney(table: str, value: str) -> str:
    return f"""
SELECT *, CASE WHEN z <= 0 THEN 1 ELSE {_NORMAL_P} END AS p_value FROM (
    SELECT experiment, n_a, n_b,
           CASE WHEN n_a * n_b > 0 THEN rank_sum - n_a * (n_a + 1) / 2 END AS u,
           (abs(u - n_a * n_b / 2) - 0.5)
               / nullif(sqrt(n_a * n_b / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0) AS z
    FROM (
        SELECT experiment, count(*) FILTER (is_a) AS n_a, count(*) FILTER (NOT is_a) AS n_b,
               count(is_a) AS n, sum(place + (tied - 1) / 2) FILTER (is_a) AS rank_sum,
               sum(tied * tied - 1) AS ties
        FROM plans LEFT JOIN (
            SELECT experiment, is_a,
                   rank() OVER (PARTITION BY experiment ORDER BY {value}) AS place,
                   count(*) OVER (PARTITION BY experiment, {value}) AS tied
            FROM {table} WHERE {value} IS NOT NULL
        ) USING (experiment) GROUP BY experiment
    )
)"""


def with_units(plans_query: str = "FROM experiment_plans") -> str:
    """Build the CTEs for ``plans``, ``arms``, ``trial`` (their feed rows) and per-unit metrics."""
    return f"""
WITH {LOGS_CTE},
plans AS ({plans_query}),
arms AS (SELECT *, unnest([arm_a, arm_b]) AS exp_group, unnest([true, false]) AS is_a FROM plans),
trial AS (
    FROM arms JOIN feed USING (exp_group)
    WHERE user_id IS NOT NULL AND day BETWEEN start_date AND end_date
),
units AS (
    SELECT experiment, exp_group, is_a, control_arm, user_id,
           {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM trial GROUP BY ALL
),
measured AS (
    SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
           sum(likes) FILTER (exp_group = control_arm) OVER whole
               / nullif(sum(views) FILTER (exp_group = control_arm) OVER whole, 0) AS control_ctr,
           (likes + 0.5::DOUBLE * arm_ctr) / (views + 0.5::DOUBLE) AS smoothed_ctr,
           likes - control_ctr * views AS linearized_likes
    FROM units
    WINDOW arm AS (PARTITION BY experiment, exp_group), whole AS (PARTITION BY experiment)
),
every_plan AS (SELECT experiment, measured.* EXCLUDE (experiment)
               FROM plans LEFT JOIN measured USING (experiment)),
buckets AS (
    SELECT experiment, exp_group, is_a, (h % 75)::INT AS bucket, count(*) AS units,
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM ({_xxh64("units")}) GROUP BY ALL
)"""


_UNITS_CTE = with_units()
_UNIT_COLUMNS = "experiment, exp_group, user_id, likes, views"

EXPERIMENT_UNITS = f"{_UNITS_CTE} SELECT {_UNIT_COLUMNS}, ctr FROM units"
SMOOTHED_CTR_UNITS = (
    f"{_UNITS_CTE} SELECT {_UNIT_COLUMNS}, arm_ctr, smoothed_ctr FROM measured"
)
LINEARIZED_LIKES_UNITS = (
    f"{_UNITS_CTE} SELECT {_UNIT_COLUMNS}, control_ctr, linearized_likes FROM measured"
)
HASH_BUCKET_CTR = f"{_UNITS_CTE} SELECT * EXCLUDE (is_a) FROM buckets"

ARM_SUMMARY = f"""{_UNITS_CTE}
SELECT experiment, exp_group, count(user_id) AS units, count(ctr) AS rated_units,
       coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_ctr,
       stddev_samp(ctr) AS sd_ctr, min(ctr) AS min_ctr, max(ctr) AS max_ctr
FROM arms LEFT JOIN units USING (experiment, exp_group) GROUP BY ALL
"""

ARM_CROSSOVERS = f"""
WITH {LOGS_CTE}
SELECT experiment, user_id, string_agg(exp_group, ',' ORDER BY exp_group) AS arms,
       sum(n)::BIGINT AS row_count, first(exp_group ORDER BY n DESC, exp_group) AS main_arm,
       (sum(n) - max(n))::BIGINT AS stray_rows,
       bool_or(exp_group = arm_a) AND bool_or(exp_group = arm_b) AS in_both
FROM (
    SELECT experiment, arm_a, arm_b, user_id, exp_group, count(*) AS n
    FROM experiment_plans JOIN feed ON day BETWEEN start_date AND end_date
    WHERE user_id IS NOT NULL AND exp_group IS NOT NULL GROUP BY ALL
)
GROUP BY experiment, user_id HAVING count(*) > 1 AND bool_or(exp_group IN (arm_a, arm_b))
"""

SAMPLE_RATIO_TEST = f"""{_UNITS_CTE}
SELECT *, {_NORMAL_P} AS p_value FROM (
    SELECT experiment, count(*) FILTER (is_a) AS n_a, count(*) FILTER (NOT is_a) AS n_b,
           (n_a - n_b) / sqrt(nullif(n_a + n_b, 0)) AS z
    FROM every_plan GROUP BY experiment
)
"""

CTR_HISTOGRAM = f"""{_UNITS_CTE}
SELECT *, units / nullif(sum(units) OVER (PARTITION BY experiment, exp_group), 0) AS share
FROM (
    SELECT experiment, exp_group, bin::INT AS bin, bin / 20 AS bin_low, count(user_id) AS units
    FROM (SELECT experiment, exp_group, unnest(range(20)) AS bin FROM arms)
    LEFT JOIN (SELECT *, least(20 * likes // views, 19) AS bin FROM units WHERE views > 0)
    USING (experiment, exp_group, bin) GROUP BY ALL
)
"""

_TESTS = {
    "welch": ("t", welch("every_plan", "ctr", "experiment")),
    "smoothed_welch": ("t", welch("every_plan", "smoothed_ctr", "experiment")),
    "linearized_welch": ("t", welch("every_plan", "linearized_likes", "experiment")),
    "mann_whitney": ("u", _mann_whitney("units", "ctr")),
    "bucket_mann_whitney": ("u", _mann_whitney("buckets", "bucket_ctr")),
}

WELCH_CTR_TEST = _UNITS_CTE + _TESTS["welch"][1]
SMOOTHED_CTR_TEST = _UNITS_CTE + _TESTS["smoothed_welch"][1]
LINEARIZED_LIKES_TEST = _UNITS_CTE + _TESTS["linearized_welch"][1]
MANN_WHITNEY_CTR_TEST = _UNITS_CTE + _TESTS["mann_whitney"][1]
BUCKET_MANN_WHITNEY_TEST = _UNITS_CTE + _TESTS["bucket_mann_whitney"][1]

SCORECARD = _UNITS_CTE + " UNION ALL ".join(f"""
SELECT experiment, '{method}' AS method, n_a, n_b, {statistic} AS statistic, p_value,
       coalesce(p_value <= 0.05, false) AS significant
FROM ({query})""" for method, (statistic, query) in _TESTS.items())

# The sum of the normal quantiles for a two-sided 5% test and for 80% power.
_MDE_MULTIPLIER = 1.959963984540054 + 0.841621233572914

SENSITIVITY = f"""{_UNITS_CTE},
per_method AS (
    SELECT experiment, is_a,
           unnest(['welch', 'smoothed_welch', 'linearized_welch']) AS method,
           unnest([ctr, smoothed_ctr, linearized_likes]) AS unscaled,
           unnest([ctr, smoothed_ctr, linearized_likes / nullif(treated_views, 0)]) AS x
    FROM plans LEFT JOIN (
        SELECT *, avg(views) FILTER (exp_group <> control_arm) OVER (PARTITION BY experiment)
            AS treated_views
        FROM measured
    ) USING (experiment)
)
SELECT experiment, method,
       count(unscaled) FILTER (is_a) AS n_a, count(unscaled) FILTER (NOT is_a) AS n_b,
       avg(x) FILTER (is_a) - avg(x) FILTER (NOT is_a) AS ctr_gap,
       sqrt(var_samp(x) FILTER (is_a) / count(x) FILTER (is_a)
            + var_samp(x) FILTER (NOT is_a) / count(x) FILTER (NOT is_a)) AS standard_error,
       {_MDE_MULTIPLIER} * standard_error AS detectable_gap
FROM per_method GROUP BY experiment, method
"""

WELCH_BY_SEGMENT = f"""{_UNITS_CTE},
members AS (
    SELECT experiment, dimension, dimensions_value, is_a, user_id, {CTR} AS ctr
    FROM ({explode_dimensions("trial", ATTRIBUTES)}) GROUP BY ALL
)
{welch("members", "ctr", "experiment, dimension, dimensions_value")}
"""

_CUMULATIVE_UNITS_CTE = f"""{_UNITS_CTE},
calendar AS (
    SELECT experiment, unnest(generate_series(
        start_date, least(end_date, DATE '{defaults.RUN_DATE}' - 1), INTERVAL 1 DAY
    ))::DATE AS through_date
    FROM plans
),
user_days AS (
    SELECT experiment, day, is_a, exp_group = control_arm AS is_control, user_id,
           {LIKES} AS likes, {VIEWS} AS views
    FROM trial GROUP BY ALL
),
so_far AS (
    SELECT calendar.experiment, through_date, is_a, is_control, user_id,
           sum(likes) AS likes, sum(views) AS views
    FROM calendar
    LEFT JOIN user_days ON user_days.experiment = calendar.experiment AND day <= through_date
    GROUP BY ALL
)"""

ALWAYS_VALID_CTR_TEST = f"""{_CUMULATIVE_UNITS_CTE},
residuals AS (
    SELECT *, likes - views * sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS residual
    FROM so_far WINDOW arm AS (PARTITION BY experiment, through_date, is_a)
),
sides AS (
    SELECT experiment, through_date, is_a, count(user_id) AS n,
           sum(likes) / nullif(sum(views), 0) AS ctr,
           if(n >= 30, var_samp(residual) / n / nullif(avg(views), 0) ** 2, NULL) AS error
    FROM residuals GROUP BY experiment, through_date, is_a
),
looks AS (
    SELECT experiment, through_date, coalesce(max(n) FILTER (is_a), 0) AS n_a,
           coalesce(max(n) FILTER (NOT is_a), 0) AS n_b,
           max(ctr) FILTER (is_a) - max(ctr) FILTER (NOT is_a) AS ctr_diff,
           sqrt(max(error) FILTER (is_a) + max(error) FILTER (NOT is_a)) AS se
    FROM sides GROUP BY ALL
),
mixed AS (
    SELECT *, nullif(se, 0) ** 2 AS v, 0.02::DOUBLE ** 2 AS w,
           sqrt((v + w) / v) * exp(-w * ctr_diff ** 2 / (2 * v * (v + w))) AS inverse_ratio,
           sqrt(v * (v + w) / w * ln((v + w) / v / 0.05 ** 2)) AS margin
    FROM looks
),
tested AS (
    SELECT experiment, through_date, n_a, n_b, ctr_diff, se,
           min(if(inverse_ratio > 1, 1, inverse_ratio)) OVER earlier AS p_value,
           max(ctr_diff - margin) OVER earlier AS diff_low,
           min(ctr_diff + margin) OVER earlier AS diff_high
    FROM mixed WINDOW earlier AS (PARTITION BY experiment ORDER BY through_date)
)
SELECT *, coalesce(p_value <= 0.05, false) AS significant,
       min(through_date) FILTER (p_value <= 0.05)
           OVER (PARTITION BY experiment ORDER BY through_date) AS stopped_at
FROM tested
"""

LINEARIZED_TEST_BY_DAY = f"""{_CUMULATIVE_UNITS_CTE},
rated AS (
    SELECT *, sum(likes) FILTER (is_control) OVER test
                  / nullif(sum(views) FILTER (is_control) OVER test, 0) AS control_ctr
    FROM so_far WINDOW test AS (PARTITION BY experiment, through_date)
)
SELECT sizes.*, t, df, p_value
FROM (
    SELECT experiment, through_date, count(*) FILTER (is_a) AS n_a,
           count(*) FILTER (NOT is_a) AS n_b, control_ctr
    FROM rated GROUP BY ALL
) AS sizes
JOIN ({welch("rated", "likes - control_ctr * views", "experiment, through_date")})
USING (experiment, through_date)
"""

_ARM_STATS_COLUMNS = ", ".join(
    f"max({stat}) FILTER ({condition}) AS {stat}_{arm}"
    for stat in ("n", "ctr", "se")
    for arm, condition in (("a", "is_a"), ("b", "NOT is_a"))
)

DELTA_METHOD_TEST = f"""{_UNITS_CTE},
errors AS (
    SELECT experiment, is_a, count(*) AS n, max(arm_ctr) AS ctr,
           sqrt(var_samp(likes - arm_ctr * views) / n) / nullif(avg(views), 0) AS se
    FROM measured GROUP BY experiment, is_a
)
SELECT *, {_NORMAL_P} AS p_value, coalesce(abs(z) >= 1.959963984540054, false) AS significant
FROM (
    SELECT experiment, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, ctr_a, ctr_b,
           ctr_a - ctr_b AS ctr_diff, se_a, se_b, sqrt(se_a ** 2 + se_b ** 2) AS se,
           ctr_diff - 1.959963984540054 * se AS diff_low,
           ctr_diff + 1.959963984540054 * se AS diff_high, ctr_diff / nullif(se, 0) AS z
    FROM (SELECT experiment, {_ARM_STATS_COLUMNS}
          FROM plans LEFT JOIN errors USING (experiment) GROUP BY experiment)
)
"""

PRE_PERIOD_ADJUSTED_TEST = f"""{_UNITS_CTE},
earlier AS (
    SELECT experiment, user_id, {LIKES} AS pre_likes, {VIEWS} AS pre_views
    FROM plans JOIN feed ON day BETWEEN start_date - 28 AND start_date - 1 GROUP BY ALL
),
paired AS (
    SELECT experiment, is_a, linearized_likes AS y,
           coalesce(sum(pre_likes) OVER whole / nullif(sum(pre_views) OVER whole, 0), 0) AS k,
           coalesce(pre_likes - k * pre_views, 0) AS covariate
    FROM every_plan LEFT JOIN earlier USING (experiment, user_id)
    WINDOW whole AS (PARTITION BY experiment)
),
slopes AS (
    SELECT experiment,
           CASE WHEN count(y) = 0 THEN NULL WHEN min(covariate) = max(covariate) THEN 0
                ELSE covar_samp(covariate, y) / var_samp(covariate) END AS theta
    FROM paired GROUP BY experiment
),
adjusted AS (SELECT *, y - theta * covariate AS rest FROM paired JOIN slopes USING (experiment)),
gains AS (
    SELECT experiment, theta, avg(y) FILTER (is_a) - avg(y) FILTER (NOT is_a) AS raw_diff,
           1 - var_samp(rest) / nullif(var_samp(y), 0) AS variance_reduction
    FROM adjusted GROUP BY ALL
)
SELECT experiment, n_a, n_b, theta, raw_diff, mean_a - mean_b AS adjusted_diff, t, df, p_value,
       variance_reduction
FROM ({welch("adjusted", "rest", "experiment")}) JOIN gains USING (experiment)
"""

GUARDRAIL_TESTS = f"""{_UNITS_CTE},
entries AS (
    SELECT experiment, is_a, end_date, user_id, min(time) AS entry
    FROM trial WHERE day < DATE '{defaults.RUN_DATE}' GROUP BY ALL
),
activity AS (
    SELECT experiment, is_a, user_id,
           count(*) FILTER (day <= end_date AND action = 'view') AS views,
           count(receiver_id) FILTER (day <= end_date) AS messages_sent,
           count(DISTINCT day) FILTER (day <= end_date) AS active_days,
           max(if(DATE '{defaults.RUN_DATE}' - end_date > 7,
                  (day - end_date BETWEEN 1 AND 7)::BIGINT, NULL)) AS returned
    FROM entries JOIN both_logs USING (user_id)
    WHERE time >= entry AND day < DATE '{defaults.RUN_DATE}' GROUP BY ALL
),
outcomes AS (
    FROM (SELECT experiment,
                 unnest(['views', 'messages_sent', 'active_days', 'returned']) AS metric FROM plans)
    LEFT JOIN (
        FROM activity UNPIVOT (value FOR metric IN (views, messages_sent, active_days, returned))
    ) USING (experiment, metric)
),
tests AS MATERIALIZED ({welch("outcomes", "value", "experiment, metric")}),
scaled AS (
    SELECT *, p_value * (SELECT count(*) FROM tests other
                         WHERE other.experiment = tests.experiment
                           AND other.p_value >= tests.p_value) AS bound
    FROM tests
)
SELECT experiment, metric, n_a, n_b, mean_a, mean_b, t, p_value,
       if(p_value IS NULL, NULL,
          least(max(bound) OVER (PARTITION BY experiment ORDER BY p_value), 1)) AS p_adjusted,
       coalesce(p_adjusted <= 0.05
                AND if(control_arm = arm_a, mean_a > mean_b, mean_b > mean_a), false) AS harmed
FROM scaled JOIN plans USING (experiment)
"""
