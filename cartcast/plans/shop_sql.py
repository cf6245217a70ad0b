"""Plain-SQL statements of what the reports compute, used as independent checks.

The statements run on DuckDB over views named ``behavior_log``,
``item_catalog`` and ``user_allowlist``.  They restate each report as
self-joins and plain aggregates (no windows over days), so they check the
window-based Spark plans rather than repeat them.
"""

from __future__ import annotations

# Shared definitions: valid rows, the catalog log, daily counts and day bounds.
SHOP_CTES = r"""
parsed AS (
    SELECT *, trim(time, ' ' || chr(9)) AS trimmed FROM behavior_log
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
             THEN CAST(try_strptime(trimmed, '%Y-%m-%d %H') AS TIMESTAMP) END AS event_time
    FROM parsed
),
valid_rows AS (
    SELECT * FROM checked
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
),
catlog AS (
    SELECT user_id, item_id, behavior_type, event_time AS time FROM valid_rows
    WHERE item_id IN (SELECT item_id FROM item_catalog)
),
daily_all AS (
    SELECT CAST(time AS DATE) AS time_day, user_id, item_id,
        CAST(count(*) FILTER (WHERE behavior_type = 1) AS BIGINT) AS type_1,
        CAST(count(*) FILTER (WHERE behavior_type = 2) AS BIGINT) AS type_2,
        CAST(count(*) FILTER (WHERE behavior_type = 3) AS BIGINT) AS type_3,
        CAST(count(*) FILTER (WHERE behavior_type = 4) AS BIGINT) AS type_4
    FROM catlog GROUP BY 1, 2, 3
),
daily AS (
    SELECT * FROM daily_all
    WHERE user_id IN (SELECT user_id FROM daily_all WHERE type_4 > 0)
),
bounds AS (
    SELECT CAST(min(event_time) AS DATE) AS s, CAST(max(event_time) AS DATE) AS l FROM valid_rows
)
"""


def with_shop(body: str, extra_ctes: str = "") -> str:
    """A full statement: the shared definitions, optional extra CTEs, then ``body``."""
    ctes = SHOP_CTES.rstrip()
    if extra_ctes.strip():
        ctes += ",\n" + extra_ctes.strip()
    return f"WITH {ctes}\n{body.strip()}\n"


def candidate_join(daily: str = "daily") -> str:
    """Rows ``a, b, c`` of one pair on three consecutive days, with ``a.time_day + 3``
    as the target day and the pair's row on that day as ``d`` (if any)."""
    return f"""
    FROM {daily} a
    JOIN {daily} b ON b.user_id = a.user_id AND b.item_id = a.item_id
                  AND b.time_day = a.time_day + 1
    JOIN {daily} c ON c.user_id = a.user_id AND c.item_id = a.item_id
                  AND c.time_day = a.time_day + 2
    LEFT JOIN {daily} d ON d.user_id = a.user_id AND d.item_id = a.item_id
                  AND d.time_day = a.time_day + 3
    """


FEATURE_SELECT = """
    c.type_1 AS type_1_before1, c.type_2 AS type_2_before1, c.type_3 AS type_3_before1,
    b.type_1 + c.type_1 AS continuity_2_days_type1,
    b.type_2 + c.type_2 AS continuity_2_days_type2,
    b.type_3 + c.type_3 AS continuity_2_days_type3,
    a.type_1 + b.type_1 + c.type_1 AS continuity_3_days_type1,
    a.type_2 + b.type_2 + c.type_2 AS continuity_3_days_type2,
    a.type_3 + b.type_3 + c.type_3 AS continuity_3_days_type3
"""

LABEL_SELECT = "CAST(CASE WHEN coalesce(d.type_4, 0) > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS labels"


def training_rows_sql(target_day: str, daily: str = "daily") -> str:
    """Training rows for the target day given as a SQL date expression."""
    return f"""
    SELECT a.user_id, a.item_id, {FEATURE_SELECT}, {LABEL_SELECT}
    {candidate_join(daily)}
    WHERE a.time_day + 3 = {target_day}
    """


TRAINING_SET_CTE = f"train AS ({training_rows_sql('(SELECT l - 1 FROM bounds)')})"

# x from the fixed signal, s = x / (1 + x)
FIXED_SCORE_CTE = """
scored AS (
    SELECT *, x / (1.0 + x) AS s FROM (
        SELECT *, continuity_2_days_type3 + 0.5 * continuity_2_days_type2
                  + 0.1 * type_1_before1 AS x
        FROM train)
)
"""

# Day offset of the scoring set: the day after the log ends.
SCORING_SET_CTE = """
score_candidates AS (
    SELECT a.user_id, a.item_id,
        c.type_1 AS type_1_before1, c.type_2 AS type_2_before1, c.type_3 AS type_3_before1,
        b.type_1 + c.type_1 AS continuity_2_days_type1,
        b.type_2 + c.type_2 AS continuity_2_days_type2,
        b.type_3 + c.type_3 AS continuity_2_days_type3
    FROM daily a
    JOIN daily b ON b.user_id = a.user_id AND b.item_id = a.item_id AND b.time_day = a.time_day + 1
    JOIN daily c ON c.user_id = a.user_id AND c.item_id = a.item_id AND c.time_day = a.time_day + 2
    WHERE a.time_day + 3 = (SELECT l + 1 FROM bounds)
),
scoring AS (
    SELECT * FROM score_candidates WHERE user_id IN (SELECT user_id FROM user_allowlist)
)
"""
