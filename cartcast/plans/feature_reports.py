"""Feature tables: training, test and scoring sets, the stacked range of
training days, lag counts, trailing totals, candidates and coverage.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame;
each ``*_SQL`` constant states the same result with day self-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.geohash import ALPHABET
from cartcast.operators import context, evaluation, features, places
from cartcast.plans.shop import ShopData
from cartcast.plans.shop_sql import (FEATURE_SELECT, LABEL_SELECT, SCORING_SET_CTE,
                                     candidate_join, training_rows_sql, with_shop)
from cartcast.plans.staging import StageRunner
from cartcast.session import fresh_location
from cartcast.sources.stage import written

DAY = dt.timedelta(days=1)


def training_set(spark: SparkSession, folder: str, target_day: dt.date | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Nine trailing features and the next-day label; default target: the day before the last.

    The set is written to ``out_dir`` (default: a fresh folder), replacing what is there."""
    rows = ShopData.from_folder(spark, folder).training_set(target_day)
    return written(rows, out_dir or fresh_location(spark, "training_set"))


TRAINING_SET_SQL = with_shop(training_rows_sql("(SELECT l - 1 FROM bounds)"))


def test_set(spark: SparkSession, folder: str, target_day: dt.date | None = None,
             out_dir: str | None = None) -> DataFrame:
    """The same rows one day later (target: the last event day), an out-of-time test set, written likewise."""
    rows = ShopData.from_folder(spark, folder).test_set(target_day)
    return written(rows, out_dir or fresh_location(spark, "test_set"))


TEST_SET_SQL = with_shop(training_rows_sql("(SELECT l FROM bounds)"))


def scoring_set(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled features for the day after the log ends, listed users only; reports the number
    of rows before and after the allowlist."""
    shop = ShopData.from_folder(spark, folder)
    runner = StageRunner(spark, fresh_location(spark, "scoring_set"))
    rows = runner.stage("all_users", lambda: shop.scoring_set(allowlisted=False))
    listed = features.restrict_to_allowlist(rows, shop.allowlist)
    runner.report("rows", {"before_allowlist": rows.count(), "after_allowlist": listed.count()})
    return listed


SCORING_SET_SQL = with_shop("SELECT * FROM scoring", SCORING_SET_CTE)


def training_set_range(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of every target day from the fourth log day to the day before
    the last, stacked with ``target_day`` and written in one folder per day."""
    rows = ShopData.from_folder(spark, folder).training_set_range()
    return written(rows, fresh_location(spark, "training_set_range"), partition_by="target_day")


TRAINING_SET_RANGE_SQL = with_shop(f"""
SELECT a.time_day + 3 AS target_day, a.user_id, a.item_id, {FEATURE_SELECT}, {LABEL_SELECT}
{candidate_join()}
WHERE a.time_day + 3 BETWEEN (SELECT s + 3 FROM bounds) AND (SELECT l - 1 FROM bounds)
""")


def test_set_range(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows of every target day from the fourth log day through the last,
    stacked with ``target_day``: out-of-time evaluation over many days."""
    shop = ShopData.from_folder(spark, folder)
    return features.training_rows_range(shop.daily_counts, shop.first_day + 3 * DAY,
                                        shop.last_day)


TEST_SET_RANGE_SQL = with_shop(f"""
SELECT a.time_day + 3 AS target_day, a.user_id, a.item_id, {FEATURE_SELECT}, {LABEL_SELECT}
{candidate_join()}
WHERE a.time_day + 3 BETWEEN (SELECT s + 3 FROM bounds) AND (SELECT l FROM bounds)
""")


def training_set_no_leak(spark: SparkSession, folder: str, target_day: dt.date | None = None,
                         buyers_before: dt.date | None = None) -> DataFrame:
    """The training set with buyers chosen only from purchases before a cut-off
    day (default: the target day), so later purchases cannot select rows."""
    last = ShopData.from_folder(spark, folder).last_day
    day = target_day or last - DAY
    shop = ShopData.from_folder(spark, folder, buyers_before=buyers_before or day)
    return features.training_rows(shop.days_before(day), day)


TRAINING_SET_NO_LEAK_SQL = with_shop(
    training_rows_sql("(SELECT l - 1 FROM bounds)", "daily_early"),
    """daily_early AS (
        SELECT * FROM daily_all WHERE user_id IN (
            SELECT user_id FROM daily_all
            WHERE type_4 > 0 AND time_day < (SELECT l - 1 FROM bounds)))""")


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every target day from the fourth log day to the day after the log ends,
    the pairs active on each of the three days before it."""
    shop = ShopData.from_folder(spark, folder)
    first = shop.first_day + features.LOOKBACK_DAYS * DAY
    return features.candidate_keys(shop.daily_counts, first, shop.last_day + DAY)


CANDIDATE_PAIRS_SQL = with_shop(f"""
SELECT a.time_day + 3 AS target_day, a.user_id, a.item_id
{candidate_join()}
WHERE a.time_day + 3 BETWEEN (SELECT s + 3 FROM bounds) AND (SELECT l + 1 FROM bounds)
""")


def offer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """For every candidate pair: how far the item's nearest offer lies from where the user was last
    seen before the target day, in km (null if either place is unknown)."""
    shop = ShopData.from_folder(spark, folder)
    first, last = shop.first_day + features.LOOKBACK_DAYS * DAY, shop.last_day + DAY
    return places.offer_distance(features.candidate_keys(shop.daily_counts, first, last), shop.valid_log(),
                                 shop.tables.catalog(spark, ("item_id", "item_geohash")), first, last)


def _centre_sql(place: str) -> str:
    """Latitude and longitude of a geohash's centre in degrees, bit by bit."""
    def axis(first_bit: int, degrees: int) -> str:
        return f"""{degrees} * (2 * (list_sum([
            (((instr('{ALPHABET}', substr({place}, b // 5 + 1, 1)) - 1) >> (4 - b % 5)) & 1) * pow(2.0, -(b // 2 + 1))
            for b in range({first_bit}, 5 * least(length({place}), 20), 2)])
            + pow(2.0, -((5 * least(length({place}), 20) + {1 - first_bit}) // 2 + 1))) - 1)"""

    return f"{axis(1, 90)} AS lat, {axis(0, 180)} AS lon"


OFFER_DISTANCE_SQL = with_shop("""
SELECT p.target_day, p.user_id, p.item_id,
       min(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - o.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(o.lat)) * pow(sin(radians(s.lon - o.lon) / 2), 2)))))
           FILTER (WHERE s.lat IS NOT NULL AND o.lat IS NOT NULL) AS distance_km
FROM pairs p
LEFT JOIN seen s ON s.user_id = p.user_id AND s.target_day = p.target_day
LEFT JOIN offers o ON o.item_id = p.item_id
GROUP BY ALL
""", f"""
pairs AS (
    SELECT a.time_day + 3 AS target_day, a.user_id, a.item_id
    {candidate_join()}
    WHERE a.time_day + 3 BETWEEN (SELECT s + 3 FROM bounds) AND (SELECT l + 1 FROM bounds)
),
offers AS (
    SELECT item_id, {_centre_sql('place')}
    FROM (SELECT DISTINCT item_id, lower(trim(item_geohash, ' ' || chr(9))) AS place FROM item_catalog)
    WHERE regexp_full_match(place, '[0-9b-hjkmnp-z]+')
),
seen AS (
    SELECT user_id, target_day, {_centre_sql('place')}
    FROM (SELECT d.user_id, d.target_day, v.place
          FROM (SELECT DISTINCT user_id, target_day FROM pairs) d
          JOIN (SELECT *, lower(trim(user_geohash, ' ' || chr(9))) AS place FROM valid_rows) v
            ON v.user_id = d.user_id AND CAST(v.event_time AS DATE) < d.target_day
           AND regexp_full_match(v.place, '[0-9b-hjkmnp-z]+')
          QUALIFY row_number() OVER (PARTITION BY d.user_id, d.target_day
                                     ORDER BY v.event_time DESC, v.arrived_at DESC, v.place) = 1)
)
""")


def candidate_context_features(spark: SparkSession, folder: str) -> DataFrame:
    """For every candidate pair: the user's activity, the item's popularity and the user's
    interest in other items of its category over the three days before the target day."""
    shop = ShopData.from_folder(spark, folder)
    catalog = shop.tables.catalog(spark, ("item_id", "item_category"))
    first = shop.first_day + features.LOOKBACK_DAYS * DAY
    return context.candidate_context(shop.daily_counts, catalog, first, shop.last_day + DAY)


CANDIDATE_CONTEXT_FEATURES_SQL = with_shop("""
SELECT k.target_day, k.user_id, k.item_id,
       CAST(u.actions AS BIGINT) AS user_actions, CAST(u.purchases AS BIGINT) AS user_purchases,
       CAST(i.actions AS BIGINT) AS item_actions, CAST(i.purchases AS BIGINT) AS item_purchases, i.users AS item_users,
       CAST(coalesce(r.actions, 0) AS BIGINT) AS rival_actions
FROM cand k
JOIN (SELECT c.target_day, c.user_id, sum(d.type_1 + d.type_2 + d.type_3) AS actions, sum(d.type_4) AS purchases
      FROM (SELECT DISTINCT target_day, user_id FROM cand) c JOIN daily d
        ON d.user_id = c.user_id AND d.time_day BETWEEN c.target_day - 3 AND c.target_day - 1
      GROUP BY 1, 2) u ON u.target_day = k.target_day AND u.user_id = k.user_id
JOIN (SELECT c.target_day, c.item_id, sum(d.type_1 + d.type_2 + d.type_3) AS actions, sum(d.type_4) AS purchases,
             count(DISTINCT d.user_id) AS users
      FROM (SELECT DISTINCT target_day, item_id FROM cand) c JOIN daily d
        ON d.item_id = c.item_id AND d.time_day BETWEEN c.target_day - 3 AND c.target_day - 1
      GROUP BY 1, 2) i ON i.target_day = k.target_day AND i.item_id = k.item_id
LEFT JOIN (SELECT c.target_day, c.user_id, c.item_id, sum(d.type_1 + d.type_2 + d.type_3) AS actions
      FROM cand c JOIN category own ON own.item_id = c.item_id
      JOIN daily d ON d.user_id = c.user_id AND d.item_id <> c.item_id
                  AND d.time_day BETWEEN c.target_day - 3 AND c.target_day - 1
      JOIN category other ON other.item_id = d.item_id AND other.category = own.category
      GROUP BY 1, 2, 3) r ON r.target_day = k.target_day AND r.user_id = k.user_id AND r.item_id = k.item_id
""", f"""cand AS (
    SELECT a.time_day + 3 AS target_day, a.user_id, a.item_id {candidate_join()}
    WHERE a.time_day + 3 BETWEEN (SELECT s + 3 FROM bounds) AND (SELECT l + 1 FROM bounds)),
category AS (SELECT item_id, min(item_category) AS category FROM item_catalog GROUP BY item_id)""")


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the features to be scored lie from those the forecast is trained on."""
    shop = ShopData.from_folder(spark, folder)
    return evaluation.feature_drift(shop.training_set_range(), shop.scoring_set(),
                                    features.BEFORE1_COLUMNS + features.CONTINUITY2_COLUMNS)


_DRIFTING = ", ".join(features.BEFORE1_COLUMNS + features.CONTINUITY2_COLUMNS)
FEATURE_DRIFT_SQL = with_shop("""
SELECT f.feature, f.n_train AS training_rows, f.n_score AS scoring_rows, f.m_train AS training_mean, f.m_score AS scoring_mean,
       (SELECT max(abs(t.share - s.share)) FROM (SELECT DISTINCT value FROM vals v WHERE v.feature = f.feature) x,
            LATERAL (SELECT count(*) / CAST(f.n_train AS DOUBLE) AS share FROM vals v
                     WHERE v.feature = f.feature AND NOT v.scored AND v.value <= x.value) t,
            LATERAL (SELECT count(*) / CAST(f.n_score AS DOUBLE) AS share FROM vals v
                     WHERE v.feature = f.feature AND v.scored AND v.value <= x.value) s) AS distance
FROM (SELECT feature, count(*) FILTER (WHERE NOT scored) AS n_train, count(*) FILTER (WHERE scored) AS n_score,
             avg(value) FILTER (WHERE NOT scored) AS m_train, avg(value) FILTER (WHERE scored) AS m_score
      FROM vals GROUP BY feature) f
""", SCORING_SET_CTE + f""",
stacked AS (SELECT {FEATURE_SELECT} {candidate_join()}
    WHERE a.time_day + 3 BETWEEN (SELECT s + 3 FROM bounds) AND (SELECT l - 1 FROM bounds)),
vals AS (
    SELECT false AS scored, feature, value FROM (UNPIVOT stacked ON {_DRIFTING} INTO NAME feature VALUE value)
    UNION ALL
    SELECT true, feature, value FROM (UNPIVOT scoring ON {_DRIFTING} INTO NAME feature VALUE value))""")


def purchase_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How many days before a purchase users last browsed, collected or carted the item."""
    return context.purchase_lead_time(ShopData.from_folder(spark, folder).daily_counts)


PURCHASE_LEAD_TIME_SQL = with_shop("""
SELECT behavior_type, days_before, purchases,
       CASE WHEN days_before > 0 THEN
           sum(purchases) FILTER (WHERE days_before > 0) OVER (PARTITION BY behavior_type ORDER BY days_before)
           / CAST((SELECT count(*) FROM daily WHERE type_4 > 0) AS DOUBLE) END AS reached_share
FROM (SELECT k AS behavior_type, CAST(coalesce(time_day - latest, -1) AS INT) AS days_before, count(*) AS purchases
      FROM (SELECT k.k, p.time_day, max(e.time_day) AS latest
            FROM daily p CROSS JOIN (VALUES (1), (2), (3)) k(k)
            LEFT JOIN daily e ON e.user_id = p.user_id AND e.item_id = p.item_id AND e.time_day < p.time_day
                AND CASE k.k WHEN 1 THEN e.type_1 WHEN 2 THEN e.type_2 ELSE e.type_3 END > 0
            WHERE p.type_4 > 0 GROUP BY k.k, p.time_day, p.user_id, p.item_id)
      GROUP BY 1, 2)
""")


def lag_counts(spark: SparkSession, folder: str, target_day: dt.date | None = None) -> DataFrame:
    """Per candidate: each feature action's count on each of the three days before D."""
    shop = ShopData.from_folder(spark, folder)
    day = target_day or shop.last_day - DAY
    return features.lag_rows(shop.days_before(day), day)


LAG_COUNTS_SQL = with_shop(f"""
SELECT a.user_id, a.item_id,
       c.type_1 AS type_1_before1, c.type_2 AS type_2_before1, c.type_3 AS type_3_before1,
       b.type_1 AS type_1_before2, b.type_2 AS type_2_before2, b.type_3 AS type_3_before2,
       a.type_1 AS type_1_before3, a.type_2 AS type_2_before3, a.type_3 AS type_3_before3
{candidate_join()}
WHERE a.time_day + 3 = (SELECT l - 1 FROM bounds)
""")


def trailing_activity_totals(spark: SparkSession, folder: str,
                             target_day: dt.date | None = None) -> DataFrame:
    """Per forecast candidate: browse + collect + cart actions over the last 1, 2 and 3 days."""
    shop = ShopData.from_folder(spark, folder)
    day = target_day or shop.last_day + DAY
    return features.trailing_total_rows(shop.days_before(day), day)


TRAILING_ACTIVITY_TOTALS_SQL = with_shop(f"""
SELECT a.user_id, a.item_id,
       c.type_1 + c.type_2 + c.type_3 AS u_b_count_in_1,
       b.type_1 + b.type_2 + b.type_3 + c.type_1 + c.type_2 + c.type_3 AS u_b_count_in_2,
       a.type_1 + a.type_2 + a.type_3 + b.type_1 + b.type_2 + b.type_3
         + c.type_1 + c.type_2 + c.type_3 AS u_b_count_in_3
{candidate_join()}
WHERE a.time_day + 3 = (SELECT l + 1 FROM bounds)
""")


def last_day_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair active on the last log day with that day's counts of actions 1-3."""
    return ShopData.from_folder(spark, folder).last_day_candidates()


LAST_DAY_CANDIDATES_SQL = with_shop("""
SELECT user_id, item_id, type_1 AS type_1_before1, type_2 AS type_2_before1,
       type_3 AS type_3_before1
FROM daily WHERE time_day = (SELECT l FROM bounds)
""")


def label_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per target day: candidates, those bought on the day and their share."""
    shop = ShopData.from_folder(spark, folder)
    return features.label_rate_by_day(shop.daily_counts, shop.first_day + 3 * DAY, shop.last_day)


def candidate_coverage_by_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each day's purchases by the rules "active on each of the last 1,
    2 or 3 days", per target day from the fourth log day through the last."""
    shop = ShopData.from_folder(spark, folder)
    return features.candidate_coverage_by_lookback(shop.daily_counts, shop.first_day + 3 * DAY,
                                                   shop.last_day)


DAY_SPINE_CTE = """
spine AS (
    SELECT CAST(range AS DATE) AS target_day
    FROM range((SELECT s + 3 FROM bounds), (SELECT l + 1 FROM bounds), INTERVAL 1 DAY)
),
labelled AS (
    SELECT a.time_day + 3 AS target_day, coalesce(d.type_4, 0) > 0 AS bought
    FROM daily a
    JOIN daily b ON b.user_id = a.user_id AND b.item_id = a.item_id AND b.time_day = a.time_day + 1
    JOIN daily c ON c.user_id = a.user_id AND c.item_id = a.item_id AND c.time_day = a.time_day + 2
    LEFT JOIN daily d ON d.user_id = a.user_id AND d.item_id = a.item_id
                     AND d.time_day = a.time_day + 3
)
"""

LABEL_RATE_BY_DAY_SQL = with_shop("""
SELECT spine.target_day, count(labelled.target_day) AS rows,
       CAST(count(*) FILTER (WHERE labelled.bought) AS BIGINT) AS positives,
       CASE WHEN count(labelled.target_day) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE labelled.bought) / count(labelled.target_day) END AS positive_rate
FROM spine LEFT JOIN labelled ON labelled.target_day = spine.target_day
GROUP BY spine.target_day
""", DAY_SPINE_CTE)


def candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per target day: purchased pairs, candidates, purchased candidates, and the
    covered share, the ceiling on recall of the three-day rule."""
    shop = ShopData.from_folder(spark, folder)
    return features.candidate_coverage(shop.daily_counts, shop.first_day + 3 * DAY, shop.last_day)


CANDIDATE_COVERAGE_SQL = with_shop("""
SELECT spine.target_day,
       (SELECT count(*) FROM daily WHERE time_day = spine.target_day AND type_4 > 0) AS purchased,
       count(labelled.target_day) AS candidates,
       CAST(count(*) FILTER (WHERE labelled.bought) AS BIGINT) AS covered,
       CASE WHEN (SELECT count(*) FROM daily WHERE time_day = spine.target_day AND type_4 > 0) = 0
            THEN NULL
            ELSE count(*) FILTER (WHERE labelled.bought)
                 / (SELECT count(*) FROM daily WHERE time_day = spine.target_day AND type_4 > 0)
       END AS coverage
FROM spine LEFT JOIN labelled ON labelled.target_day = spine.target_day
GROUP BY spine.target_day
""", DAY_SPINE_CTE)


def allowlist_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring candidates before and after the allowlist, listed users among them,
    and the scoring set's column count."""
    shop = ShopData.from_folder(spark, folder)
    before = shop.scoring_set(allowlisted=False)
    flagged = before.join(shop.allowlist.select("user_id").distinct()
                          .withColumn("_listed", F.lit(True)), "user_id", "left")
    listed = F.col("_listed").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(listed).alias("rows_after"),
        F.count_distinct(F.when(listed, F.col("user_id"))).alias("users_after"),
        F.lit(len(features.SCORING_COLUMNS)).cast("bigint").alias("columns"))


ALLOWLIST_SHAPE_SQL = with_shop("""
SELECT (SELECT count(*) FROM score_candidates) AS rows_before,
       (SELECT count(*) FROM scoring) AS rows_after,
       (SELECT count(DISTINCT user_id) FROM scoring) AS users_after,
       CAST(8 AS BIGINT) AS columns
""", SCORING_SET_CTE)


COVERAGE_BY_LOOKBACK_CTES = DAY_SPINE_CTE + """,
rules AS (SELECT * FROM (VALUES (1), (2), (3)) AS t(lookback)),
by_rule AS (
    SELECT 1 AS lookback, c.time_day + 1 AS target_day, coalesce(d.type_4, 0) > 0 AS bought
    FROM daily c
    LEFT JOIN daily d ON d.user_id = c.user_id AND d.item_id = c.item_id
                     AND d.time_day = c.time_day + 1
    UNION ALL
    SELECT 2, c.time_day + 1, coalesce(d.type_4, 0) > 0
    FROM daily b
    JOIN daily c ON c.user_id = b.user_id AND c.item_id = b.item_id AND c.time_day = b.time_day + 1
    LEFT JOIN daily d ON d.user_id = c.user_id AND d.item_id = c.item_id
                     AND d.time_day = c.time_day + 1
    UNION ALL
    SELECT 3, target_day, bought FROM labelled
),
bought_pairs AS (
    SELECT time_day AS target_day, count(*) AS purchased FROM daily WHERE type_4 > 0 GROUP BY 1
)
"""

CANDIDATE_COVERAGE_BY_LOOKBACK_SQL = with_shop("""
SELECT r.lookback, s.target_day, coalesce(p.purchased, 0) AS purchased,
       count(c.target_day) AS candidates,
       CAST(count(*) FILTER (WHERE c.bought) AS BIGINT) AS covered,
       CASE WHEN coalesce(p.purchased, 0) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE c.bought) / p.purchased END AS coverage
FROM rules r CROSS JOIN spine s
LEFT JOIN bought_pairs p ON p.target_day = s.target_day
LEFT JOIN by_rule c ON c.lookback = r.lookback AND c.target_day = s.target_day
GROUP BY r.lookback, s.target_day, p.purchased
""", COVERAGE_BY_LOOKBACK_CTES)
