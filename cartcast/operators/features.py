"""Trailing-day features and next-day labels for (user, item) pairs.

A pair is a *candidate* for target day D when it has a daily-count row on
each of the ``lookback`` days before D (a row of zeros counts; a missing day
excludes the pair).  All features are read on the pair's row for D-1 from one
window pass over daily counts:

    Window.partitionBy(user_id, item_id).orderBy(unix_date(time_day))

with *range* frames, so gaps between active days are measured in days, not
rows.  One shuffle on the pair key replaces the day-slice self-joins, a
window partition never holds more rows than there are days in the log, and
the same pass yields every target day at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.scores import binary_label

LOOKBACK_DAYS = 3
# Action codes used as features: browse, collect, add to cart (purchases are labels only).
FEATURE_CODES = (1, 2, 3)
PAIR_KEYS = ("user_id", "item_id")

BEFORE1_COLUMNS = tuple(f"type_{k}_before1" for k in FEATURE_CODES)
CONTINUITY2_COLUMNS = tuple(f"continuity_2_days_type{k}" for k in FEATURE_CODES)
CONTINUITY3_COLUMNS = tuple(f"continuity_3_days_type{k}" for k in FEATURE_CODES)
FEATURE_COLUMNS = BEFORE1_COLUMNS + CONTINUITY2_COLUMNS + CONTINUITY3_COLUMNS
TRAINING_COLUMNS = PAIR_KEYS + FEATURE_COLUMNS + ("labels",)
SCORING_COLUMNS = PAIR_KEYS + BEFORE1_COLUMNS + CONTINUITY2_COLUMNS
LAG_COLUMNS = tuple(f"type_{k}_before{n}" for n in (1, 2, 3) for k in FEATURE_CODES)
TRAILING_TOTAL_COLUMNS = tuple(f"u_b_count_in_{n}" for n in (1, 2, 3))


def _pair_frame(lo: int, hi: int):
    order = F.unix_date(F.col("time_day"))
    return Window.partitionBy(*PAIR_KEYS).orderBy(order).rangeBetween(lo, hi)


def _sum_over(expr: Column, lo: int, hi: int) -> Column:
    return F.sum(expr).over(_pair_frame(lo, hi))


def window_features(daily: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Every daily row, read as the D-1 row of target day ``D = time_day + 1``.

    Adds ``target_day``, ``active_days`` (rows in the lookback frame), all
    lag counts ``type_k_beforeN``, the two- and three-day sums, the trailing
    totals ``u_b_count_in_N``, and ``next_purchases`` (type_4 on D, null when
    the pair has no row on D).  Columns a caller does not select are pruned
    from the window by the optimizer.
    """
    activity = sum((F.col(f"type_{k}") for k in FEATURE_CODES), F.lit(0))
    cols = {
        "target_day": F.date_add(F.col("time_day"), 1),
        "active_days": F.count(F.lit(1)).over(_pair_frame(-(lookback - 1), 0)),
        "next_purchases": _sum_over(F.col("type_4"), 1, 1),
    }
    for n in (1, 2, 3):
        for k in FEATURE_CODES:
            cols[f"type_{k}_before{n}"] = (F.col(f"type_{k}") if n == 1
                                           else _sum_over(F.col(f"type_{k}"), 1 - n, 1 - n))
    for k in FEATURE_CODES:
        cols[f"continuity_2_days_type{k}"] = _sum_over(F.col(f"type_{k}"), -1, 0)
        cols[f"continuity_3_days_type{k}"] = _sum_over(F.col(f"type_{k}"), -2, 0)
    for n in (1, 2, 3):
        cols[f"u_b_count_in_{n}"] = _sum_over(activity, 1 - n, 0)
    # Deal rows by pair even if they are already dealt by user, or one heavy user is one task.
    return daily.repartition(*PAIR_KEYS).withColumns(cols)


def candidate_rows(daily: DataFrame, first_target: dt.date | None = None,
                   last_target: dt.date | None = None,
                   lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Feature rows of the candidates for every target day in [first, last].

    The day range is filtered *before* the window (Catalyst cannot push a
    day filter below a window partitioned by pair), so with day-partitioned
    daily counts only the needed partitions are read.
    """
    days = daily
    if first_target is not None:
        days = days.filter(F.col("time_day") >= F.lit(first_target - dt.timedelta(days=lookback)))
    if last_target is not None:
        days = days.filter(F.col("time_day") <= F.lit(last_target))
    rows = window_features(days, lookback).filter(F.col("active_days") == F.lit(lookback))
    if first_target is not None:
        rows = rows.filter(F.col("target_day") >= F.lit(first_target))
    if last_target is not None:
        rows = rows.filter(F.col("target_day") <= F.lit(last_target))
    return rows.withColumn("labels", binary_label("next_purchases"))


def training_rows(daily: DataFrame, target_day: dt.date) -> DataFrame:
    """Nine trailing features and the next-day label for candidates of one day."""
    return candidate_rows(daily, target_day, target_day).select(*TRAINING_COLUMNS)


def training_rows_range(daily: DataFrame, first_target: dt.date, last_target: dt.date) -> DataFrame:
    """Training rows of every target day in [first, last], with ``target_day``."""
    return candidate_rows(daily, first_target, last_target).select("target_day", *TRAINING_COLUMNS)


def restrict_to_allowlist(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Keep rows of listed users (left-semi join; AQE broadcasts a small list)."""
    return df.join(allowlist.select("user_id"), "user_id", "left_semi").select(*df.columns)


def scoring_rows(daily: DataFrame, target_day: dt.date, allowlist: DataFrame | None = None) -> DataFrame:
    """Unlabelled features for a forecast day: keys, yesterday's counts, two-day sums."""
    rows = candidate_rows(daily, target_day, target_day).select(*SCORING_COLUMNS)
    return restrict_to_allowlist(rows, allowlist) if allowlist is not None else rows


def lag_rows(daily: DataFrame, target_day: dt.date) -> DataFrame:
    """Count of each feature action on each of the three days before the target day."""
    return candidate_rows(daily, target_day, target_day).select(*PAIR_KEYS, *LAG_COLUMNS)


def trailing_total_rows(daily: DataFrame, target_day: dt.date) -> DataFrame:
    """Browse + collect + cart actions over the last one, two and three days."""
    return candidate_rows(daily, target_day, target_day).select(*PAIR_KEYS, *TRAILING_TOTAL_COLUMNS)


def candidate_keys(daily: DataFrame, first_target: dt.date, last_target: dt.date) -> DataFrame:
    """(target_day, user_id, item_id) of every candidate in the day range."""
    return candidate_rows(daily, first_target, last_target).select("target_day", *PAIR_KEYS)


def last_day_rows(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """Every pair active on ``last_day`` with that day's counts of actions 1-3.

    These are the rows the tree forecasts score: no three-day rule applies.
    """
    return (daily.filter(F.col("time_day") == F.lit(last_day))
            .select(*PAIR_KEYS, *[F.col(f"type_{k}").alias(f"type_{k}_before1")
                                  for k in FEATURE_CODES]))


RECENT_SPANS = (1, 3, 7)
RECENT_COLUMNS = tuple(f"type_{k}_last_{n}" for n in RECENT_SPANS for k in FEATURE_CODES) + ("days_since_last",)


def recent_rows(daily: DataFrame, first_target: dt.date, last_target: dt.date) -> DataFrame:
    """Rows of every pair touched on any of the seven days before a target day, with action sums over
    one, three and seven days, the days since the pair's latest row, and the label.

    Each daily row stands for the target days on which it is the pair's latest, so a pair
    has one row per target day and its window never holds more than seven days."""
    span = max(RECENT_SPANS)
    pair = Window.partitionBy(*PAIR_KEYS).orderBy(F.unix_date("time_day"))
    past = F.collect_list(F.struct("time_day", *[f"type_{k}" for k in FEATURE_CODES])).over(pair.rangeBetween(1 - span, 0))
    days = daily.filter(F.col("time_day").between(F.lit(first_target - dt.timedelta(days=2 * span)), F.lit(last_target)))
    rows = days.repartition(*PAIR_KEYS).select(*PAIR_KEYS, "time_day", past.alias("past"), F.lead("time_day").over(pair).alias("next_day"),
                                               F.lead("type_4").over(pair).alias("next_purchases"))
    until = F.least(F.date_add("time_day", span), "next_day", F.lit(last_target))
    rows = (rows.withColumn("until", until).where("until > time_day")
            .withColumn("target_day", F.explode(F.sequence(F.date_add("time_day", 1), "until")))
            .where(F.col("target_day") >= F.lit(first_target)))

    def total(code: int, days: int) -> Column:
        own = F.filter("past", lambda p: p["time_day"] >= F.date_sub("target_day", days))
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda a, p: a + p[f"type_{code}"])

    bought = F.when(F.col("next_day") == F.col("target_day"), F.col("next_purchases"))
    return rows.select("target_day", *PAIR_KEYS, *[total(k, n).alias(f"type_{k}_last_{n}") for n in RECENT_SPANS for k in FEATURE_CODES],
                       F.datediff("target_day", "time_day").alias("days_since_last"), binary_label(bought).alias("labels"))


def day_spine(spark, first: dt.date, last: dt.date, name: str = "target_day") -> DataFrame:
    """One row per day in [first, last] (bounded by the log's day span)."""
    if first > last:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def label_rate_by_day(daily: DataFrame, first_target: dt.date, last_target: dt.date) -> DataFrame:
    """Per target day: candidate rows, positives and their rate (null when no rows)."""
    spark = daily.sparkSession
    per_day = (candidate_rows(daily, first_target, last_target)
               .groupBy("target_day")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("labels") > 0).alias("positives")))
    out = day_spine(spark, first_target, last_target).join(per_day, "target_day", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return out.select("target_day", rows.alias("rows"), positives.alias("positives"),
                      F.try_divide(positives.cast("double"), rows.cast("double")).alias("positive_rate"))


def candidate_coverage(daily: DataFrame, first_target: dt.date, last_target: dt.date,
                       lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Per target day: purchased pairs, candidates, purchased candidates and their share."""
    spark = daily.sparkSession
    cands = (candidate_rows(daily, first_target, last_target, lookback)
             .groupBy("target_day")
             .agg(F.count(F.lit(1)).alias("candidates"),
                  F.count_if(F.col("labels") > 0).alias("covered")))
    bought = (daily.filter((F.col("type_4") > 0)
                           & F.col("time_day").between(F.lit(first_target), F.lit(last_target)))
              .groupBy(F.col("time_day").alias("target_day"))
              .agg(F.count(F.lit(1)).alias("purchased")))
    out = (day_spine(spark, first_target, last_target)
           .join(bought, "target_day", "left").join(cands, "target_day", "left"))
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("target_day", z("purchased").alias("purchased"),
                      z("candidates").alias("candidates"), z("covered").alias("covered"),
                      F.try_divide(z("covered").cast("double"),
                                   z("purchased").cast("double")).alias("coverage"))


def candidate_coverage_by_lookback(daily: DataFrame, first_target: dt.date, last_target: dt.date,
                                   lookbacks=(1, 2, 3)) -> DataFrame:
    """``candidate_coverage`` for each candidate rule "active on each of the last N
    days", stacked with ``lookback``: the recall ceiling of each rule."""
    parts = [candidate_coverage(daily, first_target, last_target, n)
             .select(F.lit(n).alias("lookback"), "*") for n in lookbacks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
