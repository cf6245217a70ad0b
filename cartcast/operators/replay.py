"""Features and labels as they were known night by night, while log rows kept arriving late.

A log row is known from the first night after both its event day and its arrival.  Counts are
made once per pair, day and such night; running sums over the nights then give each version of a
feature row with the nights on which it held, instead of one copy of the log for every night.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.scores import binary_label
from cartcast.operators.activity import count_actions
from cartcast.operators.features import BEFORE1_COLUMNS, CONTINUITY2_COLUMNS, FEATURE_CODES, LOOKBACK_DAYS, PAIR_KEYS
from cartcast.operators.prepare import restrict_to_catalog

NIGHT_FEATURES = BEFORE1_COLUMNS + CONTINUITY2_COLUMNS


def arriving_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily counts of valid rows on catalog items, by the first night ``known_from`` that has them
    (null for rows without an arrival time, which no night knows)."""
    day = F.to_date("event_time")
    known = F.when(F.col("arrived_at").isNotNull(), F.date_add(F.greatest(F.to_date("arrived_at"), day), 1))
    rows = log.select(*PAIR_KEYS, "behavior_type", day.alias("time_day"), known.alias("known_from"))
    return restrict_to_catalog(count_actions(rows, ["time_day", "known_from", *PAIR_KEYS]), catalog)


def row_versions(counts: DataFrame, last_night: dt.date) -> DataFrame:
    """Feature rows of buyers' candidates with the nights ``since`` to ``until`` on which they held.

    On the night of its ``target_day`` a row is a candidate to be forecast; on later nights it is a
    training row with the label known by then."""
    counts = counts.where(F.col("known_from") <= F.lit(last_night))
    bought = counts.where("type_4 > 0").groupBy("user_id").agg(F.min("known_from").alias("buyer_from"))
    dealt = counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS))))

    def total(value: Column, first: int, last: int) -> Column:
        return F.sum(F.when(F.col("age").between(first, last), value).otherwise(0))

    sums = {f"seen_{age}": total(F.lit(1), age, age) for age in range(1, LOOKBACK_DAYS + 1)} | {"bought": total(F.col("type_4"), 0, 0)}
    for code, yesterday, two_days in zip(FEATURE_CODES, BEFORE1_COLUMNS, CONTINUITY2_COLUMNS):
        sums |= {yesterday: total(F.col(f"type_{code}"), 1, 1), two_days: total(F.col(f"type_{code}"), 1, 2)}
    keys = [*PAIR_KEYS, "target_day"]
    changes = (dealt.withColumn("target_day", F.date_add("time_day", F.col("age"))).where(F.col("target_day") <= F.lit(last_night))
               .groupBy(*keys, "known_from").agg(*[c.alias(name) for name, c in sums.items()]))
    nights = Window.partitionBy(*keys).orderBy("known_from")
    so_far = changes.select(*keys, "known_from", F.date_sub(F.lead("known_from").over(nights), 1).alias("next"),
                            *[F.sum(name).over(nights).alias(name) for name in sums])
    active = so_far.where(" AND ".join(f"seen_{age} > 0" for age in range(1, LOOKBACK_DAYS + 1)))
    return (active.join(bought, "user_id")
            .select(*keys, *NIGHT_FEATURES, binary_label("bought").alias("labels"),
                    F.greatest("known_from", "buyer_from", "target_day").alias("since"),
                    F.least("next", F.lit(last_night)).alias("until")).where("since <= until"))


def candidates_by_night(versions: DataFrame) -> DataFrame:
    """The rows to be forecast on the night of their target day."""
    return versions.where("since = target_day").select("target_day", *PAIR_KEYS, *NIGHT_FEATURES)


def training_rows_by_night(versions: DataFrame, first_night: dt.date) -> DataFrame:
    """(night, features, labels, rows): the training rows each night knows, equal ones as one with their
    number.  They are combined before and after they are spread over the nights."""
    since = F.greatest(F.date_add("target_day", 1), "since", F.lit(first_night))
    spans = (versions.select(since.alias("since"), "until", "labels", *NIGHT_FEATURES).where("since <= until")
             .groupBy("since", "until", "labels", *NIGHT_FEATURES).agg(F.count(F.lit(1)).alias("rows")))
    nights = spans.withColumn("night", F.explode(F.sequence("since", "until")))
    return nights.groupBy("night", "labels", *NIGHT_FEATURES).agg(F.sum("rows").alias("rows"))
