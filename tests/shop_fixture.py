"""A small shop written by the tests: 24 regular log rows with hand-worked
results, plus odd rows (bad times, null keys, padded text) that must not
change them.  All ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

# (user_id, item_id, behavior_type, time)
REGULAR_ROWS = [
    (1, 10, 1, "2014-12-14 09"), (1, 10, 1, "2014-12-14 09"), (1, 10, 2, "2014-12-15 10"),
    (1, 10, 1, "2014-12-16 08"), (1, 10, 3, "2014-12-16 23"), (1, 10, 4, "2014-12-17 00"),
    (1, 10, 1, "2014-12-18 12"),
    (1, 20, 1, "2014-12-14 11"), (1, 20, 1, "2014-12-16 11"), (1, 20, 1, "2014-12-17 11"),
    (1, 20, 3, "2014-12-18 11"),
    (2, 10, 4, "2014-12-14 15"), (2, 10, 1, "2014-12-15 15"), (2, 10, 1, "2014-12-16 15"),
    (3, 20, 1, "2014-12-14 18"), (3, 20, 1, "2014-12-15 18"), (3, 20, 1, "2014-12-16 18"),
    (3, 99, 4, "2014-12-15 19"),
    (4, 30, 1, "2014-12-14 20"), (4, 30, 1, "2014-12-15 20"), (4, 30, 1, "2014-12-16 20"),
    (4, 30, 1, "2014-12-17 20"), (4, 30, 4, "2014-12-18 20"), (4, 30, 4, "2014-12-18 21"),
]

# Rows that are invalid (quarantined) with their expected reasons.
INVALID_ROWS = [
    ((None, 10, 1, "2014-12-15 10"), "null_user_id"),
    ((5, None, 1, "2014-12-15 10"), "null_item_id"),
    ((5, 10, 1, None), "null_time"),
    ((5, 10, 1, ""), "bad_time"),
    ((5, 10, 1, "   "), "bad_time"),
    ((5, 10, 1, "2014-12-15 9"), "bad_time"),
    ((5, 10, 1, "2014-12-15 24"), "bad_time"),
    ((5, 10, 1, "2014-02-30 10"), "bad_time"),
    ((5, 10, 1, "2014/12/15 10"), "bad_time"),
    ((5, 10, 1, "2014-12-15T10:00:00"), "bad_time"),
    ((5, 10, 1, "2099-01-01 10 x"), "bad_time"),
]

CATALOG_ITEMS = [10, 10, 20, 30]
ALLOWLIST = [1, 2]

TRAINING_EXPECTED = {  # target 2014-12-17: (user, item) -> (before1, 2-day, 3-day, label)
    (1, 10): ((1, 0, 1), (1, 1, 1), (3, 1, 1), 1.0),
    (2, 10): ((1, 0, 0), (2, 0, 0), (2, 0, 0), 0.0),
    (4, 30): ((1, 0, 0), (2, 0, 0), (3, 0, 0), 0.0),
}
TEST_EXPECTED = {  # target 2014-12-18
    (1, 10): ((0, 0, 0), (1, 0, 1), (1, 1, 1), 0.0),
    (4, 30): ((1, 0, 0), (2, 0, 0), (3, 0, 0), 1.0),
}
SCORING_EXPECTED = {  # target 2014-12-19, before the allowlist
    (1, 10): ((1, 0, 0), (1, 0, 0), (2, 0, 1), (1, 1, 3)),
    (1, 20): ((0, 0, 1), (1, 0, 1), (2, 0, 1), (1, 2, 3)),
    (4, 30): ((0, 0, 0), (1, 0, 0), (2, 0, 0), (0, 1, 2)),
}
LAST_DAY = dt.date(2014, 12, 18)


def log_rows(with_invalid: bool = True, padded: bool = True):
    """Rows with arrival times; one valid row gets padding that must be stripped."""
    rows = []
    for i, (u, it, code, t) in enumerate(REGULAR_ROWS):
        text = f" {t}\t" if (padded and i == 2) else t
        arrival = dt.datetime.strptime(t, "%Y-%m-%d %H") + dt.timedelta(minutes=20)
        rows.append((u, it, code, None, 1, text, arrival))
    if with_invalid:
        for (u, it, code, t), _ in INVALID_ROWS:
            rows.append((u, it, code, None, 1, t, dt.datetime(2014, 12, 15, 11)))
    return rows


LOG_DDL = ("user_id bigint, item_id bigint, behavior_type int, user_geohash string, "
           "item_category bigint, time string, arrived_at timestamp_ntz")


def write_shop(spark: SparkSession, folder: str, with_invalid: bool = True) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(log_rows(with_invalid), LOG_DDL).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, "behavior_log.parquet"))
    spark.createDataFrame([(i, None, 1) for i in CATALOG_ITEMS],
                          "item_id bigint, item_geohash string, item_category bigint") \
        .write.mode("overwrite").parquet(os.path.join(folder, "item_catalog.parquet"))
    spark.createDataFrame([(u,) for u in ALLOWLIST], "user_id bigint") \
        .write.mode("overwrite").parquet(os.path.join(folder, "user_allowlist.parquet"))
    return folder
