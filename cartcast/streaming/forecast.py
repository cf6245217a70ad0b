"""Purchase chances of each day's candidates, kept current while the log streams in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.operators.features import PAIR_KEYS, restrict_to_allowlist
from cartcast.operators.logistic import LogisticModel
from cartcast.plans.model_reports import LOGISTIC_FEATURES
from cartcast.streaming.counts import current_days, daily_parts, revise_days, run_revised_days

SCORE_SCHEMA = "target_day date, user_id bigint, item_id bigint, probability double, prediction int"


def run_forecast(stream: DataFrame, catalog: DataFrame, allowlist: DataFrame, model_path: str, out_dir: str,
                 checkpoint: str, first_target: dt.date | None = None, trigger="availableNow") -> StreamingQuery:
    """Score listed users' candidates of every target day from ``first_target`` on.

    The saved model is loaded once, when the query starts, and never fitted again.  Late rows
    revise the scores of the days they touch; a restart from ``checkpoint`` neither loses nor repeats rows."""
    model = LogisticModel.load(stream.sparkSession, model_path, LOGISTIC_FEATURES)

    def score(rows: DataFrame) -> DataFrame:
        return restrict_to_allowlist(rows, allowlist).select(
            "target_day", *PAIR_KEYS, model.probability().alias("probability"), model.prediction().alias("prediction"))

    publish = revise_days(daily_parts(out_dir), f"{out_dir.rstrip('/')}/scores", SCORE_SCHEMA, score, first_target)
    return run_revised_days(stream, catalog, publish, checkpoint, trigger)


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest score of every target day and pair."""
    return current_days(spark, f"{out_dir.rstrip('/')}/scores", SCORE_SCHEMA)
