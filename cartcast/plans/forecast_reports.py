"""Forecasts and comparisons of models trained on every known day of the log.

Each public function takes ``(spark, folder)`` and returns a DataFrame; tables that a
job writes go to a fresh folder under the shared work location.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.functions.scores import safe_ratio, sigmoid
from cartcast.operators import crossval, evaluation, features, recommend, replay, trees
from cartcast.operators.boosting import fit_boosted
from cartcast.operators.features import PAIR_KEYS
from cartcast.operators.logistic import LogisticModel, fit_logistic, fit_logistic_many
from cartcast.plans import jobs
from cartcast.plans.metric_reports import DEFAULT_SPLIT_SEED
from cartcast.plans.model_reports import LOGISTIC_FEATURES, early_stopping_curve, fit_balanced_logistic, score_at_round
from cartcast.plans.shop import ShopData
from cartcast.plans.staging import StageRunner
from cartcast.session import freeze, fresh_location
from cartcast.sources.stage import read_pairs_csv, write_pairs_csv, write_table

DAY = dt.timedelta(days=1)
CUTOFFS = tuple(range(5, 100, 5))


def forecast_logistic_range(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring pairs with their chance and prediction under the model of all target days."""
    runner = StageRunner(spark, fresh_location(spark, "forecast_logistic_range"))
    return jobs.forecast_logistic_range_from(runner, ShopData.from_folder(spark, folder)).table


# -- every pair touched lately ------------------------------------------------------

def _found(predicted: DataFrame, bought: DataFrame) -> dict:
    """Precision, recall and F1 of predicted pairs against all pairs bought."""
    hits, n, actual = predicted.join(bought, list(PAIR_KEYS), "left_semi").count(), predicted.count(), bought.count()
    return {"precision": hits / n if n else 0.0, "recall": hits / actual if actual else 0.0,
            "f1": 2 * hits / (n + actual) if n + actual else 0.0}


def forecast_recent(runner: StageRunner, shop: ShopData) -> DataFrame:
    """Train on all pairs touched in the week before each day, forecast the next day, and report how
    both this model and the three-day one find the purchases of the newest known day."""
    last = shop.last_day
    rows = freeze(features.recent_rows(shop.daily_counts, shop.first_day + 7 * DAY, last + DAY))
    train = evaluation.with_balanced_weights(rows.where(F.col("target_day") < F.lit(last)), "labels", "weight")
    model = fit_logistic(train, features.RECENT_COLUMNS, "labels", "weight")
    coming = features.restrict_to_allowlist(rows.where(F.col("target_day") == F.lit(last + DAY)), shop.allowlist)
    scored = runner.stage("scored", lambda: coming.select(
        *PAIR_KEYS, "days_since_last", model.probability().alias("probability"), model.prediction().alias("prediction")))
    runner.stage("predictions", lambda: scored.where("prediction = 1").select(*PAIR_KEYS),
                 write=write_pairs_csv, read=read_pairs_csv)
    bought = shop.daily_counts_all.where((F.col("time_day") == F.lit(last)) & (F.col("type_4") > 0)).select(*PAIR_KEYS)
    ranged = fit_balanced_logistic(shop.training_set_range())
    known = features.training_rows(shop.daily_counts, last)
    found = {"recent": _found(rows.where((F.col("target_day") == F.lit(last)) & (model.prediction() == 1)), bought),
             "three_days": _found(known.where(ranged.prediction() == 1), bought)}
    runner.report("newest_day", {f"{name}_{k}": v for name, own in found.items() for k, v in own.items()})
    return scored


def forecast_recent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Chance and prediction of a purchase for every listed user's pairs of the past week."""
    runner = StageRunner(spark, fresh_location(spark, "forecast_recent_pairs"))
    return forecast_recent(runner, ShopData.from_folder(spark, folder))


# -- from probabilities to chances --------------------------------------------------

def chance_curve(checked: DataFrame):
    """The never-falling function from ``probability`` to the share of ``labels`` with the least squared
    error, or None without rows.  Equal probabilities are combined first, so the fit sees few rows."""
    points = checked.groupBy("probability").agg(F.avg("labels").alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    points = freeze(points)
    fit = IsotonicRegression(featuresCol="probability", labelCol="share", weightCol="rows", predictionCol="purchase_chance")
    return None if points.isEmpty() else fit.fit(points)


def forecast_purchase_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring pairs with the model's probability and the share of such pairs that really bought in
    the last week; reports the expected number of purchases."""
    shop = ShopData.from_folder(spark, folder)
    start = shop.first_day + features.LOOKBACK_DAYS * DAY
    rows = freeze(features.training_rows_range(shop.daily_counts, start, shop.last_day))
    week = F.col("target_day") > F.lit(shop.last_day - 7 * DAY)
    model = fit_balanced_logistic(rows.where(~week))
    curve = chance_curve(rows.where(week).select("labels", model.probability().alias("probability")))
    scored = shop.scoring_set().select(*PAIR_KEYS, model.probability().alias("probability"))
    scored = curve.transform(scored) if curve else scored.withColumn("purchase_chance", F.lit(None).cast("double"))
    runner = StageRunner(spark, fresh_location(spark, "forecast_purchase_chance"))
    scored = runner.stage("scored", lambda: scored)
    runner.report("expected", {"purchases": scored.agg(F.sum("purchase_chance")).first()[0]})
    return scored


# -- choosing the cut-off ---------------------------------------------------------

def cutoff_table(scored: DataFrame, actual: int, cutoffs=CUTOFFS) -> DataFrame:
    """Precision, recall and F1 at every cut-off (in percent), from rows with ``probability`` and ``labels``.

    Rows are counted once by the number of cut-offs they pass; sums from the top give the rest.
    ``actual`` is the number of purchases to be found.  ``best`` marks the highest F1, ties to
    the lower cut-off."""
    spark = scored.sparkSession
    limits = F.array(*[F.lit(c / 100) for c in cutoffs])
    passed = F.size(F.filter(limits, lambda limit: F.col("probability") > limit))
    counts = {r["passed"]: (r["rows"], r["hits"]) for r in scored.groupBy(passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("labels") > 0).alias("hits")).collect()}
    sums = [tuple(sum(own[i] for level, own in counts.items() if level > at) for i in (0, 1)) for at in range(len(cutoffs))]
    table = spark.createDataFrame([(c, rows, actual, hits) for c, (rows, hits) in zip(cutoffs, sums)],
                                  "cutoff_percent int, predicted bigint, actual bigint, hits bigint")
    hits, predicted, bought = F.col("hits"), F.col("predicted"), F.col("actual")
    table = table.withColumns({"precision": safe_ratio(hits, predicted), "recall": safe_ratio(hits, bought),
                               "f1": safe_ratio(2 * hits, predicted + bought)})
    first = F.row_number().over(Window.orderBy(F.desc("f1"), "cutoff_percent"))  # one row per cut-off
    return table.withColumn("best", first == 1)


def tune_cutoff(runner: StageRunner, shop: ShopData) -> DataFrame:
    """Choose the cut-off on the newest known day, then write the pairs of the next day above it."""
    model = fit_balanced_logistic(shop.training_set_range())
    listed = shop.allowlist.select("user_id")
    known = features.restrict_to_allowlist(features.training_rows(shop.daily_counts, shop.last_day), listed)
    bought = shop.daily_counts_all.where((F.col("time_day") == F.lit(shop.last_day)) & (F.col("type_4") > 0))
    actual = features.restrict_to_allowlist(bought, listed).count()
    table = runner.stage("cutoffs", lambda: cutoff_table(known.withColumn("probability", model.probability()), actual))
    cutoff = table.where("best").first()["cutoff_percent"] / 100
    runner.stage("predictions", lambda: shop.scoring_set().where(model.probability() > cutoff).select(*PAIR_KEYS),
                 write=write_pairs_csv, read=read_pairs_csv)
    return table


def forecast_tuned_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """How the forecast does at each cut-off; the next day's pairs are written at the best one."""
    runner = StageRunner(spark, fresh_location(spark, "forecast_tuned_cutoff"))
    return tune_cutoff(runner, ShopData.from_folder(spark, folder))


# -- comparing model families -------------------------------------------------------

def _logistic_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    return test.select("labels", fit_balanced_logistic(train).probability().alias("score"))


def _classifier_scores(estimator: Callable) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def scores(train: DataFrame, test: DataFrame) -> DataFrame:
        model = trees.fit_classifier(estimator(), train)
        return trees.score_classifier(model, test, keep=["labels"]).select("labels", F.col("probability").alias("score"))

    return scores


def _tuned_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    return test.select("labels", fit_boosted(train, trees.TUNED_BOOSTED).probability().alias("score"))


def _regressor_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    flagged = train.withColumn("held_out", evaluation.holdout_flag(DEFAULT_SPLIT_SEED, keys=("target_day", *PAIR_KEYS)))
    fit_rows, held_out = (freeze(flagged.where(F.col("held_out") == flag).drop("held_out")) for flag in (False, True))
    _, best, model, _ = early_stopping_curve(fit_rows, held_out)
    return trees.staged_scores(model, test, keep=["labels"]).select("labels", score_at_round(best).alias("score"))


# Every family: scores of test rows after training, and the score above which a row is predicted.
MODEL_FAMILIES: dict[str, tuple[Callable[[DataFrame, DataFrame], DataFrame], float]] = {
    "logistic": (_logistic_scores, 0.5),
    "boosted": (_classifier_scores(trees.DEFAULT_BOOSTED.classifier), 0.5),
    "boosted_tuned": (_tuned_scores, 0.5),
    "forest": (_classifier_scores(trees.forest), 0.5),
    "regressor": (_regressor_scores, 0.0),
}


def compare_families(train: DataFrame, test: DataFrame, families=None) -> DataFrame:
    """Train every family on ``train`` (rows with ``target_day``) and measure it on ``test``."""
    train, test = freeze(train), freeze(test)
    families = families or MODEL_FAMILIES

    def measure(name: str) -> tuple:
        score, cutoff = families[name]
        scored = freeze(score(train, test).withColumn("prediction", (F.col("score") > cutoff).cast("int")))
        found = evaluation.classification_metrics(scored).first()
        auc = evaluation.exact_auc(scored).first()["auc"]
        return (name, found["rows"], found["tp"] + found["fn"], found["tp"] + found["fp"],
                found["precision"], found["recall"], found["f1"], auc)

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(measure, families))
    best = max(range(len(rows)), key=lambda i: (-math.inf if rows[i][-1] is None else rows[i][-1], -i))
    return train.sparkSession.createDataFrame(
        [(*row, i == best) for i, row in enumerate(rows)],
        "model string, rows bigint, positives bigint, predicted bigint, precision double, recall double, f1 double, "
        "auc double, best boolean")


def compare_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    """All model families, trained on every target day and measured on the newest day."""
    shop = ShopData.from_folder(spark, folder)
    return compare_families(shop.training_set_range(), features.training_rows(shop.daily_counts, shop.last_day))


# -- when to train again ------------------------------------------------------------

def fit_before_each_day(rows: DataFrame, days: list[dt.date]) -> list[LogisticModel]:
    """For each day the balanced logistic model of all rows with an earlier ``target_day``; the
    fits share their passes over the rows."""
    later = F.filter(F.sequence(F.lit(0), F.lit(len(days) - 1)),
                     lambda i: F.get(F.array(*[F.lit(d) for d in days]), i) > F.col("target_day"))
    rows = freeze(rows.withColumn("fit", F.explode(later)))
    weighted = rows.withColumn("weight", crossval.balanced_weight_by_fit(rows))
    return fit_logistic_many(weighted, LOGISTIC_FEATURES, len(days))


def save_model(model: LogisticModel, spark: SparkSession, path: str) -> None:
    """Write a model's terms as a table, replacing an earlier one."""
    write_table(model.terms(spark), path)


def week_start(shop: ShopData, days: int = 7) -> dt.date:
    """The first of the last ``days`` target days with a known label; never before the first possible one."""
    return max(shop.last_day - (days - 1) * DAY, shop.first_day + features.LOOKBACK_DAYS * DAY)


def save_model_before_last_week(shop: ShopData, path: str) -> dt.date:
    """Fit the balanced forecast on all target days before the last week, save it, and return the week's first day."""
    first, start = week_start(shop), shop.first_day + features.LOOKBACK_DAYS * DAY
    save_model(fit_balanced_logistic(features.training_rows_range(shop.daily_counts, start, first - DAY)), shop.spark, path)
    return first


def saved_against_fresh(spark: SparkSession, shop: ShopData, out_dir: str, days: int = 7) -> DataFrame:
    """Save a model fitted before the last ``days`` days, load it, and compare it on each of them
    with one trained on all days before."""
    start = shop.first_day + features.LOOKBACK_DAYS * DAY
    first = week_start(shop, days)
    wanted = [first + i * DAY for i in range((shop.last_day - first).days + 1)]
    schema = "target_day date, rows bigint, positives bigint, saved_auc double, fresh_auc double"
    if not wanted:
        return spark.createDataFrame([], schema)
    rows = freeze(features.training_rows_range(shop.daily_counts, start, shop.last_day))
    save_model(fit_balanced_logistic(rows.where(F.col("target_day") < F.lit(first))), spark, f"{out_dir}/model")
    saved = LogisticModel.load(spark, f"{out_dir}/model", LOGISTIC_FEATURES)
    fresh = [saved, *(fit_before_each_day(rows, wanted[1:]) if wanted[1:] else [])]  # alike on the first day
    tested = rows.where(F.col("target_day") >= F.lit(first)).withColumn("fold", F.datediff("target_day", F.lit(first)))
    scores = F.explode(F.array(F.struct(F.lit("saved").alias("model"), saved.probability().alias("score")),
                               F.struct(F.lit("fresh").alias("model"), sigmoid(crossval.fold_margin(fresh)).alias("score"))))
    scored = tested.select("target_day", "labels", scores.alias("s")).select("target_day", "labels", "s.*")
    aucs = (evaluation.exact_auc(scored, groups=["target_day", "model"])
            .groupBy("target_day").pivot("model", ["saved", "fresh"]).agg(F.first("auc")))
    counts = tested.groupBy("target_day").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("labels") > 0).alias("positives"))
    spine = features.day_spine(spark, first, shop.last_day)
    return (spine.join(counts, "target_day", "left").join(aucs, "target_day", "left")
            .select("target_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "positives")],
                    F.col("saved").alias("saved_auc"), F.col("fresh").alias("fresh_auc")))


def retraining_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each day of the last week: how a week-old saved model does beside a freshly trained one."""
    return saved_against_fresh(spark, ShopData.from_folder(spark, folder), fresh_location(spark, "retraining_check"))


# -- night by night, with what was known ---------------------------------------------

def replay_nights(shop: ShopData) -> DataFrame:
    """Per night from the fifth log day on: how a forecast trained and made from only the log rows that had
    arrived by then finds the purchases of listed users on that day.  All nights' models share their passes."""
    first, last = shop.first_day + (features.LOOKBACK_DAYS + 1) * DAY, shop.last_day
    nights = (last - first).days + 1
    spine = features.day_spine(shop.spark, first, last)
    counts = freeze(replay.arriving_counts(shop.valid_log(), shop.catalog))
    versions = freeze(replay.row_versions(counts, last))
    train = freeze(replay.training_rows_by_night(versions, first).withColumn("fit", F.datediff("night", F.lit(first))))
    weight = crossval.balanced_weight_by_fit(train, number="rows") * F.col("rows")
    models = fit_logistic_many(train.withColumn("weight", weight), LOGISTIC_FEATURES, nights) if nights > 0 else []
    listed = features.restrict_to_allowlist(replay.candidates_by_night(versions), shop.allowlist)
    listed = listed.where(F.col("target_day") >= F.lit(first)).withColumn("fold", F.datediff("target_day", F.lit(first)))
    chance = sigmoid(crossval.fold_margin(models)) if models else F.lit(0.5)
    bought = features.restrict_to_allowlist(counts.where("type_4 > 0"), shop.allowlist)
    bought = bought.select(F.col("time_day").alias("target_day"), *PAIR_KEYS).distinct().withColumn("bought", F.lit(True))
    pairs = listed.select("target_day", *PAIR_KEYS, (chance > 0.5).alias("predicted")).join(bought, ["target_day", *PAIR_KEYS], "full")
    found = pairs.groupBy("target_day").agg(F.count("predicted").alias("candidates"), F.count_if("predicted").alias("predicted"),
                                            F.count("bought").alias("actual"), F.count_if(F.col("predicted") & F.col("bought")).alias("hits"))
    known = spine.join(found, "target_day", "left").na.fill(0)
    hits, predicted, actual = F.col("hits"), F.col("predicted"), F.col("actual")
    return known.select("target_day", "candidates", "predicted", "actual", "hits", safe_ratio(hits, predicted).alias("precision"),
                        safe_ratio(hits, actual).alias("recall"), safe_ratio(2 * hits, predicted + actual).alias("f1"))


def replay_nightly_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """How good the forecast would really have been on each night, with late log rows still missing."""
    return replay_nights(ShopData.from_folder(spark, folder))


# -- items a user has never touched ---------------------------------------------------

def recommend_new_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ten catalog items for every listed user that the purchase forecast cannot reach."""
    shop = ShopData.from_folder(spark, folder)
    return recommend.recommend_new_items(shop.catalog_log, shop.allowlist)
