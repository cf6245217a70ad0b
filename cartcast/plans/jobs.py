"""The forecasting jobs: preparation, activity tables, the four model
forecasts and the restartable next-day forecast.

Every job writes its tables under an output folder (see ``StageRunner``)
and returns a ``JobResult`` with the main table and a small report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators import activity, audit, boosting, crossval, evaluation, features, trees
from cartcast.operators.features import PAIR_KEYS
from cartcast.operators.prepare import catalog_log, event_span, quarantined_log
from cartcast.operators.logistic import LogisticModel
from cartcast.plans.model_reports import (LOGISTIC_FEATURES, early_stopping_curve,
                                          fit_balanced_logistic, score_at_round)
from cartcast.plans.shop import ShopData
from cartcast.plans.staging import StageRunner
from cartcast.session import freeze
from cartcast.sources.stage import (read_daily_counts, read_pairs_csv, write_daily_counts,
                                    write_pairs_csv)
from cartcast.sources.tables import ShopTables

DAY = dt.timedelta(days=1)


@dataclass
class JobResult:
    table: DataFrame
    out_dir: str
    reports: dict = field(default_factory=dict)
    ran: list = field(default_factory=list)
    skipped: list = field(default_factory=list)


def _bounds_table(log: DataFrame) -> DataFrame:
    """First and last event day of the valid rows (one row)."""
    return event_span(log).select(F.to_date("first").alias("first_day"), F.to_date("last").alias("last_day"))


def _bounds(runner: StageRunner, log: DataFrame):
    row = runner.stage("bounds", lambda: _bounds_table(log)).first()
    if row is None or row["last_day"] is None:
        raise ValueError("the behaviour log has no valid rows")
    return row["first_day"], row["last_day"]


def run_prepare(spark: SparkSession, tables: ShopTables, out_dir: str,
                runner: StageRunner | None = None) -> JobResult:
    """Audit the log and catalog, quarantine invalid rows and write the catalog log.

    Writes ``quarantine`` (invalid rows with a reason), ``audit/*`` (duplicate
    rows, catalog key uniqueness, the five most repeated catalog ids) and
    ``catalog_log`` (valid rows on catalog items, repeats kept).
    """
    runner = runner or StageRunner(spark, out_dir)
    log, catalog = tables.log(spark), tables.catalog(spark)
    runner.stage("quarantine", lambda: quarantined_log(log))
    dup = runner.stage("audit/duplicate_rows", lambda: audit.duplicate_row_count(log)).first()
    uniq = runner.stage("audit/catalog_key_unique",
                        lambda: audit.key_uniqueness(catalog, "item_id")).first()
    top = runner.stage("audit/top_item_frequencies",
                       lambda: audit.top_key_frequencies(catalog, "item_id", 5))
    cat_log = runner.stage("catalog_log", lambda: catalog_log(log, catalog))
    report = runner.report("prepare", {
        "duplicate_rows": dup["duplicate_rows"], "log_rows": dup["rows"],
        "catalog_ids_unique": uniq["is_unique"],
        "top_item_ids": ",".join(str(r["item_id"]) for r in top.orderBy("rank").collect()),
    })
    return JobResult(cat_log, out_dir, {"prepare": report}, runner.ran, runner.skipped)


def run_activity(spark: SparkSession, cat_log: DataFrame, out_dir: str,
                 runner: StageRunner | None = None) -> JobResult:
    """Hourly and daily counts of buyers from a catalog log.

    Hourly counts are aggregated once and written; daily counts are summed
    from the written hourly table and stored partitioned by day.
    """
    runner = runner or StageRunner(spark, out_dir)

    def hourly() -> DataFrame:
        counts = activity.hourly_counts_all(cat_log)
        return activity.restrict_to_buyers(counts, activity.buyers(cat_log))

    hourly_table = runner.stage("hourly_counts", hourly)
    daily = runner.stage("daily_counts", lambda: activity.hourly_to_daily(hourly_table),
                         write=write_daily_counts, read=read_daily_counts)
    return JobResult(daily, out_dir, {}, runner.ran, runner.skipped)


def _logistic_scored(model, df: DataFrame) -> DataFrame:
    return df.select(*PAIR_KEYS, model.probability().alias("probability"),
                     model.prediction().alias("prediction"))


def forecast_logistic_from(runner: StageRunner, train: DataFrame, scoring: DataFrame, keys=PAIR_KEYS,
                           single_file: bool = False) -> JobResult:
    """Balanced logistic forecast from a training set and an allowlisted scoring set.

    ``keys`` identify a training row; ``single_file`` writes the predicted pairs as one CSV file."""
    spark = runner.spark
    if not runner.done("model_terms"):
        train = freeze(train)
    terms = runner.stage("model_terms", lambda: fit_balanced_logistic(train).terms(spark))
    model = LogisticModel.from_terms(terms.collect(), LOGISTIC_FEATURES)
    report = {}
    if not runner.done("reports/forecast_logistic"):
        balance = {f"rows_label_{r['labels']:.0f}": r["rows"]
                   for r in evaluation.class_balance(train).collect()}
        fitted_positives = train.filter(model.prediction() == 1).count()
        cv_report, _, _ = crossval.cross_validate_logistic(
            freeze(evaluation.stratified_folds(train, keys=keys)), LOGISTIC_FEATURES)
        means = cv_report.filter(F.col("fold") == -1).first()
        report = runner.report("forecast_logistic", {
            **balance, "training_predicted_positives": fitted_positives,
            "cv_precision": means["precision"], "cv_recall": means["recall"],
            "cv_f1": means["f1"],
            **{f"coef_{k}": v for k, v in zip(("intercept",) + LOGISTIC_FEATURES,
                                              (model.intercept,) + model.coefficients)},
        })
    scored = runner.stage("scored", lambda: _logistic_scored(model, scoring))
    runner.stage("predictions", lambda: scored.filter(F.col("prediction") == 1).select(*PAIR_KEYS),
                 write=lambda df, path: write_pairs_csv(df, path, single_file), read=read_pairs_csv)
    return JobResult(scored, runner.out_dir, {"forecast": report}, runner.ran, runner.skipped)


def forecast_logistic_range_from(runner: StageRunner, shop: ShopData, single_file: bool = False) -> JobResult:
    """The logistic forecast trained on every target day of the log, with a report of how it and
    the model of the last day alone do on the newest known day."""
    result = forecast_logistic_from(runner, shop.training_set_range(), shop.scoring_set(),
                                    ("target_day", *PAIR_KEYS), single_file)
    if not runner.done("reports/newest_day"):
        terms = runner.spark.read.parquet(runner.path("model_terms")).collect()
        test = freeze(features.training_rows(shop.daily_counts, shop.last_day))
        models = {"range": LogisticModel.from_terms(terms, LOGISTIC_FEATURES), "one_day": fit_balanced_logistic(
            features.training_rows(shop.daily_counts, shop.last_day - DAY))}
        report = {}
        for name, model in models.items():
            found = evaluation.classification_metrics(test.withColumn("prediction", model.prediction())).first()
            report |= {f"{name}_{ratio}": found[ratio] for ratio in ("precision", "recall", "f1")}
        result.reports["newest_day"] = runner.report("newest_day", report)
    return result


def run_next_day_forecast(spark: SparkSession, tables: ShopTables, out_dir: str,
                          single_file: bool = False) -> JobResult:
    """From raw inputs to the written next-day purchase pairs, restartable.

    Stages: bounds, audits and catalog log, hourly and daily counts, the
    training set (day before the last), the allowlisted scoring set (day
    after the last), the logistic forecast and the predicted-pairs CSV.  A
    rerun after a stop resumes from the last completed stage; a rerun on
    unchanged input reproduces the output, and one on changed input replaces it.
    """
    runner = StageRunner(spark, out_dir, tables.paths)
    log = tables.log(spark)
    _, last = _bounds(runner, log)
    prep = run_prepare(spark, tables, out_dir, runner)
    daily = run_activity(spark, prep.table, out_dir, runner).table
    train = runner.stage("training_set", lambda: features.training_rows(daily, last - DAY))
    scoring = runner.stage("scoring_set", lambda: features.scoring_rows(
        daily, last + DAY, tables.allowlist(spark)))
    if not runner.done("reports/scoring_set"):
        runner.report("scoring_set", {"rows_after_allowlist": scoring.count(),
                                      "rows_before_allowlist": features.scoring_rows(
                                          daily, last + DAY).count()})
    result = forecast_logistic_from(runner, train, scoring, single_file=single_file)
    pairs = read_pairs_csv(spark, runner.path("predictions")).distinct()
    return JobResult(pairs, out_dir, {**prep.reports, **result.reports}, runner.ran, runner.skipped)


# -- tree and regression forecasts --------------------------------------------

def _balance(train: DataFrame) -> dict:
    return {f"rows_label_{r['labels']:.0f}": r["rows"]
            for r in evaluation.class_balance(train).collect()}


def forecast_boosted_from(runner: StageRunner, train: DataFrame,
                          last_day_rows: DataFrame) -> JobResult:
    """Default and tuned boosted trees; the default model makes the forecast."""
    train = freeze(train)
    default = trees.fit_classifier(trees.DEFAULT_BOOSTED.classifier(), train)
    fitted = freeze(trees.score_classifier(default, train, keep=[*PAIR_KEYS, "labels"]))
    default_metrics = evaluation.classification_metrics(fitted).first()
    tuned = boosting.fit_boosted(train, trees.TUNED_BOOSTED)
    tuned_fitted = freeze(boosting.score_boosted(tuned, train, [*PAIR_KEYS, "labels"]))
    tuned_metrics = evaluation.classification_metrics(tuned_fitted).first()
    tuned_auc = evaluation.exact_auc(tuned_fitted, "probability", "labels").first()["auc"]
    report = {**_balance(train), "default_training_accuracy": default_metrics["accuracy"],
              "default_training_predicted_positives": default_metrics["tp"] + default_metrics["fp"],
              "tuned_training_accuracy": tuned_metrics["accuracy"], "tuned_training_auc": tuned_auc}
    model = default
    scored = runner.stage("scored", lambda: trees.score_classifier(
        model, last_day_rows, keep=list(PAIR_KEYS)))
    runner.stage("predictions", lambda: scored.filter(F.col("prediction") == 1).select(*PAIR_KEYS),
                 write=write_pairs_csv, read=read_pairs_csv)
    report = runner.report("forecast_boosted", report)
    return JobResult(scored, runner.out_dir, {"forecast_boosted": report}, runner.ran, runner.skipped)


def forecast_forest_from(runner: StageRunner, train: DataFrame,
                         last_day_rows: DataFrame) -> JobResult:
    """A ten-tree forest, cross-validated on five stratified folds."""
    train = freeze(train)
    folded = freeze(evaluation.stratified_folds(train))

    def fold_fit(tr: DataFrame, te: DataFrame) -> DataFrame:
        return trees.score_classifier(trees.fit_classifier(trees.forest(), tr), te)

    cv_report, _ = crossval.cross_validate_estimator(folded, fold_fit)
    means = cv_report.filter(F.col("fold") == -1).first()
    model = trees.fit_classifier(trees.forest(), train)
    fitted = trees.score_classifier(model, train, keep=[*PAIR_KEYS, "labels"])
    positives = fitted.filter(F.col("prediction") == 1).count()
    report = {**_balance(train), "training_predicted_positives": positives,
              "cv_precision": means["precision"], "cv_recall": means["recall"],
              "cv_f1": means["f1"]}
    scored = runner.stage("scored", lambda: trees.score_classifier(
        model, last_day_rows, keep=list(PAIR_KEYS)))
    runner.stage("predictions", lambda: scored.filter(F.col("prediction") == 1).select(*PAIR_KEYS),
                 write=write_pairs_csv, read=read_pairs_csv)
    report = runner.report("forecast_forest", report)
    return JobResult(scored, runner.out_dir, {"forecast_forest": report}, runner.ran, runner.skipped)


def forecast_regressor_from(runner: StageRunner, train: DataFrame, last_day_rows: DataFrame,
                            seed: int, threshold: float = 0.0) -> JobResult:
    """Squared-loss boosting with holdout early stopping; pairs scoring above
    ``threshold`` are predicted."""
    flagged = freeze(train.withColumn("is_holdout", evaluation.holdout_flag(seed)))
    fit_rows = flagged.filter(~F.col("is_holdout")).drop("is_holdout")
    holdout = flagged.filter(F.col("is_holdout")).drop("is_holdout")
    table, best, model, staged = early_stopping_curve(fit_rows, holdout)
    best_row = table.filter(F.col("best")).first()
    totals = holdout.agg(*[F.sum(c).alias(c) for c in trees.TREE_FEATURES]).first()
    score_sum = staged.agg(F.sum(score_at_round(best)).alias("s")).first()["s"]
    report = {"best_round": best,
              "holdout_rmse": (best_row["holdout_l2"] ** 0.5) if best_row else None,
              **{f"holdout_total_{c}": totals[c] for c in trees.TREE_FEATURES},
              "holdout_score_sum": score_sum}
    rounds_model = model

    def score() -> DataFrame:
        staged_rows = trees.staged_scores(rounds_model, last_day_rows, keep=list(PAIR_KEYS))
        s = score_at_round(best)
        return staged_rows.select(*PAIR_KEYS, s.alias("score"),
                                  F.when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
                                  .alias("prediction"))

    scored = runner.stage("scored", score)
    runner.stage("predictions", lambda: scored.filter(F.col("prediction") == 1).select(*PAIR_KEYS),
                 write=write_pairs_csv, read=read_pairs_csv)
    report = runner.report("forecast_regressor", report)
    return JobResult(scored, runner.out_dir, {"forecast_regressor": report},
                     runner.ran, runner.skipped)
