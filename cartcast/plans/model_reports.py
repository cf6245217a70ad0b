"""Model fits, cross-validation, tuning and out-of-time evaluations.

Each public function takes ``(spark, folder)`` and returns a DataFrame.  The
logistic model is the exact minimiser of its objective (see
``cartcast.operators.logistic``); tree models are ``pyspark.ml`` ensembles.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.scores import safe_ratio
from cartcast.operators import crossval, evaluation, trees
from cartcast.operators.boosting import fit_boosted, score_boosted, staged_margins
from cartcast.operators.features import BEFORE1_COLUMNS, CONTINUITY2_COLUMNS, PAIR_KEYS
from cartcast.operators.grid import grid_scores
from cartcast.operators.logistic import LogisticModel, fit_logistic
from cartcast.plans.metric_reports import DEFAULT_SPLIT_SEED
from cartcast.plans.shop import ShopData
from cartcast.plans.staging import StageRunner
from cartcast.session import freeze, fresh_location

# The six trailing-day features of the logistic model.
LOGISTIC_FEATURES = BEFORE1_COLUMNS + CONTINUITY2_COLUMNS
DAY = dt.timedelta(days=1)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return freeze(ShopData.from_folder(spark, folder).training_set())


def fit_balanced_logistic(train: DataFrame) -> LogisticModel:
    """Class-balanced logistic model on the six trailing-day features."""
    weighted = evaluation.with_balanced_weights(train, "labels", "weight")
    return fit_logistic(weighted, LOGISTIC_FEATURES, "labels", "weight")


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the unweighted L2 logistic model (intercept penalised like the rest)."""
    model = fit_logistic(_train(spark, folder), LOGISTIC_FEATURES, "labels")
    return model.terms(spark)


def balanced_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the class-balanced L2 logistic model the default forecast uses."""
    return fit_balanced_logistic(_train(spark, folder)).terms(spark)


def _folded(spark: SparkSession, folder: str) -> DataFrame:
    return freeze(evaluation.stratified_folds(ShopData.from_folder(spark, folder).training_set()))


def cross_validate_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold and mean class-1 precision, recall and F1 of the balanced logistic
    model, refitted on the other four folds with their own class weights."""
    report, _, _ = crossval.cross_validate_logistic(_folded(spark, folder), LOGISTIC_FEATURES)
    return report


def _tree_scores(model, train: DataFrame) -> DataFrame:
    return trees.score_classifier(model, train, keep=[*PAIR_KEYS, "labels"])


def new_runner(spark: SparkSession, name: str) -> StageRunner:
    """Stages and reports in a fresh folder of the shared work location."""
    return StageRunner(spark, fresh_location(spark, name))


def reported_fit(runner: StageRunner, scored: DataFrame) -> DataFrame:
    """Write scored training rows, and report class balance, accuracy, predicted positives and AUC."""
    scored = runner.stage("scored", lambda: scored)
    found = evaluation.classification_metrics(scored).first()
    runner.report("fit", {"rows_label_1": found["tp"] + found["fn"], "rows_label_0": found["fp"] + found["tn"],
                          "accuracy": found["accuracy"], "predicted_positives": found["tp"] + found["fp"],
                          "auc": evaluation.exact_auc(scored, "probability").first()["auc"]})
    return scored


def boosted_classifier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Default boosted trees (100 trees, depth 3, rate 0.1) scored on the training rows; reports
    accuracy and the number predicted positive."""
    train = _train(spark, folder)
    model = trees.fit_classifier(trees.DEFAULT_BOOSTED.classifier(), train)
    return reported_fit(new_runner(spark, "boosted_classifier_fit"), _tree_scores(model, train))


def tuned_boosted_classifier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned boosted trees (20 trees, depth 5, leaf >= 70, split >= 800, sqrt features,
    80% rows) scored on the training rows; reports accuracy and exact AUC."""
    train = _train(spark, folder)
    scored = score_boosted(fit_boosted(train, trees.TUNED_BOOSTED), train, [*PAIR_KEYS, "labels"])
    return reported_fit(new_runner(spark, "tuned_boosted_classifier_fit"), scored)


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A ten-tree Gini forest scored on the training rows; reports class balance and the number
    predicted positive."""
    train = _train(spark, folder)
    model = trees.fit_classifier(trees.forest(), train)
    return reported_fit(new_runner(spark, "random_forest_fit"), _tree_scores(model, train))


def _forest_fold(train: DataFrame, test: DataFrame) -> DataFrame:
    model = trees.fit_classifier(trees.forest(), train)
    return trees.score_classifier(model, test)


def _boosted_fold(train: DataFrame, test: DataFrame) -> DataFrame:
    return trees.score_classifier(trees.fit_classifier(trees.DEFAULT_BOOSTED.classifier(), train), test)


def cross_validate_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold and mean class-1 precision, recall and F1 of the default boosted trees."""
    report, _ = crossval.cross_validate_estimator(_folded(spark, folder), _boosted_fold)
    return report


def cross_validate_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold and mean class-1 precision, recall and F1 of the random forest."""
    report, _ = crossval.cross_validate_estimator(_folded(spark, folder), _forest_fold)
    return report


# -- boosted regression with early stopping ---------------------------------

def _split(spark: SparkSession, folder: str, seed: int = DEFAULT_SPLIT_SEED):
    train = ShopData.from_folder(spark, folder).training_set()
    flagged = freeze(train.withColumn("is_holdout", evaluation.holdout_flag(seed)))
    return (flagged.filter(~F.col("is_holdout")).drop("is_holdout"),
            flagged.filter(F.col("is_holdout")).drop("is_holdout"))


CURVE_SCHEMA = "round int, holdout_l2 double, holdout_auc double, best boolean"


def score_at_round(best: int) -> Column:
    """The staged score of a round; 0 where no round was fitted."""
    return F.col(f"score_{best}") if best else F.lit(0.0)


def early_stopping_curve(fit_rows: DataFrame, holdout: DataFrame,
                         settings: trees.RegressorSettings = trees.RegressorSettings()):
    """(per-round table, best round, fitted model) for squared-loss boosting.

    The model is fitted once with the round limit; every round's holdout
    score comes from the running sum of the first r trees, so one pass gives
    the whole curve.  Without holdout rows there is no curve, and the last round counts as the
    best; without training rows the model is None and the best round 0.
    """
    model = trees.fit_classifier(settings.regressor(), fit_rows)
    staged = freeze(trees.staged_scores(model, holdout, keep=[*PAIR_KEYS, "labels"]))
    rounds = len(model.trees) if model else 0
    if not rounds or staged.isEmpty():
        table = fit_rows.sparkSession.createDataFrame([], CURVE_SCHEMA)
        return table, rounds, model, staged
    l2_row = staged.agg(*[F.avg(F.pow(F.col("labels") - F.col(f"score_{r}"), 2)).alias(f"l{r}")
                          for r in range(1, rounds + 1)]).first()
    l2 = [l2_row[f"l{r}"] for r in range(1, rounds + 1)]
    best, last = trees.pick_best_round([v if v is not None else float("inf") for v in l2],
                                       settings.patience)
    long = staged.select("labels", F.explode(F.array(*[
        F.struct(F.lit(r).alias("round"), F.col(f"score_{r}").alias("score"))
        for r in range(1, last + 1)])).alias("rs")).select("labels", "rs.round", "rs.score")
    aucs = {r["round"]: r["auc"]
            for r in evaluation.exact_auc(long, "score", "labels", groups=["round"]).collect()}
    rows = [(r, l2[r - 1], aucs.get(r), r == best) for r in range(1, last + 1)]
    table = fit_rows.sparkSession.createDataFrame(
        rows, CURVE_SCHEMA)
    return table, best, model, staged


def early_stopping_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout squared error and AUC per boosting round, and the best round."""
    fit_rows, holdout = _split(spark, folder)
    table, _, _, _ = early_stopping_curve(fit_rows, holdout)
    return table


def boosted_regressor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored by squared-loss boosting at the early-stopping round; reports their
    error, feature totals and the sum of scores."""
    fit_rows, holdout = _split(spark, folder)
    _, best, _, staged = early_stopping_curve(fit_rows, holdout)
    runner = new_runner(spark, "boosted_regressor_fit")
    scored = runner.stage("scored", lambda: staged.select(*PAIR_KEYS, "labels", score_at_round(best).alias("score")))
    totals = holdout.agg(*[F.sum(c).alias(f"total_{c}") for c in trees.TREE_FEATURES]).first().asDict()
    runner.report("fit", {"rmse": evaluation.rmse(scored).first()["rmse"], **totals,
                          "score_sum": scored.agg(F.sum("score")).first()[0]})
    return scored


# -- tuning -----------------------------------------------------------------

def _grid_search(folded: DataFrame, candidates: list[dict], folds: int = evaluation.NUM_FOLDS) -> list[float]:
    """Mean held-out exact AUC (ties half) over the folds for each candidate.

    Each candidate is fitted on the other folds and scores the held out one; all these
    fits grow together.  A fold without both labels has no AUC and is left out of the mean.
    """
    scores = grid_scores(folded, [trees.BoostedSettings(**c) for c in candidates], folds=folds)
    aucs = evaluation.exact_auc(scores, "score", "labels", groups=["candidate", "fold"], number="number")
    means = {r["candidate"]: r["mean_auc"]
             for r in aucs.groupBy("candidate").agg(F.avg("auc").alias("mean_auc")).collect()}
    return [float(means[k]) if means.get(k) is not None else float("nan") for k in range(len(candidates))]


def _best_flags(values: list[float]) -> list[bool]:
    best = max(range(len(values)), key=lambda i: (values[i], -i))
    return [i == best for i in range(len(values))]


def staged_cv_auc(folded: DataFrame, settings: trees.BoostedSettings, rounds: list[int],
                  folds: int = evaluation.NUM_FOLDS, parallelism: int = 5) -> list[float]:
    """Mean held-out exact AUC over the folds after each number of trees in ``rounds``.

    Boosted trees grow in order with a seed for each round, so the first n
    trees of a longer fit are exactly the n-tree model.  One fit per fold
    with the largest count therefore scores every count: the held-out rows
    get the running score after each listed round, and one grouped exact-AUC
    pass gives every (fold, round) pair.  AUC is unchanged by the monotone
    map from margin to probability.
    """
    top = max(rounds)

    def fold_scores(fold: int) -> DataFrame:
        train = folded.filter(F.col("fold") != F.lit(fold))
        test = folded.filter(F.col("fold") == F.lit(fold))
        model = fit_boosted(train, dataclasses.replace(settings, trees=top))
        staged = staged_margins(model, test, rounds)
        pairs = F.array(*[F.struct(F.lit(r).alias("round"), F.col(f"score_{r}").alias("score")) for r in rounds])
        return staged.select(F.lit(fold).alias("fold"), "labels",
                             F.explode(pairs).alias("p")).select("fold", "labels", "p.*")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(fold_scores, range(folds)))
    scored = functools.reduce(DataFrame.unionByName, parts)
    aucs = evaluation.exact_auc(scored, "score", "labels", groups=["fold", "round"])
    means = {r["round"]: r["mean_auc"]
             for r in aucs.groupBy("round").agg(F.avg("auc").alias("mean_auc")).collect()}
    return [float(means[r]) if means.get(r) is not None else float("nan") for r in rounds]


def tune_tree_count(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold mean AUC of boosted trees with 20, 30, ..., 80 trees."""
    counts = list(range(20, 81, 10))
    settings = trees.BoostedSettings(max_depth=8, learning_rate=0.1, min_leaf=20, min_split=300,
                                     feature_subset="sqrt", row_sample=0.8, seed=10)
    aucs = staged_cv_auc(_folded(spark, folder), settings, counts)
    rows = [(n, a, b) for n, a, b in zip(counts, aucs, _best_flags(aucs))]
    return spark.createDataFrame(rows, "trees int, mean_auc double, best boolean")


def tune_tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold mean AUC over depth 3, 5, ..., 13 and minimum split 100, 300, 500, 700."""
    pairs = [(d, s) for d in range(3, 14, 2) for s in (100, 300, 500, 700)]
    base = dict(trees=20, learning_rate=0.1, min_leaf=20, feature_subset="sqrt",
                row_sample=0.8, seed=10)
    aucs = _grid_search(_folded(spark, folder),
                        [dict(base, max_depth=d, min_split=s) for d, s in pairs])
    rows = [(d, s, a, b) for (d, s), a, b in zip(pairs, aucs, _best_flags(aucs))]
    return spark.createDataFrame(rows, "max_depth int, min_split int, mean_auc double, best boolean")


def tune_leaf_size(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold mean AUC over minimum split 800, 1000, ..., 1800 and leaf 60, 70, ..., 100."""
    pairs = [(s, leaf) for s in range(800, 1801, 200) for leaf in range(60, 101, 10)]
    base = dict(trees=20, max_depth=5, learning_rate=0.1, feature_subset="sqrt",
                row_sample=0.8, seed=10)
    aucs = _grid_search(_folded(spark, folder),
                        [dict(base, min_split=s, min_leaf=leaf) for s, leaf in pairs])
    rows = [(s, leaf, a, b) for (s, leaf), a, b in zip(pairs, aucs, _best_flags(aucs))]
    return spark.createDataFrame(rows, "min_split int, min_leaf int, mean_auc double, best boolean")


# -- out-of-time checks ------------------------------------------------------

def out_of_time_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced logistic model trained on the day before the last, measured on
    the last day's test set: class-1 precision, recall, F1 and exact AUC."""
    shop = ShopData.from_folder(spark, folder)
    model = fit_balanced_logistic(freeze(shop.training_set()))
    test = freeze(shop.test_set().withColumns({"probability": model.probability(),
                                               "prediction": model.prediction()}))
    metrics = evaluation.classification_metrics(test).first()
    auc = evaluation.exact_auc(test, "probability", "labels").first()["auc"]
    row = (metrics["rows"], metrics["tp"] + metrics["fn"], metrics["precision"],
           metrics["recall"], metrics["f1"], auc)
    return spark.createDataFrame([row], "rows bigint, positives bigint, precision double, "
                                        "recall double, f1 double, auc double")


def backtest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last log day from the days before it and score the predicted
    pairs against every allowlisted pair actually bought that day."""
    shop = ShopData.from_folder(spark, folder)
    model = fit_balanced_logistic(freeze(shop.training_set()))
    test = shop.test_set().join(shop.allowlist.select("user_id").distinct(), "user_id", "left_semi")
    predicted = (test.filter(model.probability() > F.lit(0.5)).select(*PAIR_KEYS)
                 .withColumn("_p", F.lit(True)))
    actual = (shop.daily_counts_all
              .filter((F.col("time_day") == F.lit(shop.last_day)) & (F.col("type_4") > 0))
              .join(shop.allowlist.select("user_id").distinct(), "user_id", "left_semi")
              .select(*PAIR_KEYS).withColumn("_a", F.lit(True)))
    both = predicted.join(actual, list(PAIR_KEYS), "full")
    counts = both.agg(F.count_if(F.col("_p").isNotNull()).alias("predicted"),
                      F.count_if(F.col("_a").isNotNull()).alias("actual"),
                      F.count_if(F.col("_p").isNotNull() & F.col("_a").isNotNull()).alias("hits"))
    hits, pred, act = F.col("hits"), F.col("predicted"), F.col("actual")
    return counts.select("predicted", "actual", "hits",
                         safe_ratio(hits, pred).alias("precision"),
                         safe_ratio(hits, act).alias("recall"),
                         safe_ratio(F.lit(2) * hits, pred + act).alias("f1"))
