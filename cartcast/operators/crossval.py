"""K-fold cross-validation on precomputed fold ids.

Folds come from ``evaluation.stratified_folds``.  For the logistic model all
k fits share each Newton pass: every row is expanded once per fit it trains
(its fold excluded), and class weights are recomputed per fit from the label
counts of the folds it trains on.  For tree models each fold's fit is an
independent ``pyspark.ml`` job, submitted from a small thread pool so the
cluster runs them concurrently (as ``CrossValidator(parallelism=...)`` does).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import sigmoid
from cartcast.operators.evaluation import NUM_FOLDS, fold_report
from cartcast.operators.logistic import LogisticModel, fit_logistic_many


def balanced_weight_by_fit(rows: DataFrame, label: str = "labels", number: str | None = None) -> Column:
    """Weight n / (2 n_c) of each row within its ``fit``, from at most two counts a fit.

    ``number`` names a column that tells how many equal rows a row stands for."""
    n = F.sum(number) if number else F.count(F.lit(1))
    counts = {(r["fit"], float(r[label])): r["n"] for r in rows.groupBy("fit", label).agg(n.alias("n")).collect()}
    totals = {fit: sum(n for (f, _), n in counts.items() if f == fit) for fit, _ in counts}
    return _weight_column({(fit, c): totals[fit] / (2.0 * n) for (fit, c), n in counts.items()}, label)


def _per_fit_weights(folded: DataFrame, label: str, folds: int) -> dict[tuple[int, float], float]:
    """Balanced weight n / (2 n_c) of each (fit, label), from at most 2 * folds counts."""
    counts = {(r["fold"], float(r[label])): r["n"]
              for r in folded.groupBy("fold", label).agg(F.count(F.lit(1)).alias("n")).collect()}
    labels = sorted({c for _, c in counts})
    weights = {}
    for fit in range(folds):
        per_class = {c: sum(n for (f, cc), n in counts.items() if f != fit and cc == c) for c in labels}
        total = sum(per_class.values())
        for c, n_c in per_class.items():
            if n_c:
                weights[(fit, c)] = total / (2.0 * n_c)
    return weights


def _weight_column(weights: dict[tuple[int, float], float], label: str) -> Column:
    expr = F.lit(None).cast("double")
    for (fit, c), w in weights.items():
        expr = F.when((F.col("fit") == F.lit(fit)) & (F.col(label) == F.lit(c)), F.lit(w)).otherwise(expr)
    return expr


def fold_margin(models: list[LogisticModel]) -> Column:
    """Margin of each row under the model that did not train on its fold."""
    def pick(values):
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("fold") + F.lit(1))

    margin = pick([m.intercept for m in models])
    for j, name in enumerate(models[0].features):
        margin = margin + pick([m.coefficients[j] for m in models]) * F.col(name).cast("double")
    return margin


def cross_validate_logistic(folded: DataFrame, features, label: str = "labels",
                            folds: int = NUM_FOLDS, balanced: bool = True,
                            threshold: float = 0.5):
    """(per-fold report, held-out predictions, models) of the logistic model.

    The report has one row per fold (rows, positives, class-1 precision,
    recall and F1 on that fold) and a fold -1 row with totals and means.
    """
    fits = F.filter(F.array(*[F.lit(i) for i in range(folds)]), lambda x: x != F.col("fold"))
    rows = folded.withColumn("fit", F.explode(fits.cast("array<int>")))
    if balanced:
        rows = rows.withColumn("_weight", _weight_column(_per_fit_weights(folded, label, folds), label))
    else:
        rows = rows.withColumn("_weight", F.lit(1.0))
    models = fit_logistic_many(rows, features, folds, label, "_weight")
    probability = sigmoid(fold_margin(models))
    scored = folded.withColumns({
        "probability": probability,
        "prediction": F.when(probability > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)),
    })
    return fold_report(scored, "prediction", label, folds), scored, models


def cross_validate_estimator(folded: DataFrame, fit_and_score, label: str = "labels",
                             folds: int = NUM_FOLDS, parallelism: int = 4):
    """(per-fold report, held-out predictions) for any ``fit_and_score(train, test)``
    that returns ``test`` with a ``prediction`` column."""
    def run(fold: int) -> DataFrame:
        train = folded.filter(F.col("fold") != F.lit(fold))
        test = folded.filter(F.col("fold") == F.lit(fold))
        return fit_and_score(train, test)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(run, range(folds)))
    scored = reduce(DataFrame.unionByName, parts)
    return fold_report(scored, "prediction", label, folds), scored
