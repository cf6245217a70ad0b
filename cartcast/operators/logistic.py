"""L2-penalised logistic regression with a penalised intercept, fitted by
Newton's method on Spark aggregates.

The objective is

    1/2 * l2 * (|w|^2 + b^2)  +  sum_i weight_i * logloss(y_i, b + w . x_i)

(``l2 = 1`` is the ``C = 1`` form).  ``pyspark.ml``'s LogisticRegression never
penalises the intercept and zeroes constant columns, so it cannot minimise
this objective.  The objective is smooth and strictly convex with a Hessian
of at least ``l2 * I``, so Newton's method converges in a handful of steps.

Equal rows are first combined into one with their number.  Each step is then
**one** aggregation: every row contributes its gradient (d + 1 sums) and Hessian
(upper triangle) terms, combined map-side and reduced to a few dozen numbers per
fit; only the (d+1)x(d+1) solve runs on the driver.  Several fits (for example the five cross-validation fits) share each
pass: rows carry a ``fit`` id and the per-fit coefficients are picked by it,
so k fits cost one scan per step, not k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import sigmoid

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """Fitted terms: ``intercept`` then one coefficient per feature."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    iterations: int

    def margin(self) -> Column:
        m = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coefficients):
            m = m + F.lit(float(w)) * F.col(name).cast("double")
        return m

    def probability(self) -> Column:
        """Probability of class 1 as a JVM-side expression (no UDF)."""
        return sigmoid(self.margin())

    def prediction(self, threshold: float = 0.5) -> Column:
        return F.when(self.probability() > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))

    @classmethod
    def from_terms(cls, rows, features) -> "LogisticModel":
        """Rebuild a model from ``(term, coefficient)`` rows (as written by ``terms``)."""
        values = {r["term"]: r["coefficient"] for r in rows}
        return cls(tuple(features), float(values[INTERCEPT]),
                   tuple(float(values[f]) for f in features), 0)

    @classmethod
    def load(cls, spark, path: str, features) -> "LogisticModel":
        """The model whose ``terms`` were written to ``path``: one row per feature."""
        return cls.from_terms(spark.read.parquet(path).collect(), features)

    def terms(self, spark) -> DataFrame:
        rows = [(INTERCEPT, float(self.intercept))] + [
            (n, float(w)) for n, w in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def _combined(rows: DataFrame, features, label: str, weight: str) -> DataFrame:
    """Equal rows of a fit as one, with their number: features are small counts, so few remain."""
    columns = [F.col("fit"), F.col(label).cast("double").alias("y"), F.col(weight).cast("double").alias("w"),
               *[F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features, start=1)]]
    return rows.select(*columns).groupBy("fit", "y", "w", *[f"x{j}" for j in range(1, len(features) + 1)]).agg(
        F.count(F.lit(1)).alias("n"))


def _step_aggregates(rows: DataFrame, beta: np.ndarray):
    """One pass over combined rows: objective, gradient and Hessian sums per fit (without the penalty).

    The coefficients are literals in the expression (one small array per term, indexed by
    the fit id), so a step needs no broadcast; one row per fit reaches the driver.
    """
    d = beta.shape[1]

    def coef(j: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in beta[:, j]]), F.col("fit") + F.lit(1))

    x = [F.lit(1.0)] + [F.col(f"x{j}") for j in range(1, d)]
    margin = sum((coef(j) * x[j] for j in range(1, d)), coef(0))
    rows = rows.withColumns({"m": margin, "w": F.col("w") * F.col("n")})
    p, y, w, m = sigmoid(F.col("m")), F.col("y"), F.col("w"), F.col("m")
    loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - y * m
    terms = {"f": w * loss}
    terms.update({f"g{j}": w * (p - y) * x[j] for j in range(d)})
    terms.update({f"h{j}_{k}": w * p * (F.lit(1.0) - p) * x[j] * x[k] for j in range(d) for k in range(j, d)})
    found = rows.groupBy("fit").agg(*[F.sum(expr).alias(name) for name, expr in terms.items()])
    return {row["fit"]: row.asDict() for row in found.collect()}


def fit_logistic_many(rows: DataFrame, features, n_fits: int, label: str = "labels",
                      weight: str = "weight", l2: float = 1.0, max_iter: int = 50,
                      tol: float = 1e-9) -> list[LogisticModel]:
    """Fit ``n_fits`` models at once; ``rows`` has a ``fit`` column in [0, n_fits).

    Rows may appear under several fit ids (as in cross-validation).  Each
    Newton step is one aggregation; a step that does not lower a fit's
    objective is halved until it does.
    """
    features = tuple(features)
    d = len(features) + 1
    rows = _combined(rows, features, label, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta = np.zeros((n_fits, d))
        stats = _step_aggregates(rows, beta)
        iterations = 0
        done = np.array([f not in stats for f in range(n_fits)])  # a fit without rows stays at zero
        step_scale = np.ones(n_fits)
        for iterations in range(1, max_iter + 1):
            proposal = beta.copy()
            current_obj = np.zeros(n_fits)
            for f in range(n_fits):
                r = stats.get(f)
                if r is None or done[f]:
                    continue
                g = np.array([r[f"g{j}"] for j in range(d)]) + l2 * beta[f]
                h = np.eye(d) * l2
                for j in range(d):
                    for k in range(j, d):
                        h[j, k] += r[f"h{j}_{k}"]
                        h[k, j] = h[j, k]
                current_obj[f] = r["f"] + 0.5 * l2 * float(beta[f] @ beta[f])
                step = np.linalg.solve(h, g)
                proposal[f] = beta[f] - step_scale[f] * step
                # Newton converges quadratically: once a full step is this small
                # the remaining error is about its square, so accept it without
                # another pass over the rows.
                if step_scale[f] == 1.0 and float(np.max(np.abs(step))) < 1e-7 * max(
                        1.0, float(np.max(np.abs(beta[f])))):
                    beta[f] = proposal[f]
                    done[f] = True
            if done.all():
                break
            new_stats = _step_aggregates(rows, proposal)
            for f in range(n_fits):
                if done[f] or f not in new_stats:
                    continue
                new_obj = new_stats[f]["f"] + 0.5 * l2 * float(proposal[f] @ proposal[f])
                if new_obj <= current_obj[f] + 1e-12 * max(1.0, abs(current_obj[f])):
                    moved = float(np.max(np.abs(proposal[f] - beta[f])))
                    beta[f] = proposal[f]
                    stats[f] = new_stats[f]
                    step_scale[f] = 1.0
                    if moved < tol * max(1.0, float(np.max(np.abs(beta[f])))):
                        done[f] = True
                else:
                    step_scale[f] *= 0.5
                    if step_scale[f] < 1e-8:
                        done[f] = True
            if done.all():
                break
        return [LogisticModel(features, float(beta[f, 0]), tuple(float(v) for v in beta[f, 1:]),
                              iterations) for f in range(n_fits)]
    finally:
        rows.unpersist()


def fit_logistic(train: DataFrame, features, label: str = "labels", weight: str | None = None,
                 l2: float = 1.0, max_iter: int = 50) -> LogisticModel:
    """One fit; unweighted when ``weight`` is None."""
    rows = train.withColumn("fit", F.lit(0).cast("int"))
    if weight is None:
        rows = rows.withColumn("_unit_weight", F.lit(1.0))
        weight = "_unit_weight"
    return fit_logistic_many(rows, features, 1, label, weight, l2, max_iter)[0]
