"""Metrics against hand-worked values and brute force; the logistic solver
against a direct NumPy solve; tree models against their invariants."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.operators import crossval, evaluation
from cartcast.operators.logistic import fit_logistic
from cartcast.operators.ordering import with_class_rank, with_position
from cartcast.session import freeze

LABELS = [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]
SCORES = [0.9, 0.4, 0.7, 0.6, 0.4, 0.1]


def _scored(spark, labels=LABELS, scores=SCORES):
    rows = [(i, i, y, s, 1 if s > 0.5 else 0) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, labels double, "
                                       "score double, prediction int")


def test_hand_worked_metrics(spark):
    df = _scored(spark)
    m = evaluation.classification_metrics(df).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (1, 2, 1, 2)
    assert m["precision"] == pytest.approx(1 / 3)
    assert m["recall"] == pytest.approx(0.5)
    assert m["f1"] == pytest.approx(0.4)
    assert m["accuracy"] == pytest.approx(0.5)
    assert evaluation.exact_auc(df).first()["auc"] == pytest.approx(0.6875)
    assert evaluation.binned_auc(df).first()["auc"] == pytest.approx(0.6875, abs=0.01)
    assert evaluation.rmse(df).first()["rmse"] == pytest.approx(0.481318, abs=1e-6)
    weights = {r["labels"]: r["weight"] for r in evaluation.balanced_class_weights(df).collect()}
    assert weights == {1.0: pytest.approx(1.5), 0.0: pytest.approx(0.75)}


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y > 0]
    neg = [s for y, s in zip(labels, scores) if y <= 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_auc_matches_pairwise_count_with_heavy_ties(spark, seed):
    rnd = random.Random(seed)
    # made-up scores: a third of the rows share one score, the rest take few values
    scores = [0.0 if rnd.random() < 0.33 else round(rnd.random(), 1) for _ in range(400)]
    labels = [1.0 if rnd.random() < 0.2 + 0.5 * s else 0.0 for s in scores]
    df = _scored(spark, labels, scores)
    got = evaluation.exact_auc(df, buckets=8).first()
    assert got["auc"] == pytest.approx(_brute_auc(labels, scores), abs=1e-12)
    assert evaluation.binned_auc(df).first()["auc"] == pytest.approx(got["auc"], abs=0.01)


def test_auc_is_null_with_one_class(spark):
    df = _scored(spark, [0.0, 0.0], [0.1, 0.2])
    assert evaluation.exact_auc(df).first()["auc"] is None


def test_positions_are_consecutive_and_ordered(spark):
    rows = [(i % 7, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    out = with_position(df, [F.col("a"), F.col("b")]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 501))
    ordered = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["position"])]
    assert ordered == sorted(rows)


def test_stratified_folds_are_contiguous_and_balanced(spark):
    rnd = random.Random(3)
    rows = [(u, i, 1.0 if rnd.random() < 0.15 else 0.0) for u in range(40) for i in range(7)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, labels double").repartition(3)
    folded = evaluation.stratified_folds(df).collect()
    for label in (0.0, 1.0):
        cls = sorted((r["user_id"], r["item_id"], r["fold"]) for r in folded if r["labels"] == label)
        n = len(cls)
        expected = []
        for f in range(5):
            expected += [f] * (n // 5 + (1 if f < n % 5 else 0))
        assert [c[2] for c in cls] == expected
    ranked = with_class_rank(df, "labels", ["user_id", "item_id"], "r").collect()
    assert sorted(r["r"] for r in ranked if r["labels"] == 1.0) == list(
        range(sum(1 for r in rows if r[2] == 1.0)))


def test_holdout_split_is_repeatable_and_near_one_fifth(spark):
    rows = [(u, i, 0.0) for u in range(100) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, labels double")
    a = df.withColumn("h", evaluation.holdout_flag(7)).repartition(4)
    b = df.repartition(9).withColumn("h", evaluation.holdout_flag(7))

    def key(r):
        return (r["user_id"], r["item_id"])

    assert {key(r): r["h"] for r in a.collect()} == {key(r): r["h"] for r in b.collect()}
    share = a.agg(F.avg(F.col("h").cast("double"))).first()[0]
    assert 0.17 <= share <= 0.23
    other = df.withColumn("h", evaluation.holdout_flag(8)).collect()
    assert {key(r): r["h"] for r in other} != {key(r): r["h"] for r in a.collect()}


def _numpy_logistic(x, y, w):
    X = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(X.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (w * (p - y)) + b
        H = (X * (w * p * (1 - p))[:, None]).T @ X + np.eye(X.shape[1])
        b -= np.linalg.solve(H, g)
    return b


def _logistic_rows(seed=5, n=300):
    rnd = np.random.default_rng(seed)
    x = rnd.poisson(2.0, size=(n, 3)).astype(float)
    y = (rnd.random(n) < 1 / (1 + np.exp(-(x[:, 0] - x[:, 2] - 1.5)))).astype(float)
    return x, y


def test_logistic_matches_direct_solve_with_penalised_intercept(spark):
    x, y = _logistic_rows()
    rows = [(int(i), int(i), *map(float, x[i]), float(y[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, f1 double, f2 double, "
                                     "f3 double, labels double")
    model = fit_logistic(df, ["f1", "f2", "f3"])
    ref = _numpy_logistic(x, y, np.ones(len(y)))
    assert np.allclose([model.intercept, *model.coefficients], ref, atol=1e-8)
    weighted = evaluation.with_balanced_weights(df)
    n1 = y.sum()
    w = np.where(y > 0, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    model_w = fit_logistic(weighted, ["f1", "f2", "f3"], weight="weight")
    assert np.allclose([model_w.intercept, *model_w.coefficients], _numpy_logistic(x, y, w),
                       atol=1e-8)


def test_joint_cross_validation_equals_separate_fits(spark):
    x, y = _logistic_rows(seed=11, n=200)
    rows = [(int(i), int(i), *map(float, x[i]), float(y[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, f1 double, f2 double, "
                                     "f3 double, labels double")
    folded = evaluation.stratified_folds(df)
    _, _, models = crossval.cross_validate_logistic(folded, ["f1", "f2", "f3"])
    fold_of = {r["user_id"]: r["fold"] for r in folded.collect()}
    for f in range(5):
        keep = np.array([fold_of[i] != f for i in range(len(y))])
        yy = y[keep]
        w = np.where(yy > 0, len(yy) / (2 * yy.sum()), len(yy) / (2 * (len(yy) - yy.sum())))
        ref = _numpy_logistic(x[keep], yy, w)
        got = [models[f].intercept, *models[f].coefficients]
        assert np.allclose(got, ref, atol=1e-8)


def _planted(spark, n=400):
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        carts = rnd.randint(0, 3)
        rows.append((i, i, rnd.randint(0, 6), rnd.randint(0, 1), carts,
                     1.0 if carts >= 2 and rnd.random() < 0.9 else 0.0))
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, type_1_before1 bigint, "
                                       "type_2_before1 bigint, type_3_before1 bigint, "
                                       "labels double")


def test_a_larger_grid_takes_no_more_jobs(spark):
    from cartcast.plans import model_reports
    folded = freeze(evaluation.stratified_folds(_planted(spark, n=300)))
    jobs = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs

    def jobs_of(leaves) -> int:
        before = jobs()
        assert min(model_reports._grid_search(folded, [dict(trees=2, max_depth=2, min_leaf=n) for n in leaves])) > 0.8
        return jobs() - before

    one = jobs_of([5])
    assert jobs_of([5, 6, 7, 8, 9, 10]) <= one + 10
