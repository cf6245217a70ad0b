"""Class balance, weights, splits, folds and metrics as distributed aggregates.

Metrics are computed from a table of labels and scores or predictions with
``count_if``/``sum`` aggregates; only one metric row reaches the driver.  The
exact ROC AUC is computed from per-score counts with range buckets, so no
single task ever ranks all rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.scores import safe_ratio
from cartcast.operators.ordering import with_class_rank
from cartcast.session import freeze

NUM_FOLDS = 5
HOLDOUT_SHARE = 0.2
_HASH_RANGE = float(1 << 32)
# Distinct scores that one task ranks, about; more scores take more buckets.
BUCKET_SCORES = 1_000_000


def class_balance(train: DataFrame, label: str = "labels") -> DataFrame:
    """Rows per label value present."""
    return train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def balanced_class_weights(train: DataFrame, label: str = "labels") -> DataFrame:
    """labels, rows n_c and weight n / (2 n_c): both classes carry equal total weight."""
    per_class = class_balance(train, label)
    # At most two label values, so a whole-table window over them is one tiny task.
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(label, "rows",
                            (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def with_balanced_weights(train: DataFrame, label: str = "labels", name: str = "weight") -> DataFrame:
    """Attach each row's class weight (broadcast join of a table of at most two rows)."""
    weights = balanced_class_weights(train, label).select(label, F.col("weight").alias(name))
    return train.join(F.broadcast(weights), label, "left")


def split_hash(seed: int, keys=("user_id", "item_id")) -> Column:
    """A uniform 32-bit value in [0, 2^32) from the seed and the row's keys.

    md5 of ``seed:key1:key2`` is portable (the same value in any SQL engine),
    so a split depends only on the keys and seed, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def holdout_flag(seed: int, share: float = HOLDOUT_SHARE, keys=("user_id", "item_id")) -> Column:
    """True for rows held out, each independently with probability ``share``."""
    return split_hash(seed, keys) < F.lit(int(share * _HASH_RANGE))


def fold_of_rank(rank: Column, n: Column, folds: int = NUM_FOLDS) -> Column:
    """Fold of the rank-th (0-based) of n rows cut into contiguous folds; the
    first ``n mod folds`` folds hold one extra row."""
    q = F.floor(n / F.lit(folds)).cast("bigint")
    m = (n % F.lit(folds)).cast("bigint")
    big = m * (q + F.lit(1))
    return (F.when(rank < big, F.floor(rank / (q + F.lit(1))))
            .otherwise(m + F.floor((rank - big) / F.greatest(q, F.lit(1))))).cast("int")


def stratified_folds(train: DataFrame, label: str = "labels", keys=("user_id", "item_id"),
                     folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold``: each class ordered by the keys and cut into contiguous folds."""
    ranked = with_class_rank(train, label, list(keys), "_rank")
    sizes = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    # Two label values at most: a broadcast of a bounded table.
    out = ranked.join(F.broadcast(sizes), label, "left")
    return out.withColumn("fold", fold_of_rank(F.col("_rank"), F.col("_class_n"), folds)) \
              .drop("_rank", "_class_n")


def confusion_aggs(prediction: str = "prediction", label: str = "labels"):
    pos = F.col(label) > 0
    pred = F.col(prediction) > 0
    return [F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn")]


def ratio_columns() -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [safe_ratio(tp, tp + fp).alias("precision"),
            safe_ratio(tp, tp + fn).alias("recall"),
            safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1")]


def classification_metrics(scored: DataFrame, prediction: str = "prediction",
                           label: str = "labels") -> DataFrame:
    """rows, tp, fp, fn, tn, accuracy, precision, recall, f1 of class 1."""
    counts = scored.agg(F.count(F.lit(1)).alias("rows"), *confusion_aggs(prediction, label))
    return counts.select("rows", "tp", "fp", "fn", "tn",
                         safe_ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                         *ratio_columns())


def fold_spine(spark, folds: int = NUM_FOLDS) -> DataFrame:
    return spark.range(folds).select(F.col("id").cast("int").alias("fold"))


def per_fold_metrics(scored: DataFrame, prediction: str = "prediction", label: str = "labels",
                     folds: int = NUM_FOLDS) -> DataFrame:
    """Per fold 0..folds-1: confusion counts and class-1 precision, recall, f1,
    plus a fold -1 row with summed counts and the mean of the fold ratios."""
    counts = scored.groupBy("fold").agg(*confusion_aggs(prediction, label))
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")]
    per_fold = (fold_spine(scored.sparkSession, folds).join(counts, "fold", "left")
                .select("fold", *z).select("fold", "tp", "fp", "fn", "tn", *ratio_columns()))
    # per_fold has exactly `folds` rows; the summary aggregates that small table.
    summary = per_fold.agg(F.lit(-1).alias("fold"),
                           *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
                           *[F.avg(c).alias(c) for c in ("precision", "recall", "f1")])
    return per_fold.unionByName(summary)


def fold_report(scored: DataFrame, prediction: str = "prediction", label: str = "labels",
                folds: int = NUM_FOLDS) -> DataFrame:
    """Per fold: rows, positives, precision, recall, f1; fold -1 holds totals and means."""
    counts = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col(label) > 0).alias("positives"),
                                        *confusion_aggs(prediction, label))
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
         for c in ("rows", "positives", "tp", "fp", "fn", "tn")]
    per_fold = (fold_spine(scored.sparkSession, folds).join(counts, "fold", "left")
                .select("fold", *z).select("fold", "rows", "positives", *ratio_columns()))
    summary = per_fold.agg(F.lit(-1).alias("fold"),
                           F.sum("rows").cast("bigint").alias("rows"),
                           F.sum("positives").cast("bigint").alias("positives"),
                           *[F.avg(c).alias(c) for c in ("precision", "recall", "f1")])
    return per_fold.unionByName(summary)


def feature_drift(train: DataFrame, scoring: DataFrame, features) -> DataFrame:
    """Per feature: rows and mean in both sets, and the largest distance between their shares of rows
    up to any value (0: alike, 1: apart)."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
        return (rows.select(values.alias("v")).groupBy("v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
                .select("feature", "value", F.lit(name).alias("rows"), "n"))

    both = (counted(train, "training").unionByName(counted(scoring, "scoring"))
            .groupBy("feature", "value").pivot("rows", ["training", "scoring"]).agg(F.sum("n")).fillna(0))
    every, upto = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("value")  # one row per value
    shares = {name: F.try_divide(F.sum(name).over(upto), F.sum(name).over(every)) for name in ("training", "scoring")}
    found = both.withColumn("apart", F.abs(shares["training"] - shares["scoring"])).groupBy("feature").agg(
        *[F.sum(name).alias(f"{name}_rows") for name in shares],
        *[F.try_divide(F.sum(F.col(name) * F.col("value")), F.sum(name)).alias(f"{name}_mean") for name in shares],
        F.max("apart").alias("distance"))
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", *[F.coalesce(f"{name}_rows", F.lit(0)).alias(f"{name}_rows") for name in shares],
        "training_mean", "scoring_mean", "distance")


def rmse(scored: DataFrame, score: str = "score", label: str = "labels") -> DataFrame:
    """rows and the root mean squared error (null when there are no rows)."""
    err = F.pow(F.col(label) - F.col(score), 2)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def _score_counts(scored: DataFrame, score: str, label: str, groups=(), number: str | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score), combined map-side first."""
    rows = F.col(number) if number else F.lit(1)
    return (scored.filter(F.col(score).isNotNull())
            .groupBy(*groups, F.col(score).cast("double").alias("s"))
            .agg(F.sum(F.when(F.col(label) > 0, rows).otherwise(0)).alias("pos"),
                 F.sum(F.when(F.col(label) <= 0, rows).otherwise(0)).alias("neg")))


def _with_bucket(rows: DataFrame, bounds: list[float]) -> DataFrame:
    """Add ``b``, the range bucket that the score ``s`` falls into, found by binary search."""
    if not bounds:
        return rows.withColumn("b", F.lit(0))
    splits = [-math.inf, *bounds, math.inf]
    return Bucketizer(splits=splits, inputCol="s", outputCol="b", handleInvalid="keep").transform(rows)


def _bucket_bounds(counts: DataFrame, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx("s", probs, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def exact_auc(scored: DataFrame, score: str = "score", label: str = "labels",
              buckets: int = 64, groups=(), number: str | None = None) -> DataFrame:
    """positives, negatives and the exact ROC AUC (ties count one half),
    optionally per value of the ``groups`` columns.  ``number`` names a column
    that tells how many equal rows a row stands for.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2),
    divided by P * N.  Scores are first reduced to per-score counts (a heavy
    tie becomes one row), then cut into range buckets at approximate
    quantiles; bucket totals (one row per group and bucket) give each
    bucket's offset, and a window partitioned by (group, bucket) supplies the
    running count inside it, so no task ranks a whole group.
    """
    groups = list(groups)
    counts = freeze(_score_counts(scored, score, label, groups, number))
    bounds = _bucket_bounds(counts, max(buckets, counts.count() // BUCKET_SCORES))
    bucketed = _with_bucket(counts, bounds)
    totals = bucketed.groupBy(*groups, "b").agg(F.sum("neg").alias("bneg"))
    # One row per group and bucket: a small table, so the offset window is cheap.
    before = Window.partitionBy(*groups).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "b",
                            F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("neg_before_bucket"))
    inside = (Window.partitionBy(*groups, "b").orderBy("s")
              .rowsBetween(Window.unboundedPreceding, -1))
    contrib = (bucketed.join(offsets, [*groups, "b"], "left")
               .select(*groups,
                       (F.col("pos").cast("double")
                        * (F.col("neg_before_bucket")
                           + F.coalesce(F.sum("neg").over(inside), F.lit(0))
                           + F.lit(0.5) * F.col("neg"))).alias("c"),
                       "pos", "neg"))
    aggs = [F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
            F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
            F.sum("c").alias("c")]
    agg = contrib.groupBy(*groups).agg(*aggs) if groups else contrib.agg(*aggs)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("c") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*groups, "positives", "negatives", auc.alias("auc"))


def binned_auc(scored: DataFrame, score: str = "score", label: str = "labels",
               bins: int = 1000, max_error: float = 0.01) -> DataFrame:
    """positives, negatives and an approximate AUC within ``max_error`` of the exact one.

    Scores are cut at approximate quantiles into ``bins`` ranges and pairs in
    the same range count as ties.  Only pairs inside a range that holds more
    than one distinct score can be misjudged, so the error is at most
    sum(pos_b * neg_b over such ranges) / (2 P N).  That bound is computed in
    the same pass; if it exceeds ``max_error`` the exact method is used.
    """
    valid = scored.filter(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.col(label).alias("y"))
    probs = [i / bins for i in range(1, bins)]
    bounds = sorted(set(valid.agg(F.percentile_approx("s", probs, 10_000)).first()[0] or []))
    per_bin = (_with_bucket(valid, bounds)
               .groupBy("b").agg(F.count_if(F.col("y") > 0).alias("pos"),
                                 F.count_if(F.col("y") <= 0).alias("neg"),
                                 (F.min("s") < F.max("s")).alias("mixed")))
    rows = per_bin.orderBy("b").collect()  # at most `bins` rows
    total_pos = sum(r["pos"] for r in rows)
    total_neg = sum(r["neg"] for r in rows)
    spark = scored.sparkSession
    if total_pos == 0 or total_neg == 0:
        return spark.createDataFrame([(total_pos, total_neg, None)],
                                     "positives bigint, negatives bigint, auc double")
    pairs = float(total_pos) * float(total_neg)
    bound = sum(r["pos"] * r["neg"] for r in rows if r["mixed"]) / (2.0 * pairs)
    if bound > max_error:
        return exact_auc(scored, score, label)
    neg_below, acc = 0, 0.0
    for r in rows:
        acc += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    return spark.createDataFrame([(total_pos, total_neg, acc / pairs)],
                                 "positives bigint, negatives bigint, auc double")
