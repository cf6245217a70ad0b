"""Label statistics, splits, folds and metrics over the training set.

Metrics here are driven by a fixed, model-free score (see
``cartcast.functions.scores.fixed_score``) so that every number can be
checked against plain SQL; the model jobs reuse the same metric operators.
Each public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.scores import fixed_prediction, fixed_score, fixed_signal
from cartcast.operators import evaluation
from cartcast.operators.features import FEATURE_COLUMNS, PAIR_KEYS
from cartcast.plans.shop import ShopData
from cartcast.plans.shop_sql import FIXED_SCORE_CTE, SCORING_SET_CTE, TRAINING_SET_CTE, with_shop

# Seed of the repeatable holdout split used by the reports and the regressor.
DEFAULT_SPLIT_SEED = 10

TRAIN_CTES = TRAINING_SET_CTE
SCORED_CTES = TRAINING_SET_CTE + "," + FIXED_SCORE_CTE


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return ShopData.from_folder(spark, folder).training_set()


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per label value."""
    return evaluation.class_balance(_train(spark, folder))


CLASS_BALANCE_SQL = with_shop("SELECT labels, count(*) AS rows FROM train GROUP BY labels",
                              TRAIN_CTES)


def feature_column_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, the sum of each feature column and of the label."""
    train = _train(spark, folder)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in FEATURE_COLUMNS]
    return train.agg(F.count(F.lit(1)).alias("rows"), *sums,
                     F.coalesce(F.sum("labels"), F.lit(0.0)).alias("labels"))


FEATURE_COLUMN_TOTALS_SQL = with_shop(
    "SELECT count(*) AS rows, "
    + ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in FEATURE_COLUMNS)
    + ", CAST(coalesce(sum(labels), 0) AS DOUBLE) AS labels FROM train", TRAIN_CTES)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows and the weight n / (2 n_c)."""
    return evaluation.balanced_class_weights(_train(spark, folder))


BALANCED_CLASS_WEIGHTS_SQL = with_shop("""
SELECT labels, count(*) AS rows,
       (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY labels
""", TRAIN_CTES)


def holdout_split(spark: SparkSession, folder: str, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Keys, labels and whether each training row is held out (about 20%)."""
    return _train(spark, folder).select(*PAIR_KEYS, "labels",
                                        evaluation.holdout_flag(seed).alias("is_holdout"))


HOLDOUT_SPLIT_SQL = with_shop(f"""
SELECT user_id, item_id, labels,
       ('0x' || substr(md5(concat_ws(':', '{DEFAULT_SPLIT_SEED}', CAST(user_id AS VARCHAR),
                                     CAST(item_id AS VARCHAR))), 1, 8))::BIGINT
         < {int(0.2 * (1 << 32))} AS is_holdout
FROM train
""", TRAIN_CTES)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, labels and the fold 0-4 of each training row (contiguous within each class)."""
    folded = evaluation.stratified_folds(_train(spark, folder))
    return folded.select(*PAIR_KEYS, "labels", "fold")


FOLDED_CTE = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY labels ORDER BY user_id, item_id) - 1 AS r,
           count(*) OVER (PARTITION BY labels) AS n
    FROM train
),
folded AS (
    SELECT *, CAST(CASE WHEN r < (n % 5) * (n // 5 + 1) THEN r // (n // 5 + 1)
                        ELSE (n % 5) + (r - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1)
                   END AS INTEGER) AS fold
    FROM ranked
)
"""

STRATIFIED_FOLDS_SQL = with_shop("SELECT user_id, item_id, labels, fold FROM folded",
                                 TRAIN_CTES + "," + FOLDED_CTE)


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per fold: confusion counts and class-1 precision, recall, F1 of the fixed
    prediction; fold -1 holds the summed counts and the mean of the fold ratios."""
    folded = evaluation.stratified_folds(_train(spark, folder))
    scored = folded.withColumn("prediction", fixed_prediction())
    return evaluation.per_fold_metrics(scored)


RATIOS_SQL = """
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1"""

FOLD_COUNTS_CTE = """
scored_folds AS (
    SELECT f.*, (continuity_2_days_type3 + 0.5 * continuity_2_days_type2
                 + 0.1 * type_1_before1) AS x
    FROM folded f
),
fold_counts AS (
    SELECT CAST(k.range AS INTEGER) AS fold,
           CAST(count(*) FILTER (WHERE x / (1 + x) > 0.5 AND labels > 0) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE x / (1 + x) > 0.5 AND labels <= 0) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE x / (1 + x) <= 0.5 AND labels > 0) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE x / (1 + x) <= 0.5 AND labels <= 0) AS BIGINT) AS tn
    FROM range(5) k LEFT JOIN scored_folds s ON s.fold = k.range
    GROUP BY k.range
)
"""

FOLD_METRICS_SQL = with_shop(f"""
SELECT fold, tp, fp, fn, tn, {RATIOS_SQL} FROM fold_counts
UNION ALL
SELECT -1, CAST(sum(tp) AS BIGINT), CAST(sum(fp) AS BIGINT), CAST(sum(fn) AS BIGINT),
       CAST(sum(tn) AS BIGINT), avg(precision), avg(recall), avg(f1)
FROM (SELECT tp, fp, fn, tn, {RATIOS_SQL} FROM fold_counts)
""", TRAIN_CTES + "," + FOLDED_CTE + "," + FOLD_COUNTS_CTE)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fixed prediction over all training rows."""
    scored = _train(spark, folder).withColumn("prediction", fixed_prediction())
    return evaluation.classification_metrics(scored)


CLASSIFICATION_METRICS_SQL = with_shop(f"""
SELECT rows, tp, fp, fn, tn,
       CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy, {RATIOS_SQL}
FROM (SELECT count(*) AS rows,
             count(*) FILTER (WHERE s > 0.5 AND labels > 0) AS tp, count(*) FILTER (WHERE s > 0.5 AND labels <= 0) AS fp,
             count(*) FILTER (WHERE s <= 0.5 AND labels > 0) AS fn, count(*) FILTER (WHERE s <= 0.5 AND labels <= 0) AS tn
      FROM scored)
""", SCORED_CTES)


def _fixed_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _train(spark, folder).select("labels", fixed_score().alias("score"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the fixed score (ties count one half)."""
    return evaluation.exact_auc(_fixed_scores(spark, folder))


ROC_AUC_SQL = with_shop("""
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT s, pos, neg,
             sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS neg_below
      FROM (SELECT s, count(*) FILTER (WHERE labels > 0) AS pos, count(*) FILTER (WHERE labels <= 0) AS neg
            FROM scored GROUP BY s))
""", SCORED_CTES)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC of the fixed score, within 0.01 of the exact value."""
    return evaluation.binned_auc(_fixed_scores(spark, folder))


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of the fixed score against the 0/1 label."""
    return evaluation.rmse(_fixed_scores(spark, folder))


RMSE_SQL = with_shop("SELECT count(*) AS rows, sqrt(avg(pow(labels - s, 2))) AS rmse FROM scored",
                     SCORED_CTES)


def _fixed_scoring_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows with the fixed prediction: 1 when the fixed signal is above 1."""
    scoring = ShopData.from_folder(spark, folder).scoring_set()
    return scoring.withColumn("prediction",
                              F.when(fixed_signal() > F.lit(1.0), F.lit(1)).otherwise(F.lit(0)))


def predicted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of scoring rows predicted to buy by the fixed prediction."""
    scored = _fixed_scoring_predictions(spark, folder)
    return scored.filter(F.col("prediction") > 0).select(*PAIR_KEYS)


FIXED_SCORING_SQL = SCORING_SET_CTE + """,
fixed_scoring AS (
    SELECT *, CASE WHEN continuity_2_days_type3 + 0.5 * continuity_2_days_type2
                        + 0.1 * type_1_before1 > 1 THEN 1 ELSE 0 END AS prediction
    FROM scoring
)
"""

PREDICTED_PAIRS_SQL = with_shop("SELECT user_id, item_id FROM fixed_scoring WHERE prediction > 0",
                                FIXED_SCORING_SQL)


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows predicted to buy and not to buy by the fixed prediction."""
    scored = _fixed_scoring_predictions(spark, folder)
    return scored.agg(F.count_if(F.col("prediction") == 1).alias("predicted_1"),
                      F.count_if(F.col("prediction") == 0).alias("predicted_0"))


PREDICTION_COUNTS_SQL = with_shop("""
SELECT CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS predicted_1,
       CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS predicted_0
FROM fixed_scoring
""", FIXED_SCORING_SQL)
