"""Cross-validation folds, class weights and the scoring the model search ranks by.

Folds come from a hash of the account id, so an account always lands in the
same fold without a global sort, and no account is ever in both a model's
training and test rows. Scores are binary F1 of the adopted class computed from
confusion counts in one aggregate (MLlib's multiclass "f1" averages over classes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptscope.functions.metrics import (accuracy_from_counts, confusion_sums, f1_from_counts,
                                          precision_from_counts, recall_from_counts)

THRESHOLDS = tuple(range(2, 10))
SCORINGS = ("f1", "precision", "recall", "accuracy", "roc_auc")
PROBABILITY_BANDS = 1000
TOP_K = 5


def fold_of(user_id: Column, n_folds: int = 5) -> Column:
    """First 8 hex digits of MD5(decimal text of the id), modulo ``n_folds``."""
    digest = F.substring(F.md5(user_id.cast("string")), 1, 8)
    return (F.conv(digest, 16, 10).cast("long") % n_folds).cast("int")


def group_kfold(training: DataFrame, n_folds: int = 5) -> DataFrame:
    return training.select("user_id", fold_of(F.col("user_id"), n_folds).alias("fold"))


def class_weights(training: DataFrame) -> DataFrame:
    """Balanced weights: total / (labels present * rows of the label), one row per label."""
    counts = training.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n"))
    w = Window.partitionBy()
    total = F.sum("n").over(w)
    labels = F.count(F.lit(1)).over(w)
    return counts.select(F.col("label").cast("int"), "n",
                         (total.cast("double") / (labels * F.col("n"))).alias("weight"))


def weight_expression(counts: dict[int, int]) -> Column:
    """Balanced class weight of each row's label from driver-side label counts (one per class)."""
    total = sum(counts.values())
    expr = None
    for label, n in sorted(counts.items()):
        w = total / (len(counts) * n)
        expr = F.when(F.col("label") == label, F.lit(w)) if expr is None else \
            expr.when(F.col("label") == label, F.lit(w))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(1.0)


def fold_summary(training_with_folds: DataFrame) -> DataFrame:
    """Rows, positives and positive share per non-empty fold."""
    return (training_with_folds.groupBy("fold")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.coalesce(F.sum(F.col("label")), F.lit(0)).cast("long").alias("positives"))
            .withColumn("positive_share", F.col("positives") / F.col("rows")))


def with_scores(counts: DataFrame) -> DataFrame:
    """Add f1 from (tp, fp, fn)."""
    return counts.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def threshold_scores(training_with_folds: DataFrame, feature: str = "n_visits",
                     thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Confusion counts and F1 per (threshold rule, fold), for rules "predict 1 if feature >= t".

    One aggregate over the training rows computes every rule's counts as
    columns, which are then unpivoted: no cross join of rows and rules.
    """
    wide_cols = []
    for t in thresholds:
        pred = (F.col(feature) >= t).cast("int")
        for c, name in zip(confusion_sums(F.col("label"), pred), ("tp", "fp", "fn", "tn", "n")):
            wide_cols.append(c.alias(f"{name}_{t}"))
    wide = training_with_folds.groupBy("fold").agg(*wide_cols)
    parts = ", ".join(f"{t}, tp_{t}, fp_{t}, fn_{t}, tn_{t}, n_{t}" for t in thresholds)
    long = wide.selectExpr(
        "fold", f"stack({len(thresholds)}, {parts}) as (candidate, tp, fp, fn, tn, n)")
    return with_scores(long.select(F.col("candidate").cast("int"), F.col("fold").cast("int"),
                                   "n", "tp", "fp", "fn", "tn"))


def probability_scores(scored: DataFrame, by: str) -> DataFrame:
    """Confusion counts and ``roc_auc`` of the probabilities ``p``, for each value of ``by``.

    ``roc_auc`` is the share of pairs of one label-1 and one label-0 row in which the
    label-1 row has the higher probability, ties counting half; null with a single label.
    Rows are counted per probability and ordered within narrow bands of it, so that no task
    sorts them all.
    """
    in_band = Window.partitionBy(by, "band").orderBy("p")
    in_all = Window.partitionBy(by).orderBy("band")
    bands = (scored.groupBy(by, F.floor(F.col("p") * PROBABILITY_BANDS).alias("band"), "p")
             .agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") != 1).alias("zeros"))
             .withColumn("ordered", F.col("ones") * (F.sum("zeros").over(in_band) - F.col("zeros") / 2))
             .groupBy(by, "band")
             .agg(F.sum("ordered").alias("ordered"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"),
                  F.sum(F.when(F.col("p") > 0.5, F.col("ones")).otherwise(0)).alias("tp"),
                  F.sum(F.when(F.col("p") > 0.5, F.col("zeros")).otherwise(0)).alias("fp"))
             .withColumn("ordered", F.col("ordered") + F.col("ones") * (F.sum("zeros").over(in_all) - F.col("zeros"))))
    ones, zeros, tp, fp = (F.sum(c) for c in ("ones", "zeros", "tp", "fp"))
    return bands.groupBy(by).agg(
        (ones + zeros).alias("n"), tp.alias("tp"), fp.alias("fp"), (ones - tp).alias("fn"), (zeros - fp).alias("tn"),
        F.try_divide(F.sum("ordered"), ones.cast("double") * zeros).alias("roc_auc"))


def score(scoring: str) -> Column:
    """One of ``SCORINGS`` from a row of confusion counts."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return {"f1": lambda: F.col("f1"), "precision": lambda: precision_from_counts(tp, fp),
            "recall": lambda: recall_from_counts(tp, fn), "accuracy": lambda: accuracy_from_counts(tp, tn, n),
            "roc_auc": lambda: F.col("roc_auc")}[scoring]()


def threshold_metrics(scores: DataFrame) -> DataFrame:
    """Precision, recall and accuracy beside F1 for each candidate and fold."""
    return scores.select("candidate", "fold",
                         *(score(s).alias(s) for s in ("precision", "recall", "accuracy", "f1")))


def cv_score_summary(scores: DataFrame, scoring: str = "f1") -> DataFrame:
    """Per candidate: folds scored, fold-size-weighted mean score and population std of fold scores.

    Folds without a score (``roc_auc`` of a single label) are left out.
    """
    rows = scores.select("candidate", "n", score(scoring).alias("score")).where("score is not null")
    return rows.groupBy("candidate").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
        F.stddev_pop("score").alias("std_score"))


def top_models(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best candidates by mean score (ties: earlier candidate first), ranked from 1."""
    ranked = summary.orderBy(F.desc("mean_score"), F.asc("candidate")).limit(k)
    w = Window.orderBy(F.desc("mean_score"), F.asc("candidate"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "candidate",
                         "mean_score", "std_score")
