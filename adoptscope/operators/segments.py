"""Cohort membership joined to account features: the inputs of profiling and training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptscope.operators.adoption import GAP_SUM, SEGMENTS, segment_of, user_rule_summary
from adoptscope.operators.features import account_columns, category_levels, feature_names
from adoptscope.operators.visits import GAP_SENTINEL_HOURS


def cohort_features(users: DataFrame, engagement: DataFrame, min_visits: int = 3,
                    max_days: int = 7, rule: str = GAP_SUM,
                    levels: Sequence[str] | None = None) -> DataFrame:
    """Features, ``adopted`` and ``user_segment`` of every scored account that is in ``users``.

    Equal to ``user_features`` joined with ``score_adopted``, but the visit log
    is scanned and shuffled once: the per-(account, day) summary behind the
    cohort rule also carries each day's row count and first and last hour,
    which give ``n_visits`` and ``intersession_mu``.
    """
    if levels is None:
        levels = category_levels(users, "creation_source")
    summary = user_rule_summary(engagement, [min_visits])
    span = (F.col("last_hour") - F.col("first_hour")).cast("double")
    visit_part = summary.select(
        "user_id", "n_visits",
        F.when(F.col("n_visits") <= 1, F.lit(GAP_SENTINEL_HOURS))
        .otherwise(span / F.col("all_rows")).alias("intersession_mu"),
        segment_of(rule, min_visits, max_days).alias("user_segment"))
    joined = account_columns(users, levels).join(visit_part, "user_id", "inner")
    return joined.select("user_id", *feature_names(levels),
                         (F.col("user_segment") == "adopted").alias("adopted"), "user_segment")


def segment_engagement(users: DataFrame, engagement: DataFrame, min_visits: int = 3,
                       max_days: int = 7, rule: str = GAP_SUM,
                       cohorts: Sequence[str] = SEGMENTS,
                       levels: Sequence[str] | None = None) -> DataFrame:
    """``cohort_features`` restricted to the requested cohorts (unknown names select nothing)."""
    return select_cohorts(cohort_features(users, engagement, min_visits, max_days, rule, levels),
                          cohorts)


def cohort_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts of ``after`` whose cohort differs from that in ``before`` (null: they had none)."""
    old = before.select("user_id", F.col("user_segment").alias("segment_before"))
    new = after.select("user_id", F.col("user_segment").alias("segment_after"))
    return (new.join(old, "user_id", "left")
            .where(~F.col("segment_before").eqNullSafe(F.col("segment_after")))
            .select("user_id", "segment_before", "segment_after"))


def select_cohorts(segmented: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    """Rows whose cohort is one of ``cohorts``; naming a cohort twice does not repeat rows."""
    return segmented.where(F.col("user_segment").isin(sorted(set(cohorts))))


def union_cohorts(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of cohort frames, matched by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sort_by_user(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id")


def label_cast(segmented: DataFrame) -> DataFrame:
    """The 0/1 training label from ``adopted``."""
    return segmented.select("user_id", F.col("adopted").cast("int").alias("label"))


def training_set(segmented: DataFrame, feature_columns: Sequence[str],
                 segments: Sequence[str] = SEGMENTS,
                 drop: Sequence[str] = ()) -> DataFrame:
    """user_id, label and the features less ``drop``, for accounts of ``segments``."""
    unknown = [c for c in drop if c not in feature_columns]
    if unknown:
        raise ValueError(f"cannot drop unknown features {unknown}; features are {list(feature_columns)}")
    keep = [c for c in feature_columns if c not in drop]
    return (select_cohorts(segmented, segments)
            .select("user_id", F.col("adopted").cast("int").alias("label"), *keep))
