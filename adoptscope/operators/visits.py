"""Visit-log features: time cuts, gaps between sessions, visit counts and mean gaps.

Skew: one account can hold a large share of the log, so nothing here windows
all of an account's rows in one partition. Per-account figures are plain
aggregates (combined map-side); per-row gaps rank rows within (account, hour)
or (account, day) buckets from per-time counts (``time_ranks``), and take the
previous active bucket from a per-bucket summary that is small per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptscope.functions.times import SECONDS_PER_HOUR, hour_floor, utc_day

GAP_SENTINEL_HOURS = 999.0


def truncate_hour(engagement: DataFrame) -> DataFrame:
    """Every visit row with ``hour``, its time floored to the UTC hour."""
    return engagement.withColumn("hour", hour_floor(F.col("time_stamp")))


def truncate_day(engagement: DataFrame) -> DataFrame:
    """Every visit row with ``day``, the UTC date of its time."""
    return engagement.withColumn("day", utc_day(F.col("time_stamp")))


def time_ranks(rows: DataFrame, bucket: str, history: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's rank within its (account, bucket) in time order, and its bucket's neighbours.

    Returns the account, bucket, time and ``keep`` of every row with ``_j`` (1-based rank in
    the bucket; equal times are ranked by ``keep``), ``_prev`` (the account's previous
    active bucket), ``_n`` (rows in the bucket) and ``_cum`` (the account's rows up to and
    including the bucket); with ``history`` > 0 also ``_recent``, the (bucket, cum) pairs of
    the ``history`` previous buckets.

    The log is read and shuffled once, by account and bucket, which serves both the counts per
    time and those per bucket. Equal rows are counted and come apart again at the end. Offsets within a bucket are running sums over its
    distinct times, offsets between buckets over one row per active bucket.
    """
    order = ["time_stamp", *keep]
    so_far = Window.partitionBy("user_id", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.where(F.col(bucket).isNotNull())
    counts = (rows.repartition("user_id", bucket).groupBy("user_id", bucket, *order).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_before", F.sum("_c").over(so_far) - F.col("_c")))
    w = Window.partitionBy("user_id").orderBy(bucket)
    # The condition always holds; with it, Spark sees that both sides of the join need the same shuffled rows.
    buckets = (counts.groupBy("user_id", bucket).agg(F.sum("_c").alias("_n")).where("_n > 0")
               .withColumn("_prev", F.lag(bucket).over(w))
               .withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    if history > 0:
        buckets = buckets.withColumn(
            "_recent", F.collect_list(F.struct(F.col(bucket).alias("day"), F.col("_cum").alias("cum")))
            .over(w.rowsBetween(-history, -1)))
    return (counts.join(buckets, ["user_id", bucket])
            .withColumn("_j", F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_c"))))
            .drop("_before", "_c"))


def bucket_gaps(rows: DataFrame, bucket: str, bucket_diff, keep: Sequence[str] = ()) -> DataFrame:
    """Gap from each row's bucket to the previous row's bucket, per account, in time order.

    The first row of each (account, bucket) carries the gap from the account's
    previous active bucket; later rows of the same bucket get 0, as do an
    account's first row. Equals ``bucket - lag(bucket)`` over the account's rows
    sorted by time (see ``time_ranks`` for how it avoids that sort).
    """
    ranked = time_ranks(rows, bucket, keep=keep)
    return (ranked.withColumn("_gap", F.when((F.col("_j") == 1) & F.col("_prev").isNotNull(),
                                             bucket_diff(F.col(bucket), F.col("_prev")))
                              .otherwise(F.lit(0.0)))
            .drop("_prev", "_n", "_cum", "_j"))


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_seconds(later) - F.unix_seconds(earlier)).cast("double") / SECONDS_PER_HOUR


def _days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("double")


def session_gaps_hourly(engagement: DataFrame) -> DataFrame:
    """Hours since the account's previous visit, on times floored to the hour.

    Rows with a null account are left out; every other row counts, repeats and
    rows with a null ``visited`` included.
    """
    rows = engagement.where(F.col("user_id").isNotNull()).withColumn(
        "_hour", hour_floor(F.col("time_stamp")))
    return (bucket_gaps(rows, "_hour", _hours_between, keep=["visited"])
            .select("user_id", "time_stamp", "visited", F.col("_gap").alias("gap_hours")))


def session_gaps_daily(engagement: DataFrame) -> DataFrame:
    """Days since the account's previous visit day, for rows with an account and a ``visited``."""
    rows = (engagement.where(F.col("user_id").isNotNull() & F.col("visited").isNotNull())
            .withColumn("day", utc_day(F.col("time_stamp"))))
    return (bucket_gaps(rows, "day", _days_between)
            .select("user_id", "time_stamp", "day", F.col("_gap").alias("gap_days")))


def visit_counts(engagement: DataFrame) -> DataFrame:
    """``n_visits``: the sum of ``visited`` per logged account (0 if all are null)."""
    return (engagement.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.coalesce(F.sum("visited"), F.lit(0)).cast("long").alias("n_visits")))


def _hour_span(engagement: DataFrame) -> DataFrame:
    """Per account: first and last visit hour (in epoch hours) and the number of rows."""
    hours = (F.unix_seconds(hour_floor(F.col("time_stamp"))) / SECONDS_PER_HOUR).cast("long")
    return (engagement.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(hours).alias("_first_hour"), F.max(hours).alias("_last_hour"),
                 F.count(F.lit(1)).alias("_rows"),
                 F.coalesce(F.sum("visited"), F.lit(0)).cast("long").alias("n_visits")))


def _mean_gap(include_first_gap: bool) -> Column:
    span = (F.col("_last_hour") - F.col("_first_hour")).cast("double")
    divisor = F.col("_rows") if include_first_gap else F.col("_rows") - 1
    return F.try_divide(span, divisor.cast("double"))


def mean_session_gap(engagement: DataFrame, include_first_gap: bool = True) -> DataFrame:
    """Mean hourly gap per logged account.

    With ``include_first_gap`` (the study's definition) the leading 0 gap counts,
    so the mean is (last hour - first hour) / rows; without it the divisor is
    rows - 1 and a single-row account gets null. Repeats and null ``visited``
    rows count as rows.
    """
    return _hour_span(engagement).select(
        "user_id", _mean_gap(include_first_gap).alias("intersession_mu"))


def join_visit_aggregates(engagement: DataFrame) -> DataFrame:
    """Mean session gap and visit count per logged account, from one aggregate."""
    return _hour_span(engagement).select(
        "user_id", _mean_gap(True).alias("intersession_mu"), "n_visits")


def apply_gap_sentinel(stats: DataFrame) -> DataFrame:
    """``intersession_mu`` becomes 999 hours where ``n_visits`` is at most 1."""
    return stats.withColumn(
        "intersession_mu",
        F.when(F.col("n_visits") <= 1, F.lit(GAP_SENTINEL_HOURS)).otherwise(F.col("intersession_mu")))


def gap_sentinel(engagement: DataFrame) -> DataFrame:
    return apply_gap_sentinel(join_visit_aggregates(engagement))


def join_user_stats(users: DataFrame, engagement: DataFrame) -> DataFrame:
    """Visit statistics for every account; accounts that never visited get nulls."""
    return users.select("user_id").join(join_visit_aggregates(engagement), "user_id", "left")


def fill_missing(stats: DataFrame) -> DataFrame:
    """Null statistics of accounts without visits become 0."""
    return stats.fillna({"intersession_mu": 0.0, "n_visits": 0})


def visit_stats(users: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per account: ``intersession_mu`` and ``n_visits`` with the study's fill and sentinel."""
    return apply_gap_sentinel(fill_missing(join_user_stats(users, engagement)))
