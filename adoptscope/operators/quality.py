"""Data-quality reports: how many rows carry each problem the jobs must handle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptscope.functions.times import parse_time_text
from adoptscope.operators.features import KNOWN_SOURCES


def _count(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def _to_long(wide: DataFrame, checks: Sequence[str]) -> DataFrame:
    return wide.unpivot([], list(checks), "check", "n").select("check", F.col("n").cast("long"))


def users_quality_report(users: DataFrame) -> DataFrame:
    """One row per check on ``users`` with the number of rows failing it."""
    ids = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("copies"))
    repeated = ids.agg(_count(F.col("copies") > 1).alias("_n_ids"),
                       F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), F.lit(0))
                       .cast("long").alias("repeated_user_id"))
    known_ids = users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("invited_by_user_id")).distinct()
    candidates = users.where(F.col("invited_by_user_id").isNotNull()
                             & (F.col("invited_by_user_id") != 0))
    dangling = candidates.join(known_ids, "invited_by_user_id", "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("dangling_inviter"))

    created = parse_time_text(F.col("creation_time"))
    last = F.col("last_session_creation_time")
    source = F.col("creation_source")

    def bad_flag(c: str) -> Column:
        return F.col(c).isNull() | ~F.col(c).isin(0, 1)

    row_checks = users.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count(F.col("creation_time").isNull()).alias("null_creation_time"),
        _count(F.col("creation_time").isNotNull() & created.isNull()).alias("unparsable_creation_time"),
        _count(source.isNull()).alias("null_creation_source"),
        _count(source.isNotNull() & ~source.isin(*KNOWN_SOURCES)).alias("unknown_creation_source"),
        _count(last.isNull() | (last == 0)).alias("never_seen"),
        _count(last.isNotNull() & (last != 0) & created.isNotNull()
               & (last < F.unix_seconds(created))).alias("last_before_creation"),
        _count(F.col("invited_by_user_id") == 0).alias("inviter_zero"),
        _count(bad_flag("opted_in_to_mailing_list") | bad_flag("enabled_for_marketing_drip"))
        .alias("bad_flag"))
    wide = _single_rows(row_checks, repeated.drop("_n_ids"), dangling)
    return _to_long(wide, ["rows", "repeated_user_id", "null_creation_time", "unparsable_creation_time",
                           "null_creation_source", "unknown_creation_source", "never_seen",
                           "last_before_creation", "inviter_zero", "dangling_inviter", "bad_flag"])


def _single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregate frames into one row: stack them, then take each column's value."""
    parts = []
    names: list[str] = []
    for f in frames:
        names.extend(f.columns)
    for f in frames:
        parts.append(f.select(*[F.col(c).cast("long").alias(c) if c in f.columns else
                                F.lit(None).cast("long").alias(c) for c in names]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(c).alias(c) for c in names])


def engagement_quality_report(engagement_ordered: DataFrame, users: DataFrame,
                              block_rows: int = 1 << 20) -> DataFrame:
    """One row per check on the visit log with the number of rows failing it.

    Two passes over the log. The first groups equal rows (a map-side combined
    aggregate on all three columns); the counts of nulls, repeats, orphans and
    distinct accounts all come from that grouped table, whose exchange Spark
    reuses for every check. The second computes ``out_of_order``, a running
    maximum in file order (``file_path``, ``row_index``), as a parallel prefix:
    per-block maxima, a prefix over the (few) blocks, then a running maximum
    inside each block of at most ``block_rows`` rows.
    """
    e = engagement_ordered
    copies = e.groupBy("time_stamp", "user_id", "visited").agg(F.count(F.lit(1)).alias("c"))

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("long")

    basic = copies.agg(
        total(F.lit(True)).alias("rows"),
        total(F.col("user_id").isNull()).alias("null_user_id"),
        total(F.col("visited").isNull()).alias("null_visited"),
        total(F.col("visited").isNotNull() & (F.col("visited") != 1)).alias("visited_not_one"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("repeated_rows"))
    per_user = (copies.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.sum("c").alias("c")))
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    by_user = per_user.agg(F.count(F.lit(1)).cast("long").alias("distinct_users"))
    orphans = (per_user.join(known, "user_id", "left_anti")
               .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("orphan_rows")))

    blocked = e.withColumn("_block", F.floor(F.col("row_index") / block_rows).cast("long"))
    block_max = blocked.groupBy("file_path", "_block").agg(F.max("time_stamp").alias("_bmax"))
    order = Window.orderBy("file_path", "_block")
    before = block_max.withColumn(
        "_before", F.max("_bmax").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    in_block = Window.partitionBy("file_path", "_block").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1)
    running = (blocked.join(before.select("file_path", "_block", "_before"), ["file_path", "_block"])
               .withColumn("_prior", F.greatest(F.max("time_stamp").over(in_block), F.col("_before"))))
    late = running.agg(_count(F.col("time_stamp") < F.col("_prior")).alias("out_of_order"))

    wide = _single_rows(basic, orphans, late, by_user)
    return _to_long(wide, ["rows", "null_user_id", "null_visited", "visited_not_one", "orphan_rows",
                           "repeated_rows", "out_of_order", "distinct_users"])
