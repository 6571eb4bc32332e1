"""Accounts over time: repeat accounts of one person, past states, changes of habit and active accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptscope.functions.times import format_time_text, utc_day
from adoptscope.operators.adoption import day_profile, join_accounts, score_adopted

SAME_GAIN = 1e-6
SKETCH_SIZE = 14  # base-2 logarithm of a sketch's registers: counts within 1% or so, at most 16 KB a date


# ---- several accounts of one person ----------------------------------------------------------

def repeat_accounts(users: DataFrame) -> DataFrame:
    """Accounts that share their email, in any case and padding, with the smallest ``user_id`` of each group."""
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    keyed = users.select("user_id", email.alias("_email")).where("_email != ''")
    groups = keyed.groupBy("_email").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(groups, "_email").select("user_id", "kept_user_id")


def merged_users(users: DataFrame, repeats: DataFrame) -> DataFrame:
    """One row per person; inviters are the kept accounts, and nobody is invited by themselves."""
    absorbed = repeats.where("user_id != kept_user_id")
    inviter = absorbed.select(F.col("user_id").alias("invited_by_user_id"), F.col("kept_user_id").alias("_inviter"))
    invited_by = F.coalesce("_inviter", "invited_by_user_id")
    return (users.join(absorbed, "user_id", "left_anti").join(inviter, "invited_by_user_id", "left")
            .withColumn("invited_by_user_id", F.when(invited_by != F.col("user_id"), invited_by))
            .select(*users.columns))


def merged_visits(engagement: DataFrame, repeats: DataFrame) -> DataFrame:
    """The whole log, with the visits of absorbed accounts under the kept ones."""
    rows = engagement.groupBy("user_id").agg(F.count(F.lit(1)).alias("all_rows"))
    absorbed = repeats.where("user_id != kept_user_id").join(rows, "user_id")
    return (join_accounts(engagement, absorbed, "left")
            .withColumn("user_id", F.coalesce("kept_user_id", "user_id")).select(*engagement.columns))


def merge_repeat_accounts(users: DataFrame, engagement: DataFrame, folder: str) -> DataFrame:
    """Merge the accounts of one person, write both tables under ``folder`` and compare the cohorts."""
    spark = users.sparkSession
    repeat_accounts(users).write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats")
    merged_users(users, repeats).write.parquet(f"{folder}/users")
    merged_visits(engagement, repeats).write.parquet(f"{folder}/engagement")
    before, after = (score_adopted(log).select("user_id", "user_segment")
                     for log in (engagement, spark.read.parquet(f"{folder}/engagement")))
    return (repeats.join(before.withColumnRenamed("user_segment", "segment_before"), "user_id", "left")
            .join(after.toDF("kept_user_id", "segment_after"), "kept_user_id", "left")
            .select("user_id", "kept_user_id", "segment_before", "segment_after"))


# ---- every state an account has had ------------------------------------------------------------

def account_versions(users: DataFrame, landing_users: DataFrame) -> DataFrame:
    """Numbered states of each account: its ``users`` row, then the last row landed on each date that changed it.

    ``valid_from`` is null for the first and ``valid_to`` for the last. Landing files without a
    date folder in their name are left out.
    """
    columns = [c for c in users.columns if c != "user_id"]
    landed_on = F.to_timestamp(F.try_to_date(F.regexp_extract("file_name", r"(?:^|/)incoming/(\d{4}-\d{2}-\d{2})/", 1)))
    state = F.struct(*(format_time_text(F.col(c)).alias(c) if c == "creation_time" else F.col(c) for c in columns))
    landed = (landing_users.withColumn("valid_from", landed_on).where("valid_from is not null").groupBy("user_id", "valid_from")
              .agg(F.max_by(state, F.struct("file_name", "line_no")).alias("state")))
    first = users.select("user_id", F.lit(None).cast("timestamp").alias("valid_from"), F.struct(*columns).alias("state"))
    in_time = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("valid_from"))
    changed = (first.unionByName(landed)
               .withColumns({"_before": F.lag("state").over(in_time), "version": F.row_number().over(in_time)})
               .where((F.col("version") == 1) | ~F.col("state").eqNullSafe(F.col("_before"))))
    version = F.row_number().over(in_time)
    return changed.select("user_id", version.alias("version"), F.when(version > 1, F.col("valid_from")).alias("valid_from"),
                          F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")


def account_history(users: DataFrame, landing_users: DataFrame, engagement: DataFrame) -> DataFrame:
    """``account_versions`` with the visits made in each.

    States change at midnight, so visits are added up by day first; each day then belongs to the
    last version that starts by it.
    """
    versions = account_versions(users, landing_users)
    days = (engagement.where("user_id is not null").groupBy("user_id", utc_day(F.col("time_stamp")).alias("day"))
            .agg(F.sum("visited").alias("visits")))
    starts = versions.select("user_id", F.to_date("valid_from").alias("day"), "version")
    so_far = (Window.partitionBy("user_id").orderBy(F.asc_nulls_first("day"), F.asc_nulls_last("version"))
              .rowsBetween(Window.unboundedPreceding, 0))
    visits = (starts.unionByName(days, allowMissingColumns=True)
              .select("user_id", "visits", F.last("version", ignorenulls=True).over(so_far).alias("version"))
              .groupBy("user_id", "version").agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("n_visits")))
    return versions.join(visits, ["user_id", "version"]).select(*versions.columns, "n_visits")


# ---- changes of habit ---------------------------------------------------------------------------

def _fit(visits: Column, days: Column) -> Column:
    """Log-likelihood of a steady rate, up to a constant."""
    return F.when(visits > 0, visits * F.log(visits / days)).otherwise(0.0)


def usage_changes(engagement: DataFrame, min_visits: int = 3, max_days: int = 7) -> DataFrame:
    """For each adopted account, the date from which its visits per day differ most from those before.

    Between two visits the gain of a split is convex in its date, so only splits next to days
    with visits can be best. (Over more than 2,000 days, one that is earlier and less than
    ``SAME_GAIN`` worse may be missed.)
    """
    last_day = engagement.agg(utc_day(F.max("time_stamp"))).first()[0]
    adopted = score_adopted(engagement, min_visits, max_days).where("adopted").select("user_id")
    account = Window.partitionBy("user_id")
    so_far = account.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = (day_profile(engagement).where("rows > 0").select("user_id", "day", "rows").join(adopted, "user_id")
            .withColumns({"_until": F.sum("rows").over(so_far), "_all": F.sum("rows").over(account), "_first": F.min("day").over(account)}))
    splits = F.array(F.struct(F.col("day").alias("changed_on"), (F.col("_until") - F.col("rows")).alias("v1")),
                     F.struct(F.date_add("day", 1).alias("changed_on"), F.col("_until").alias("v1")))
    n1, n = F.datediff("changed_on", "_first"), F.datediff(F.lit(last_day), "_first") + 1
    v1, v2 = F.col("v1"), F.col("_all") - F.col("v1")
    gain = _fit(v1, n1) + _fit(v2, n - n1) - _fit(F.col("_all"), n)
    found = (days.withColumn("split", F.explode(splits)).select("user_id", "_first", "_all", "split.*")
             .where((n1 >= 1) & (n1 < n))
             .select("user_id", "changed_on", (v1 / n1).alias("rate_before"), (v2 / (n - n1)).alias("rate_after"), gain.alias("gain"))
             .withColumn("_best", F.max("gain").over(account)).where(F.col("gain") >= F.col("_best") - SAME_GAIN))
    best = F.min_by(F.struct("changed_on", "rate_before", "rate_after",
                             F.when(F.col("gain") < SAME_GAIN, 0.0).otherwise(F.col("gain")).alias("gain")), "changed_on")
    return found.groupBy("user_id").agg(best.alias("best")).select("user_id", "best.*")


# ---- distinct active accounts over any dates -------------------------------------------------------

def add_active_accounts(visits: DataFrame, folder: str) -> None:
    """Add one small summary per date of ``visits`` to ``folder``; adding the same visits again changes nothing."""
    (visits.where("user_id is not null and visited is not null").groupBy(utc_day(F.col("time_stamp")).alias("date"))
     .agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("accounts")).write.mode("append").parquet(folder))


def active_accounts(spark: SparkSession, folder: str, first: str, last: str) -> int:
    """Distinct accounts with a visit from date ``first`` to ``last``, both included, from the summaries alone."""
    chosen = spark.read.parquet(folder).where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0))).first()[0]


def rolling_active_accounts(spark: SparkSession, folder: str, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For every date from the first to the last visit: distinct accounts active in the ``spans`` dates ending with it."""
    by_date = spark.read.parquet(folder).groupBy("date").agg(F.hll_union_agg("accounts").alias("accounts"))
    ends = by_date.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    dates = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"))
    counted = by_date.select("accounts", F.posexplode(F.sequence("date", F.date_add("date", max(spans) - 1))).alias("age", "date"))
    unions = counted.groupBy("date").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("accounts")))).alias(f"active_{n}") for n in spans))
    return dates.join(unions, "date", "left").fillna(0)
