"""Adoption and engagement trends: by sign-up month, by workspace, by week and since sign-up.

All are aggregates: a few groups (months, weeks) or many skewed ones
(workspaces), each reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptscope.functions.times import parse_time_text
from adoptscope.operators.adoption import GAP_SUM, adoption_dates


def _segment_counts(segment: Column) -> list[Column]:
    def n(name: str) -> Column:
        return F.sum((segment == name).cast("long")).alias(name)
    return [F.count(F.lit(1)).cast("long").alias("accounts"), n("adopted"), n("sporadic"), n("low")]


def _with_segment(users: DataFrame, scored: DataFrame, *cols: Column) -> DataFrame:
    """Every account with its cohort; accounts that never visited count as low."""
    return (users.select("user_id", *cols).join(scored.select("user_id", "user_segment"), "user_id", "left")
            .withColumn("user_segment", F.coalesce(F.col("user_segment"), F.lit("low"))))


def adoption_by_signup_month(users: DataFrame, scored: DataFrame) -> DataFrame:
    """Per UTC sign-up month (null when the sign-up time is missing or invalid): cohort sizes and adoption rate."""
    month = F.date_trunc("month", parse_time_text(F.col("creation_time"))).cast("date")
    rows = _with_segment(users, scored, month.alias("signup_month"))
    return (rows.groupBy("signup_month").agg(*_segment_counts(F.col("user_segment")))
            .withColumn("adoption_rate", F.col("adopted") / F.col("accounts")))


def org_adoption_share(users: DataFrame, scored: DataFrame) -> DataFrame:
    """Per workspace: accounts, cohort sizes and the share of accounts that adopted."""
    rows = _with_segment(users, scored, F.col("org_id"))
    return (rows.groupBy("org_id").agg(*_segment_counts(F.col("user_segment")))
            .withColumn("adoption_share", F.col("adopted") / F.col("accounts")))


def weekly_active_accounts(engagement: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday, UTC): distinct active accounts, visits and log rows."""
    week = F.date_trunc("week", F.col("time_stamp")).cast("date")
    rows = engagement.where(F.col("user_id").isNotNull()).withColumn("week", week)
    per_account = rows.groupBy("week", "user_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum("visited"), F.lit(0)).alias("_visits"))
    return per_account.groupBy("week").agg(
        F.count(F.lit(1)).cast("long").alias("active_accounts"),
        F.sum("_visits").cast("long").alias("visits"),
        F.sum("_rows").cast("long").alias("rows"))


def inviter_adoption_lift(users: DataFrame, scored: DataFrame) -> DataFrame:
    """Adoption of invited accounts, by the cohort of the account that invited them.

    Invitees are accounts whose inviter (non-null, non-zero) is itself in
    ``users``; both sides take their cohort from ``scored``, accounts that never
    visited counting as low. One row per inviter cohort with invitees.
    """
    cohorts = _with_segment(users, scored)
    inviters = cohorts.select(F.col("user_id").alias("inviter_id"),
                              F.col("user_segment").alias("inviter_segment"))
    invitees = (users.where(F.col("invited_by_user_id").isNotNull() & (F.col("invited_by_user_id") != 0))
                .select("user_id", F.col("invited_by_user_id").alias("inviter_id"))
                .join(cohorts, "user_id")
                .join(inviters, "inviter_id"))
    return (invitees.groupBy("inviter_segment").agg(*_segment_counts(F.col("user_segment")))
            .withColumnRenamed("accounts", "invitees")
            .withColumn("adoption_rate", F.col("adopted") / F.col("invitees")))


def _month_number(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def signup_retention(users: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per sign-up month and later month: how many of the month's accounts visited, and their share.

    ``months_since`` runs from 0 to the month of the log's latest visit; months without
    visits are rows with ``active`` 0. Accounts without a valid sign-up time are left out.
    """
    latest = engagement.agg(F.max(_month_number(F.col("time_stamp")))).first()[0]
    created = parse_time_text(F.col("creation_time"))
    accounts = (users.select("user_id", F.trunc(created, "month").alias("signup_month"))
                .where(F.col("signup_month").isNotNull()))
    ages = F.lit(latest).cast("int") - _month_number(F.col("signup_month"))
    grid = (accounts.groupBy("signup_month").agg(F.count(F.lit(1)).alias("accounts")).where(ages >= 0)
            .withColumn("months_since", F.explode(F.sequence(F.lit(0), ages))))
    months = (engagement.where(F.col("user_id").isNotNull() & F.col("visited").isNotNull())
              .select("user_id", _month_number(F.col("time_stamp")).alias("month")).distinct())
    active = (months.join(accounts, "user_id")
              .groupBy("signup_month", (F.col("month") - _month_number(F.col("signup_month"))).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(active, ["signup_month", "months_since"], "left").fillna(0, ["active"])
            .select("signup_month", "months_since", "accounts", "active",
                    (F.col("active") / F.col("accounts")).alias("retention")))


def time_to_adoption(users: DataFrame, engagement: DataFrame, min_visits: int = 3, max_days: int = 7,
                     rule: str = GAP_SUM) -> DataFrame:
    """Days from sign-up to adoption per sign-up source, as a Kaplan-Meier table.

    Accounts that have not adopted by the log's latest visit count as at risk up to that
    day. One row per source and number of days at which accounts adopted.
    """
    latest = engagement.agg(F.date_format(F.max("time_stamp"), "yyyy-MM-dd")).first()[0]
    adopted_on = adoption_dates(engagement, min_visits, max_days, rule)
    end = F.coalesce(F.col("adopted_on"), F.lit(latest).cast("date"))
    per_day = (users.select("user_id", "creation_source",
                            parse_time_text(F.col("creation_time")).cast("date").alias("signed_up"))
               .where(F.col("signed_up").isNotNull()).join(adopted_on, "user_id", "left")
               .groupBy("creation_source", F.greatest(F.datediff(end, "signed_up"), F.lit(0)).alias("days"))
               .agg(F.count(F.lit(1)).alias("leaving"), F.count("adopted_on").alias("adopted")))
    by_days = Window.partitionBy("creation_source").orderBy("days")
    staying = F.product(1 - F.col("adopted") / F.col("at_risk"))
    return (per_day.withColumn("at_risk", F.sum("leaving").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("adopted_share", 1 - staying.over(by_days.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("adopted") > 0)
            .select("creation_source", "days", "at_risk", "adopted", "adopted_share"))
