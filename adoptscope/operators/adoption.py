"""The adoption rule and the adopted / sporadic / low cohorts.

Rule ``gap_sum`` (the study's): let d[1..n] be an account's visit dates in time
order, over rows with a non-null ``visited``, same-day visits and repeats kept.
An account with sum(visited) < k is *low*. Otherwise it is *adopted* if
d[i] - d[max(i - k, 1)] <= max_days for some i >= k, and *sporadic* if not.

Rule ``distinct_days`` (the stated meaning): over the distinct dates d[1..m],
*low* if m < k, *adopted* if d[i] - d[i - k + 1] < max_days for some i >= k.

Both are evaluated on a per-(account, day) summary, never on an account's raw
rows in one partition: the log is reduced by a map-side combined aggregate on
(account, day), and only that summary (at most one row per active day) is
windowed per account. For ``gap_sum`` the smallest span within a day belongs to
the day's last visit, so one check per active day is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptscope.functions.times import SECONDS_PER_HOUR, hour_floor, utc_day
from adoptscope.operators.visits import time_ranks, visit_counts
from adoptscope.session import kept

GAP_SUM = "gap_sum"
DISTINCT_DAYS = "distinct_days"
RULES = (GAP_SUM, DISTINCT_DAYS)
SEGMENTS = ("adopted", "sporadic", "low")


def _check_rule(rule: str) -> None:
    if rule not in RULES:
        raise ValueError(f"unknown adoption rule {rule!r}; expected one of {RULES}")


def day_profile(engagement: DataFrame) -> DataFrame:
    """One row per (account, UTC day) in the log: ``rows`` with a visited value and their sum.

    Days whose rows all lack ``visited`` are kept with ``rows`` 0, so that the
    account still exists for the low cohort. ``all_rows``, ``first_hour`` and
    ``last_hour`` (epoch hours) also count rows without ``visited``; they give
    the mean session gap from the same pass over the log.
    """
    hour = (F.unix_seconds(hour_floor(F.col("time_stamp"))) / SECONDS_PER_HOUR).cast("long")
    return (engagement.where(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_day(F.col("time_stamp")).alias("day"))
            .agg(F.count("visited").alias("rows"),
                 F.coalesce(F.sum("visited"), F.lit(0)).cast("long").alias("visits"),
                 F.count(F.lit(1)).alias("all_rows"),
                 F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour")))


def _active_first_window() -> Window:
    # Days without usable rows sort first, so they never sit between active days.
    return Window.partitionBy("user_id").orderBy(F.col("rows") > 0, "day")


def _day_of_index(recent: Column, target: Column) -> Column:
    """The day holding visit number ``target``, from (day, cum) structs of recent days."""
    return F.array_min(F.transform(F.filter(recent, lambda x: x["cum"] >= target),
                                   lambda x: x["day"]))


def _gap_sum_span(k: int, recent: Column, cum: Column) -> Column:
    """Smallest d[i] - d[max(i - k, 1)] over the visits of this day (null if none has i >= k)."""
    start = _day_of_index(recent, F.greatest(cum - k, F.lit(1)))
    return F.when((F.col("rows") > 0) & (cum >= k), F.datediff(F.col("day"), start))


def _distinct_days_span(k: int, window: Window, day_number: Column) -> Column:
    """d[i] - d[i - k + 1] over distinct active days, for the i-th active day."""
    earlier = F.col("day") if k == 1 else F.lag("day", k - 1).over(window)
    return F.when((F.col("rows") > 0) & (day_number >= k), F.datediff(F.col("day"), earlier))


def day_spans(days: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Add, for each k, both rules' window span ending on each active day."""
    w = _active_first_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("rows").over(running)
    day_number = F.sum((F.col("rows") > 0).cast("int")).over(running)
    kmax = max(ks)
    out = days.withColumn("_cum", cum).withColumn("_day_number", day_number).withColumn(
        "_recent", F.collect_list(F.struct(F.col("day").alias("day"), F.col("_cum").alias("cum")))
        .over(w.rowsBetween(-kmax, Window.currentRow)))
    cols = []
    for k in ks:
        cols.append(_gap_sum_span(k, F.col("_recent"), F.col("_cum")).alias(f"_gs_{k}"))
        cols.append(_distinct_days_span(k, w, F.col("_day_number")).alias(f"_dd_{k}"))
    return out.select("*", *cols)


def user_rule_summary(engagement: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Per logged account: n_visits, active_days, the hourly span and, per k, each rule's smallest span."""
    spans = day_spans(day_profile(engagement), ks)
    aggs = [F.sum("visits").cast("long").alias("n_visits"),
            F.sum((F.col("rows") > 0).cast("int")).cast("long").alias("active_days"),
            F.sum("all_rows").cast("long").alias("all_rows"),
            F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour")]
    for k in ks:
        aggs.append(F.min(f"_gs_{k}").alias(f"gap_sum_span_{k}"))
        aggs.append(F.min(f"_dd_{k}").alias(f"distinct_days_span_{k}"))
    return spans.groupBy("user_id").agg(*aggs)


def segment_of(rule: str, k: int, max_days: int) -> Column:
    """Cohort name from a row of ``user_rule_summary``."""
    _check_rule(rule)
    if rule == GAP_SUM:
        low = F.col("n_visits") < k
        hit = F.coalesce(F.col(f"gap_sum_span_{k}") <= max_days, F.lit(False))
    else:
        low = F.col("active_days") < k
        hit = F.coalesce(F.col(f"distinct_days_span_{k}") < max_days, F.lit(False))
    return F.when(low, F.lit("low")).when(hit, F.lit("adopted")).otherwise(F.lit("sporadic"))


def _tag(df: DataFrame) -> DataFrame:
    return df.select("user_id", (F.col("user_segment") == "adopted").alias("adopted"), "user_segment")


def score_adopted(engagement: DataFrame, min_visits: int = 3, max_days: int = 7,
                  rule: str = GAP_SUM) -> DataFrame:
    """Every logged account with ``adopted`` and its ``user_segment``, in one pass."""
    summary = user_rule_summary(engagement, [min_visits])
    return _tag(summary.withColumn("user_segment", segment_of(rule, min_visits, max_days)))


def adoption_dates(engagement: DataFrame, min_visits: int = 3, max_days: int = 7,
                   rule: str = GAP_SUM) -> DataFrame:
    """``adopted_on`` of each adopted account: the first day by whose end the rule calls it adopted."""
    _check_rule(rule)
    so_far = _active_first_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = day_spans(day_profile(engagement), [min_visits])
    if rule == GAP_SUM:
        hit = ((F.min(f"_gs_{min_visits}").over(so_far) <= max_days)
               & (F.sum("visits").over(so_far) >= min_visits))
    else:
        hit = F.min(f"_dd_{min_visits}").over(so_far) < max_days
    return (days.withColumn("_hit", hit).where("_hit")
            .groupBy("user_id").agg(F.min("day").alias("adopted_on")))


def score_adopted_with_inactive(users: DataFrame, engagement: DataFrame, min_visits: int = 3,
                                max_days: int = 7, rule: str = GAP_SUM) -> DataFrame:
    """As ``score_adopted``, plus every account without visits in the low cohort."""
    scored = score_adopted(engagement, min_visits, max_days, rule)
    inactive = (users.select("user_id").distinct().join(scored, "user_id", "left_anti")
                .select("user_id", F.lit(False).alias("adopted"), F.lit("low").alias("user_segment")))
    return scored.unionByName(inactive)


def cohort_counts(scored: DataFrame) -> DataFrame:
    """Accounts per cohort (``scored`` has one row per account); empty cohorts have no row."""
    return scored.groupBy("user_segment").agg(F.count(F.lit(1)).cast("long").alias("users"))


# Step-by-step building blocks: they compose to the same cohorts as score_adopted.

def qualifying_users(engagement: DataFrame, min_visits: int = 3) -> DataFrame:
    """Accounts whose summed ``visited`` is at least ``min_visits``."""
    return visit_counts(engagement).where(F.col("n_visits") >= min_visits)


def join_accounts(engagement: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    """Visit rows with what ``accounts`` (one row each) tells of them, "inner" or "left".

    ``accounts`` also has ``all_rows``, each account's rows in the log. Accounts with over a
    thousandth of them are at most a thousand: their values reach every task, and their rows,
    like those without an account, are spread over all tasks of the one join that serves the rest.
    """
    columns = [F.lit(True).alias("known"), *(c for c in accounts.columns if c not in ("user_id", "all_rows"))]
    # Stored with the accounts: Spark leaves a constant out of the join's keys, and then nothing is spread.
    accounts = kept(accounts.withColumn("_part", F.lit(0).cast("long")), "joined_accounts")
    total = accounts.agg(F.sum("all_rows")).first()[0] or 0
    busy = accounts.where(F.col("all_rows") > total / 1000).select("user_id", F.struct(*columns).alias("_busy"))
    spread = F.when(F.col("_busy").isNotNull() | F.col("user_id").isNull(), 1 + F.pmod(F.xxhash64("time_stamp"), F.lit(1000)))
    found = (engagement.join(F.broadcast(busy), "user_id", "left").withColumn("_part", F.coalesce(spread, F.lit(0)))
             .join(accounts.select("user_id", "_part", F.struct(*columns).alias("_other")),
                   ["user_id", "_part"], "left")
             .withColumn("_account", F.coalesce("_busy", "_other")))
    if how == "inner":
        found = found.where("_account is not null")
    return found.select(*engagement.columns, "_account.*").drop("known")


def qualifying_visits(engagement: DataFrame, min_visits: int = 3) -> DataFrame:
    """Visit rows of qualifying accounts with a non-null ``visited``."""
    accounts = (engagement.where("user_id is not null").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("all_rows"), F.sum("visited").alias("n_visits"))
                .where(F.col("n_visits") >= min_visits).select("user_id", "all_rows"))
    return join_accounts(engagement.where(F.col("visited").isNotNull()), accounts, "inner")


def adoption_flag(engagement: DataFrame, min_visits: int = 3, max_days: int = 7) -> DataFrame:
    """``adopted`` for each qualifying account under the gap-sum rule."""
    summary = user_rule_summary(engagement, [min_visits])
    return (summary.where(F.col("n_visits") >= min_visits)
            .select("user_id", F.coalesce(F.col(f"gap_sum_span_{min_visits}") <= max_days,
                                          F.lit(False)).alias("adopted")))


def any_window_hit(engagement: DataFrame, min_visits: int = 3, max_days: int = 7) -> DataFrame:
    """Whether any full gap-sum window of the account is within ``max_days``.

    Covers every account with at least one row carrying a ``visited`` value.
    """
    summary = user_rule_summary(engagement, [min_visits]).where(F.col("active_days") > 0)
    return summary.select(
        "user_id", F.coalesce(F.col(f"gap_sum_span_{min_visits}") <= max_days,
                              F.lit(False)).alias("hit"))


def split_by_adoption(flags: DataFrame) -> DataFrame:
    """Qualifying accounts tagged 'adopted' or 'sporadic'."""
    return flags.select("user_id", "adopted",
                        F.when(F.col("adopted"), F.lit("adopted")).otherwise(F.lit("sporadic"))
                        .alias("user_segment"))


def low_activity_users(engagement: DataFrame, min_visits: int = 3) -> DataFrame:
    """Logged accounts with fewer than ``min_visits`` visits: the low cohort."""
    return (visit_counts(engagement).where(F.col("n_visits") < min_visits)
            .select("user_id", F.lit(False).alias("adopted")))


def tag_segment(engagement: DataFrame, min_visits: int = 3, max_days: int = 7) -> DataFrame:
    """Cohorts built step by step: split qualifying accounts, then stack the low ones."""
    split = split_by_adoption(adoption_flag(engagement, min_visits, max_days))
    low = low_activity_users(engagement, min_visits).withColumn("user_segment", F.lit("low"))
    return split.unionByName(low)


def visits_with_adoption(engagement: DataFrame, min_visits: int = 3, max_days: int = 7) -> DataFrame:
    """Every visit row with its account's ``adopted`` flag, false when not scored."""
    accounts = user_rule_summary(engagement, [min_visits]).select(
        "user_id", "all_rows", (segment_of(GAP_SUM, min_visits, max_days) == "adopted").alias("adopted"))
    return (join_accounts(engagement, accounts, "left")
            .select("time_stamp", "user_id", "visited",
                    F.coalesce(F.col("adopted"), F.lit(False)).alias("adopted")))


def daily_distinct_visits(engagement: DataFrame) -> DataFrame:
    """One row per (account, UTC day) with its number of usable rows."""
    return (engagement.where(F.col("user_id").isNotNull() & F.col("visited").isNotNull())
            .groupBy("user_id", utc_day(F.col("time_stamp")).alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def rolling_gap_sum(engagement: DataFrame, min_visits: int = 3) -> DataFrame:
    """Per visit row (as in ``session_gaps_daily``): the sum of its gap and the previous k - 1.

    For the i-th row of an account that is d[i] - d[max(i - k, 1)], null for i < k.
    The row number i is the rows of earlier days plus the rank within the day
    (``time_ranks``), and d[i - k] is read from the account's last k active days.
    """
    k = min_visits
    rows = (engagement.where(F.col("user_id").isNotNull() & F.col("visited").isNotNull())
            .withColumn("day", utc_day(F.col("time_stamp"))))
    ranked = time_ranks(rows, "day", history=k)
    offset = F.col("_cum") - F.col("_n")
    i = offset + F.col("_j")
    target = F.greatest(i - k, F.lit(1))
    start_day = F.when(target > offset, F.col("day")).otherwise(
        _day_of_index(F.col("_recent"), target))
    gap = F.when((F.col("_j") == 1) & F.col("_prev").isNotNull(),
                 F.datediff(F.col("day"), F.col("_prev")).cast("double")).otherwise(F.lit(0.0))
    return ranked.select(
        "user_id", "time_stamp", "day", gap.alias("gap_days"),
        F.when(i >= k, F.datediff(F.col("day"), start_day).cast("double")).alias("window_sum"))


def adoption_rule_sweep(engagement: DataFrame,
                        rules: Iterable[str] = RULES,
                        min_visits: Iterable[int] = (2, 3, 4, 5),
                        max_days: Iterable[int] = (1, 3, 7, 14, 30)) -> DataFrame:
    """Cohort sizes for every (rule, min_visits, max_days) of a grid, in one pass over the log.

    An account's smallest window span per rule and k does not depend on
    max_days, so one summary per account answers every grid point: the summary
    is unpivoted to (rule, k, low, span) rows and counted per (rule, k) with one
    conditional sum per max_days and cohort.
    """
    rules = list(rules)
    for r in rules:
        _check_rule(r)
    ks = sorted(set(int(k) for k in min_visits))
    days_grid = sorted(set(int(d) for d in max_days))
    summary = user_rule_summary(engagement, ks)
    per_point = []
    for r in rules:
        for k in ks:
            low = (F.col("n_visits") < k) if r == GAP_SUM else (F.col("active_days") < k)
            per_point.append(F.struct(F.lit(r).alias("rule"), F.lit(k).alias("min_visits"),
                                      low.alias("low"), F.col(f"{r}_span_{k}").alias("span")))
    spans = summary.select(F.explode(F.array(*per_point)).alias("p")).select("p.*")
    counts = []
    for d in days_grid:
        hit_gs = F.coalesce(F.col("span") <= d, F.lit(False))
        hit_dd = F.coalesce(F.col("span") < d, F.lit(False))
        hit = F.when(F.col("rule") == GAP_SUM, hit_gs).otherwise(hit_dd)
        seg = F.when(F.col("low"), F.lit("low")).when(hit, F.lit("adopted")).otherwise(F.lit("sporadic"))
        for s_name in SEGMENTS:
            counts.append(F.sum((seg == s_name).cast("long")).alias(f"{s_name}_{d}"))
    wide = spans.groupBy("rule", "min_visits").agg(*counts)
    stack = ", ".join(f"{d}, '{s_name}', {s_name}_{d}" for d in days_grid for s_name in SEGMENTS)
    long = wide.selectExpr(
        "rule", "min_visits",
        f"stack({len(days_grid) * len(SEGMENTS)}, {stack}) as (max_days, user_segment, users)")
    return (long.select("rule", F.col("min_visits").cast("int"), F.col("max_days").cast("int"),
                        "user_segment", F.col("users").cast("long"))
            .where(F.col("users") > 0))


__all__ = [
    "GAP_SUM", "DISTINCT_DAYS", "RULES", "SEGMENTS", "day_profile", "user_rule_summary",
    "segment_of", "adoption_dates", "score_adopted", "score_adopted_with_inactive", "cohort_counts",
    "qualifying_users", "qualifying_visits", "adoption_flag", "any_window_hit",
    "split_by_adoption", "low_activity_users", "tag_segment", "visits_with_adoption",
    "daily_distinct_visits", "rolling_gap_sum", "adoption_rule_sweep",
]
