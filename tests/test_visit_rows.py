"""Per-row visit jobs on hand-worked rows and against plain Python; accounts and times are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adoptscope.operators import adoption, features, segments, visits
from adoptscope.sources import tables
from adoptscope.sources.tables import ENGAGEMENT_SCHEMA
from fixtures import users as example_users

UTC = dt.timezone.utc


def at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def test_times_are_cut_to_utc_hours_and_days(spark):
    rows = [(at(2024, 2, 29, 23, 59, 59), 1, 1), (at(2024, 3, 1), 1, 1), (at(2023, 12, 31, 0, 30), None, None)]
    e = spark.createDataFrame(rows, ENGAGEMENT_SCHEMA)
    text = F.date_format("hour", "yyyy-MM-dd HH:mm:ss")
    assert [r[0] for r in visits.truncate_hour(e).orderBy(F.desc("time_stamp")).select(text).collect()] == \
        ["2024-03-01 00:00:00", "2024-02-29 23:00:00", "2023-12-31 00:00:00"]
    assert Counter(r.day for r in visits.truncate_day(e).collect()) == \
        Counter([dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2023, 12, 31)])


def test_user_times_are_parsed(spark):
    users = example_users(spark).where("user_id in (1, 2, 5)").withColumn(
        "creation_time", F.when(F.col("user_id") == 2, F.lit("2024-02-30 10:00:00")).otherwise(F.col("creation_time")))
    found = {r.user_id: r for r in features.parse_user_times(users).withColumn(
        "created", F.unix_seconds("creation_time")).withColumn("last", F.unix_seconds("last_session")).collect()}
    assert found[1].created == at(2024, 1, 1, 10).timestamp() and found[1].last == at(2024, 1, 5, 10, 5).timestamp()
    assert found[2].created is None and found[5].last is None


def test_accounts_come_in_ascending_order(spark):
    rows = spark.createDataFrame([(i * 7919 % 1000, "low") for i in range(1000)], "user_id long, user_segment string")
    assert [r.user_id for r in segments.sort_by_user(rows.repartition(7)).collect()] == list(range(1000))


def plain_flags(rows):
    """The gap-sum rule, account by account, over rows in time order."""
    flags = {}
    for user in {r.user_id for r in rows if r.user_id is not None}:
        own = sorted((r.time_stamp, r.visited) for r in rows if r.user_id == user and r.visited is not None)
        if sum(v for _, v in own) >= 3:
            days = [t.date() for t, _ in own]
            flags[user] = any((days[i] - days[max(i - 3, 0)]).days <= 7 for i in range(2, len(days)))
    return flags


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_marked_visits_equal_plain_python(spark, data_root, folder):
    e = tables.engagement(spark, f"{data_root}/{folder}")
    rows = e.collect()
    flags = plain_flags(rows)
    found = adoption.visits_with_adoption(e).collect()
    assert Counter(map(tuple, found)) == Counter((*r, flags.get(r.user_id, False)) for r in rows)
    kept = adoption.qualifying_visits(e)
    assert kept.columns == e.columns
    assert Counter(map(tuple, kept.collect())) == Counter(tuple(r) for r in rows if r.user_id in flags and r.visited is not None)
