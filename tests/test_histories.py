"""Accounts over time against plain Python over the small and the odd tables."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from adoptscope.operators import adoption, histories
from adoptscope.plans import jobs
from adoptscope.session import new_work_dir
from adoptscope.sources import landing, tables

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_repeat_accounts_are_merged(spark, folder):
    users, log = tables.users(spark, folder), tables.engagement(spark, folder)
    groups = defaultdict(set)
    for row in users.collect():
        if (row.email or "").strip():
            groups[row.email.strip().lower()].add(row.user_id)
    kept = {user: min(group) for group in groups.values() if len(group) > 1 for user in group}
    before = {r.user_id: r.user_segment for r in adoption.score_adopted(log).collect()}
    schema = log.schema
    moved = spark.createDataFrame([(r.time_stamp, kept.get(r.user_id, r.user_id), r.visited) for r in log.collect()], schema)
    after = {r.user_id: r.user_segment for r in adoption.score_adopted(moved).collect()}
    work = new_work_dir(spark, "merge_test")
    found = histories.merge_repeat_accounts(users, log, work).collect()
    assert {tuple(r) for r in found} == {(u, k, before.get(u), after.get(k)) for u, k in kept.items()}
    people = spark.read.parquet(f"{work}/users").collect()
    assert {r.user_id for r in people} == {r.user_id for r in users.collect() if kept.get(r.user_id, r.user_id) == r.user_id}
    inviters = {r.user_id: kept.get(r.invited_by_user_id, r.invited_by_user_id) for r in users.collect()}
    assert all(r.invited_by_user_id == (None if inviters[r.user_id] == r.user_id else inviters[r.user_id]) for r in people)


def test_history_equals_plain_python(spark, folder):
    users, lines = tables.users(spark, folder), tables.landing_files(spark, folder)
    log = jobs.append_landing_engagement(spark, folder)
    states = defaultdict(dict)
    for r in users.collect():
        states[r.user_id][None] = tuple(r)[1:]
    for r in landing.landing_users_rows(lines).orderBy("file_name", "line_no").collect():
        date = re.search(r"incoming/(\d{4}-\d\d-\d\d)/", r.file_name)
        created = r.creation_time and r.creation_time.strftime("%Y-%m-%d %H:%M:%S")
        states[r.user_id][dt.date.fromisoformat(date[1])] = (created, *tuple(r)[4:])
    visits = defaultdict(list)
    for r in log.collect():
        visits[r.user_id].append((r.time_stamp.date(), r.visited or 0))
    expected = set()
    for user, own in states.items():
        versions = []
        for date in sorted(own, key=lambda d: d or dt.date.min):
            if not versions or versions[-1][1] != own[date]:
                versions.append((date, own[date]))
        for i, (start, state) in enumerate(versions):
            start, end = start if i else None, versions[i + 1][0] if i + 1 < len(versions) else None
            n = sum(v for day, v in visits[user] if (not start or day >= start) and (not end or day < end))
            expected.add((user, i + 1, start, end, *state, n))
    found = jobs.account_history(spark, folder).collect()
    assert {(r.user_id, r.version, r.valid_from and r.valid_from.date(), r.valid_to and r.valid_to.date(), *tuple(r)[4:])
            for r in found} == expected and len(found) == len(expected)


def test_changes_equal_trying_every_split(spark, folder):
    log = tables.engagement(spark, folder)
    rows = log.collect()
    last = max(r.time_stamp for r in rows).date()
    fit = lambda v, n: v * math.log(v / n) if v else 0
    expected = {}
    for user in (r.user_id for r in adoption.score_adopted(log).where("adopted").collect()):
        days = [r.time_stamp.date() for r in rows if r.user_id == user and r.visited is not None]
        first = min(days)
        n, v = (last - first).days + 1, len(days)
        if n < 2:
            continue
        per_day = [0] * n
        for day in days:
            per_day[(day - first).days] += 1
        splits, v1 = [], 0
        for n1 in range(1, n):
            v1 += per_day[n1 - 1]
            splits.append((fit(v1, n1) + fit(v - v1, n - n1) - fit(v, n), n1, v1))
        best = max(splits)[0]
        gain, n1, v1 = next(s for s in splits if s[0] >= best - 1e-6)
        expected[user] = (first + dt.timedelta(n1), v1 / n1, (v - v1) / (n - n1), gain if gain >= 1e-6 else 0)
    found = {r.user_id: tuple(r)[1:] for r in histories.usage_changes(log).collect()}
    assert found.keys() == expected.keys()
    for user, (day, *figures) in expected.items():
        assert found[user][0] == day and list(found[user][1:]) == pytest.approx(figures, abs=1e-6)


def test_active_accounts_are_close_to_exact_and_added_once(spark, folder):
    log = jobs.append_landing_engagement(spark, folder)
    active = defaultdict(set)
    for r in log.collect():
        if r.user_id is not None and r.visited is not None:
            active[r.time_stamp.date()].add(r.user_id)
    exact = lambda first, last: len(set().union(*(active[d] for d in list(active) if first <= d <= last)))
    found = jobs.rolling_active_accounts(spark, folder).collect()
    assert sorted(r.date for r in found) == [min(active) + dt.timedelta(i) for i in range((max(active) - min(active)).days + 1)]
    for r in found:
        for n, estimate in zip((1, 7, 28), r[1:]):
            number = exact(r.date - dt.timedelta(n - 1), r.date)
            assert abs(estimate - number) <= max(1, 0.05 * number)
    store = new_work_dir(spark, "active_test")
    for _ in range(2):
        histories.add_active_accounts(log, store)
    assert abs(histories.active_accounts(spark, store, "2022-01-01", "2024-12-31") / exact(dt.date(2022, 1, 1), dt.date(2024, 12, 31)) - 1) < 0.05
    assert histories.active_accounts(spark, store, "1999-01-01", "1999-12-31") == 0
