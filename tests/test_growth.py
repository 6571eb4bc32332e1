"""Retention, time to adoption, invitation chains, coded features and refreshes on small made-up tables."""

import datetime as dt
import random
from collections import Counter

import fixtures
import pytest
from adoptscope.operators import adoption, features, invitations, segments, trends
from adoptscope.plans import jobs


def test_retention_counts_each_account_once_a_month(spark):
    users = spark.createDataFrame([(1, "2024-01-05 00:00:00"), (2, "2024-01-31 23:59:59"), (3, "2024-03-01 00:00:00"),
                                   (4, None), (5, "2024-02-30 00:00:00")], "user_id long, creation_time string")
    when = [(1, 1, 6, 1), (1, 3, 1, 1), (1, 3, 2, 1), (2, 3, 9, None), (3, 2, 1, 1), (9, 3, 3, 1), (None, 3, 3, 1)]
    log = spark.createDataFrame([(dt.datetime(2024, m, d, tzinfo=dt.timezone.utc), u, v) for u, m, d, v in when],
                                "time_stamp timestamp, user_id long, visited int")
    got = {(r.signup_month.month, r.months_since): (r.accounts, r.active, r.retention)
           for r in trends.signup_retention(users, log).collect()}
    assert got == {(1, 0): (2, 1, 0.5), (1, 1): (2, 0, 0.0), (1, 2): (2, 1, 0.5), (3, 0): (1, 0, 0.0)}
    assert trends.signup_retention(users, log.limit(0)).count() == 0


@pytest.mark.parametrize("rule", adoption.RULES)
def test_adoption_date_is_the_first_day_on_which_the_rule_holds(spark, rule):
    log = fixtures.engagement(spark)
    expected = {}
    for day in range(1, 25):
        seen = adoption.score_adopted(log.where(f"time_stamp < '2024-01-{day + 1:02}'"), rule=rule)
        for r in seen.where("adopted").collect():
            expected.setdefault(r.user_id, dt.date(2024, 1, day))
    assert {r.user_id: r.adopted_on for r in adoption.adoption_dates(log, rule=rule).collect()} == expected


def test_time_to_adoption_keeps_young_accounts_at_risk(spark):
    rows = trends.time_to_adoption(fixtures.users(spark), fixtures.engagement(spark)).collect()
    got = {(r.creation_source, r.days): (r.at_risk, r.adopted, round(r.adopted_share, 9)) for r in rows}
    assert got == {("SIGNUP", 4): (1, 1, 1.0), ("PERSONAL_PROJECTS", 0): (6, 1, round(1 / 6, 9)),
                   ("PERSONAL_PROJECTS", 7): (5, 1, round(1 / 3, 9)),
                   ("PERSONAL_PROJECTS", 22): (4, 1, 0.5)}


def test_invitation_roots_equal_a_walk_along_the_inviters(spark):
    draw = random.Random(5)
    inviter = {u: draw.choice([None, 0, 999, *range(1, 61)]) for u in range(1, 61)}
    inviter |= {u: u - 1 for u in range(101, 140)} | {100: None, 200: 200, 211: 212, 212: 213, 213: 211, 214: 213}
    expected = {}
    for u in inviter:
        path = [u]
        while inviter[path[-1]] in inviter and inviter[path[-1]] not in path:
            path.append(inviter[path[-1]])
        back = inviter[path[-1]]
        root = min(path[path.index(back):]) if back in path else path[-1]
        expected[u] = (root, path.index(root))
    users = spark.createDataFrame([*inviter.items()], "user_id long, invited_by_user_id long")
    assert {r.user_id: (r.root, r.depth) for r in invitations.invitation_roots(users).collect()} == expected
    scored = spark.createDataFrame([(211, True), (214, True), (212, False)], "user_id long, adopted boolean")
    trees = {r.root_user_id: r for r in invitations.invitation_trees(users, scored).collect()}
    assert tuple(trees[211]) == (211, 4, 1, 2, 2)
    sizes = Counter(root for root, _ in expected.values())
    assert {k: r.accounts for k, r in trees.items()} == {k: n for k, n in sizes.items() if n > 1}


def test_coded_features(spark):
    u, e = fixtures.users(spark), fixtures.engagement(spark)
    plain = features.user_features(u, e)
    same = features.coded_user_features(u, e)
    assert same.columns == plain.columns and same.exceptAll(plain).isEmpty()
    coded = features.coded_user_features(u, e, ["org_id", "opted_in_to_mailing_list"])
    assert coded.columns[1:3] == ["opted_in_to_mailing_list_0", "opted_in_to_mailing_list_1"]
    assert coded.where("org_id_7 + org_id_8 = 1").count() == u.count()
    with pytest.raises(ValueError, match="nowhere"):
        features.coded_user_features(u, e, ["nowhere"])


def test_refresh_lists_changed_cohorts_only(spark, data_root):
    d = f"{data_root}/sf0.001"
    changed = {r.user_id: (r.segment_before, r.segment_after) for r in jobs.refresh_after_ingest(spark, d).collect()}
    before = {r.user_id: r.user_segment for r in jobs.segment_engagement(spark, d).collect()}
    after = {r.user_id: r.user_segment for r in segments.segment_engagement(
        jobs.upsert_landing_users(spark, d), jobs.append_landing_engagement(spark, d)).collect()}
    assert changed == {u: (before.get(u), s) for u, s in after.items() if before.get(u) != s}
    assert changed
