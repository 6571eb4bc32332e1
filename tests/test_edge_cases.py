"""The worked edge cases: partial windows, same-day visits, spans of exactly max_days, sentinels."""

import fixtures
from adoptscope.operators import adoption, features, visits


def test_visit_stats_on_worked_cases(spark):
    u, e = fixtures.users(spark), fixtures.engagement(spark)
    stats = {r["user_id"]: r for r in visits.visit_stats(u, e).collect()}
    for uid, (n, mu, _, _) in fixtures.EXPECTED.items():
        if uid == 99:
            assert uid not in stats
            continue
        assert stats[uid]["n_visits"] == n
        assert abs(stats[uid]["intersession_mu"] - mu) < 1e-9, uid


def test_true_mean_gap_excludes_leading_zero(spark):
    e = fixtures.engagement(spark)
    got = {r["user_id"]: r["intersession_mu"]
           for r in visits.mean_session_gap(e, include_first_gap=False).collect()}
    assert got[1] == 48.0
    assert got[4] is None


def test_gap_sum_cohorts(spark):
    scored = {r["user_id"]: r["user_segment"]
              for r in adoption.score_adopted(fixtures.engagement(spark)).collect()}
    expected = {uid: v[2] for uid, v in fixtures.EXPECTED.items() if v[2] is not None}
    assert scored == expected


def test_distinct_days_cohorts(spark):
    scored = {r["user_id"]: r["user_segment"] for r in
              adoption.score_adopted(fixtures.engagement(spark), rule="distinct_days").collect()}
    expected = {uid: v[3] for uid, v in fixtures.EXPECTED.items() if v[3] is not None}
    assert scored == expected


def test_step_by_step_cohorts_equal_one_pass(spark):
    e = fixtures.engagement(spark)
    assert sorted(adoption.tag_segment(e).collect()) == sorted(adoption.score_adopted(e).collect())


def test_rolling_gap_sum_partial_windows_are_null(spark):
    rows = adoption.rolling_gap_sum(fixtures.engagement(spark), 3).where("user_id = 7") \
        .orderBy("time_stamp").collect()
    assert [r["window_sum"] for r in rows] == [None, None, 20.0, 21.0]


def test_tenure_and_invited_flag(spark):
    u = fixtures.users(spark)
    tenure = {r["user_id"]: r["usage_tenure"] for r in features.usage_tenure(u).collect()}
    invited = {r["user_id"]: r["invited_by_user_id"]
               for r in features.binarize_invited(u).collect()}
    for uid, (days, flag) in fixtures.TENURE.items():
        assert tenure[uid] == days, uid
        assert invited[uid] == flag, uid


def test_null_source_gives_all_zero_flags(spark):
    u = fixtures.users(spark)
    f = features.user_features(u, fixtures.engagement(spark), list(features.KNOWN_SOURCES))
    row = f.where("user_id = 4").first()
    assert sum(row[f"creation_source_{lv}"] for lv in features.KNOWN_SOURCES) == 0


def test_inactive_accounts_join_low(spark):
    u, e = fixtures.users(spark), fixtures.engagement(spark)
    got = {r["user_id"]: r["user_segment"]
           for r in adoption.score_adopted_with_inactive(u, e).collect()}
    assert got[5] == "low" and got[99] == "adopted" and len(got) == 11


def test_busy_accounts_and_missing_ones_keep_every_visit(spark):
    rows = [(fixtures.t(1 + i % 9), 1, 1) for i in range(3000)] + [(fixtures.t(1), 1000 + i, 1) for i in range(1500)] + [
        (fixtures.t(2), None, 1), (fixtures.t(3), 1, None)]   # made up
    log = spark.createDataFrame(rows, "time_stamp timestamp, user_id long, visited int")
    flagged = adoption.visits_with_adoption(log)
    assert flagged.count() == len(rows) and flagged.where("adopted").count() == 3001
    assert flagged.where("user_id is null and not adopted").count() == 1
    assert adoption.qualifying_visits(log).count() == 3000
