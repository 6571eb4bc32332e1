"""Properties of the cohort rule and brute-force checks of the per-row gap operators."""

import pandas as pd

from adoptscope.operators import adoption, features, visits
from adoptscope.sources import tables


def _odd(spark, data_root):
    return tables.engagement(spark, f"{data_root}/odd")


def _brute_gaps(pdf: pd.DataFrame, unit: str) -> pd.DataFrame:
    """Per account, sort by time and subtract the previous bucket: the literal definition."""
    out = []
    for uid, g in pdf.groupby("user_id"):
        g = g.sort_values("time_stamp", kind="stable")
        ts = pd.to_datetime(g["time_stamp"], utc=True)
        b = ts.dt.floor("h") if unit == "h" else ts.dt.floor("D")
        gap = b.diff().fillna(pd.Timedelta(0)) / pd.Timedelta(1, unit)
        out += list(zip([uid] * len(g), ts.dt.tz_localize(None), gap.astype(float)))
    return sorted(out)


def test_hourly_gaps_equal_brute_force(spark, data_root):
    e = _odd(spark, data_root)
    got = sorted((r["user_id"], r["time_stamp"], r["gap_hours"])
                 for r in visits.session_gaps_hourly(e).collect())
    pdf = e.where("user_id is not null").toPandas()
    assert [(u, pd.Timestamp(t).tz_localize(None), g) for u, t, g in got] == _brute_gaps(pdf, "h")


def test_daily_gaps_equal_brute_force(spark, data_root):
    e = _odd(spark, data_root)
    got = sorted((r["user_id"], r["time_stamp"], r["gap_days"])
                 for r in visits.session_gaps_daily(e).collect())
    pdf = e.where("user_id is not null and visited is not null").toPandas()
    assert [(u, pd.Timestamp(t).tz_localize(None), g) for u, t, g in got] == _brute_gaps(pdf, "D")


def test_rolling_gap_sum_equals_brute_force(spark, data_root):
    e = _odd(spark, data_root)
    k = 3
    got = [(r["user_id"], r["time_stamp"], r["window_sum"])
           for r in adoption.rolling_gap_sum(e, k).collect()]
    pdf = e.where("user_id is not null and visited is not null").toPandas()
    # Equal times within an account make the row order among them open; compare the multiset
    # of window sums per (account, time) instead of row by row.
    expected = []
    for uid, g in pdf.groupby("user_id"):
        g = g.sort_values("time_stamp", kind="stable")
        day = pd.to_datetime(g["time_stamp"], utc=True).dt.floor("D")
        gaps = (day.diff().fillna(pd.Timedelta(0)) / pd.Timedelta(1, "D")).to_numpy()
        ws = pd.Series(gaps).rolling(k, min_periods=k).sum()
        expected += [(uid, t, None if pd.isna(w) else float(w))
                     for t, w in zip(g["time_stamp"], ws)]
    norm = lambda rows: sorted((u, pd.Timestamp(t).tz_localize(None) if pd.Timestamp(t).tzinfo
                                else pd.Timestamp(t), -1.0 if w is None else w) for u, t, w in rows)
    assert norm(got) == norm(expected)


def test_cohorts_disjoint_and_cover_the_log(spark, data_root):
    e = _odd(spark, data_root)
    scored = adoption.score_adopted(e)
    ids = e.where("user_id is not null").select("user_id").distinct().count()
    assert scored.count() == ids == scored.select("user_id").distinct().count()


def test_result_does_not_depend_on_partitioning(spark, data_root):
    e = _odd(spark, data_root)
    a = sorted(adoption.score_adopted(e).collect())
    b = sorted(adoption.score_adopted(e.repartition(13, "visited").sortWithinPartitions("user_id")).collect())
    assert a == b


def test_raising_max_days_never_removes_an_adopter(spark, data_root):
    e = _odd(spark, data_root)
    last = set()
    for d in (0, 1, 3, 7, 14, 30):
        now = {r["user_id"] for r in adoption.score_adopted(e, 3, d).where("adopted").collect()}
        assert last <= now
        last = now


def test_rule_sweep_equals_each_grid_point(spark, data_root):
    e = _odd(spark, data_root)
    sweep = adoption.adoption_rule_sweep(e, min_visits=(2, 4), max_days=(1, 7))
    got = {(r["rule"], r["min_visits"], r["max_days"], r["user_segment"]): r["users"]
           for r in sweep.collect()}
    expected = {}
    for rule in adoption.RULES:
        for k in (2, 4):
            for d in (1, 7):
                for r in adoption.cohort_counts(adoption.score_adopted(e, k, d, rule)).collect():
                    expected[(rule, k, d, r["user_segment"])] = r["users"]
    assert got == expected


def test_one_hot_flags_sum_to_at_most_one(spark, data_root):
    u = tables.users(spark, f"{data_root}/odd")
    levels = features.category_levels(u, "creation_source")
    oh = features.one_hot(u.select("user_id", "creation_source"), "creation_source", levels)
    total = sum(oh[c] for c in oh.columns if c != "user_id")
    assert oh.where(total > 1).count() == 0


def test_drop_unknown_column_fails(spark, sf001):
    u = tables.users(spark, sf001)
    try:
        features.drop_features(u, ["no_such_column"])
    except ValueError as err:
        assert "no_such_column" in str(err)
    else:
        raise AssertionError("dropping an unknown column must fail")
