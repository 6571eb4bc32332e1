"""Streams over a log split into files that arrive out of time order, with a restart in between."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adoptscope.operators import adoption, visits
from adoptscope.sources import tables
from adoptscope.streaming import visits as streaming


@pytest.fixture(scope="module")
def log(spark, data_root):
    return tables.engagement(spark, f"{data_root}/odd")


def _write_parts(log, folder, parts):
    """Split the log into files; later files hold rows earlier in time (late arrivals)."""
    bucket = F.pmod(F.xxhash64("time_stamp", "user_id"), F.lit(parts))
    for i in range(parts):
        log.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def _run_in_two_sessions(spark, log, tmp_dir, start):
    src = f"{tmp_dir}/src"
    _write_parts(log, f"{tmp_dir}/staged", 4)
    # First run sees two files, the restart sees all four: state must carry over exactly.
    for i in range(4):
        df = spark.read.parquet(f"{tmp_dir}/staged/part={i}")
        df.coalesce(1).write.mode("overwrite").parquet(f"{src}/f{i}")
        if i == 1:
            start(src)
    return start(src)


def _one_file(log, tmp_dir):
    log.coalesce(1).write.parquet(f"{tmp_dir}/src/f0")
    return f"{tmp_dir}/src"


def test_stream_visit_stats_equal_batch(spark, log, tmp_dir):
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    got = _run_in_two_sessions(
        spark, log, tmp_dir,
        lambda src: streaming.streaming_visit_stats(spark, src + "/*", out, ckpt))
    expected = visits.gap_sentinel(log)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_stream_cohorts_equal_batch(spark, log, tmp_dir):
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    got = _run_in_two_sessions(
        spark, log, tmp_dir,
        lambda src: streaming.streaming_adoption_flags(spark, src + "/*", out, ckpt))
    assert sorted(got.collect()) == sorted(adoption.score_adopted(log).collect())


def test_accounts_are_fed_one_row_per_day(spark, log, tmp_dir):
    totals = f"{tmp_dir}/ckpt/day-totals"
    streaming.streaming_adoption_flags(spark, f"{_one_file(log, tmp_dir)}/*", f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    found = spark.read.parquet(totals)
    dated = log.where("user_id is not null and time_stamp is not null")
    assert found.count() == dated.select("user_id", F.to_date("time_stamp")).distinct().count() < dated.count()
    assert found.agg(F.sum("log_rows")).first()[0] == dated.count()


def test_stream_alerts_equal_batch_and_brute_force(spark, log, tmp_dir):
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    got = _run_in_two_sessions(
        spark, log, tmp_dir,
        lambda src: streaming.streaming_reengagement_alerts(spark, src + "/*", out, ckpt))
    batch = streaming.reengagement_alerts(log)
    norm = lambda df: sorted((r["user_id"], r["idle_start"], r["idle_end"], round(r["idle_hours"], 6))
                             for r in df.collect())
    assert norm(got) == norm(batch)
    # Brute force: consecutive distinct visit times at least 14 days apart.
    pdf = log.where("user_id is not null").select("user_id", "time_stamp").distinct().toPandas()
    n = 0
    for _, g in pdf.groupby("user_id"):
        t = g["time_stamp"].sort_values()
        n += int((t.diff().dt.total_seconds() >= 14 * 86400).sum())
    assert n == len(norm(got))


def test_small_files_share_a_batch(spark, tmp_dir):
    log = spark.range(60).selectExpr("timestamp_seconds(id * 9000) as time_stamp", "id % 7 as user_id", "1 as visited")
    log.repartition(6).write.parquet(f"{tmp_dir}/log")
    found = streaming.streaming_visit_stats(spark, f"{tmp_dir}/log", f"{tmp_dir}/out", f"{tmp_dir}/state")
    assert {r.user_id: r.n_visits for r in found.collect()} == {i: 9 if i < 4 else 8 for i in range(7)}
    assert spark.read.parquet(f"{tmp_dir}/out").select("batch").distinct().count() == 1


@pytest.mark.parametrize("updater", [streaming.cohort_updater, streaming.alert_updater])
def test_accounts_share_a_call_and_late_days_reach_theirs_alone(updater):
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    def totals(*rows):
        found = pd.DataFrame(rows, columns=["user_id", "day"]).assign(log_rows=1, rows=1, visits=1)
        return found.assign(first=found["day"] * 86400, last=found["day"] * 86400)

    state, update = State(), updater()
    first = pd.concat(update((0,), iter([totals((1, 10), (1, 40), (1, 41)), totals((2, 10), (2, 40), (3, 7))]), state))
    late = pd.concat(update((0,), iter([totals((2, 30))]), state))
    if updater is streaming.cohort_updater:
        assert dict(zip(first["user_id"], first["user_segment"])) == {1: "sporadic", 2: "low", 3: "low"}
        assert late.values.tolist() == [[2, False, "sporadic"]]
    else:
        assert sorted(zip(first["user_id"], first["idle_hours"], first["deleted"])) == [(1, 720, False), (2, 720, False)]
        assert sorted(zip(late["user_id"], late["idle_hours"], late["deleted"])) == [(2, 480, False), (2, 720, True)]
