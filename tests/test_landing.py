"""Landing CSV parsing against Python's csv module, quarantine coverage, merge, append, resume, export."""

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from adoptscope.sources import csv_io, ingest, landing, tables

INT = re.compile(r"-?[0-9]+\Z")
TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\Z")


def _time(v):
    if v is None or not TIME.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _int(v, bits=64):
    if v is None or not INT.match(v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _fields(text):
    """Strict CSV split of one line, or None if its quoting is malformed."""
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', text):
        return None
    row = next(csv.reader([text], strict=True))
    return [None if f == "" else f for f in row]


def brute_force(rows):
    """Expected valid (file, line_no) -> values and bad (file, line_no) per the validation rules."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    valid_users, valid_visits, bad = {}, {}, set()
    for f, lines in by_file.items():
        base = f.rsplit("/", 1)[-1]
        if not base.endswith(".csv"):
            continue
        table = base[:-4].rsplit("_", 1)[-1]
        header = _fields(lines.get(1, "").removesuffix("\r")) or []
        for n, line in lines.items():
            text = line[:-1] if line.endswith("\r") else line
            if n == 1 or text == "":
                continue
            vals = _fields(text)
            ok = vals is not None
            if table == "users":
                ok = ok and len(vals) == len(header) and all(c in header for c in landing.USERS_COLUMNS)
                if ok:
                    v = dict(zip(header, vals))
                    ok = (_int(v["user_id"]) is not None
                          and (v["creation_time"] is None or _time(v["creation_time"]) is not None)
                          and all(v[c] is None or _int(v[c]) is not None
                                  for c in ("last_session_creation_time", "org_id", "invited_by_user_id"))
                          and v["opted_in_to_mailing_list"] in ("0", "1")
                          and v["enabled_for_marketing_drip"] in ("0", "1"))
                    if ok:
                        valid_users[(f, n)] = (int(v["user_id"]), v["name"], v["email"], v["creation_source"])
            elif table == "engagement":
                ok = ok and len(vals) == 3 and all(c in header for c in landing.ENGAGEMENT_COLUMNS)
                if ok:
                    v = dict(zip(header, vals))
                    ok = (_time(v["time_stamp"]) is not None and _int(v["user_id"]) is not None
                          and _int(v["visited"], 32) is not None)
                    if ok:
                        valid_visits[(f, n)] = (_time(v["time_stamp"]), int(v["user_id"]), int(v["visited"]))
            else:
                ok = False
            if not ok:
                bad.add((f, n))
    return valid_users, valid_visits, bad


@pytest.fixture(scope="module")
def odd_landing(spark, data_root):
    return tables.landing_files(spark, f"{data_root}/odd")


def test_parsing_matches_python_csv(spark, odd_landing):
    exp_users, exp_visits, exp_bad = brute_force(
        [(r["file_name"], r["line_no"], r["line"]) for r in odd_landing.collect()])
    users = {(r["file_name"], r["line_no"]): (r["user_id"], r["name"], r["email"], r["creation_source"])
             for r in landing.landing_users_rows(odd_landing).collect()}
    visits = {(r["file_name"], r["line_no"]): (r["time_stamp"].replace(tzinfo=None), r["user_id"], r["visited"])
              for r in landing.landing_engagement_rows(odd_landing).collect()}
    bad = {(r["file_name"], r["line_no"]) for r in landing.quarantine_bad_lines(odd_landing).collect()}
    assert users == exp_users
    assert set(visits) == set(exp_visits)
    assert bad == exp_bad


def test_every_data_line_is_valid_or_quarantined_once(spark, odd_landing):
    catalog = landing.csv_catalog(odd_landing)
    data_lines = catalog.agg({"data_lines": "sum"}).first()[0]
    valid = landing.landing_users_rows(odd_landing).count() + landing.landing_engagement_rows(odd_landing).count()
    q = landing.quarantine_bad_lines(odd_landing)
    assert q.count() == q.select("file_name", "line_no").distinct().count()
    assert valid + q.count() == data_lines
    assert q.where("reason is null").count() == 0


def test_quoting_edge_cases(spark):
    # Made-up lines exercising quotes, commas, empty fields and a stray quote.
    rows = [("in/x_users.csv", 1, ",".join(landing.USERS_COLUMNS)),
            ("in/x_users.csv", 2, '7,2024-01-01 00:00:00,"Doe, ""J""",,SIGNUP,,1,0,3,'),
            ("in/x_users.csv", 3, '8,,ab"c,,SIGNUP,,1,0,3,'),
            ("in/x_users.csv", 4, '9,2024-02-30 10:00:00,A,,SIGNUP,,1,0,3,'),
            ("in/x_users.csv", 5, '10,,A,,SIGNUP,,2,0,3,\r'),
            ("in/x_users.csv", 6, ""),
            ("in/x_notes.txt", 1, "not data")]
    lf = spark.createDataFrame(rows, tables.LANDING_SCHEMA)
    got = landing.landing_users_rows(lf).collect()
    assert [(r["user_id"], r["name"], r["email"]) for r in got] == [(7, 'Doe, "J"', None)]
    reasons = {r["line_no"]: r["reason"] for r in landing.quarantine_bad_lines(lf).collect()}
    assert set(reasons) == {3, 4, 5}
    assert landing.csv_catalog(lf).collect()[0]["data_lines"] == 4


def test_upsert_is_idempotent_and_latest_wins(spark, data_root):
    d = f"{data_root}/odd"
    u, lf = tables.users(spark, d), tables.landing_files(spark, d)
    rows = landing.landing_users_rows(lf)
    once = ingest.upsert_users(u, rows)
    twice = ingest.upsert_users(once, rows)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("user_id").distinct().count()
    expected_ids = u.select("user_id").union(rows.select("user_id")).distinct().count()
    assert once.count() == expected_ids


def test_append_adds_each_file_once(spark, data_root, tmp_dir):
    d = f"{data_root}/odd"
    e, lf = tables.engagement(spark, d), tables.landing_files(spark, d)
    first = ingest.append_engagement(spark, f"{tmp_dir}/t", lf, base=e)
    n1 = first.count()
    second = ingest.append_engagement(spark, f"{tmp_dir}/t", lf, base=e)
    assert n1 == second.count() == e.count() + landing.landing_engagement_rows(lf).count()


def test_resume_after_stop_and_crash_equals_one_run(spark, data_root, tmp_dir):
    lf = tables.landing_files(spark, f"{data_root}/odd")
    one = ingest.ingest_landing(spark, lf, f"{tmp_dir}/one", files_per_chunk=1)

    def crash(chunk):
        if chunk == 2:
            raise RuntimeError("stopped before commit")

    out = f"{tmp_dir}/resumed"
    ingest.ingest_landing(spark, lf, out, files_per_chunk=1, max_chunks=1)
    with pytest.raises(RuntimeError):
        ingest.ingest_landing(spark, lf, out, files_per_chunk=1, before_commit=crash)
    resumed = ingest.ingest_landing(spark, lf, out, files_per_chunk=1)
    assert sorted(resumed.collect()) == sorted(one.collect())
    for name in ("users_rows", "engagement_rows", "quarantine"):
        a = ingest.read_ingested(spark, f"{tmp_dir}/one", name)
        b = ingest.read_ingested(spark, out, name)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_csv_export_round_trip(spark, data_root, tmp_dir):
    d = f"{data_root}/odd"
    u, e = tables.users(spark, d), tables.engagement(spark, d)
    csv_io.export_csv_inputs(spark, u, e, f"{tmp_dir}/csv")
    back = csv_io.read_csv_folder(spark, f"{tmp_dir}/csv")
    assert set(back) == {"users", "engagement"}
    for src, got in ((u, back["users"]), (e, back["engagement"])):
        assert got.count() == src.count()
        assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_very_long_quoted_fields_are_parsed(spark):
    name = 'a ""long"" name, ' * 10_000   # made up
    lines = spark.createDataFrame([(f'1,"{name}",x',), (f'1,"{name}"y,x',)], "line string")
    assert [r[0] for r in lines.select(landing.is_well_quoted(F.col("line"))).collect()] == [True, False]
    assert lines.limit(1).select(landing.csv_fields(F.col("line"))).first()[0][1] == name.replace('""', '"')
