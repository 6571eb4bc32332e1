"""The study on a folder of CSV files. All accounts in them are made up for the tests."""

import pytest

from pyspark.sql import functions as F

from adoptscope.plans import jobs
from adoptscope.sources import csv_io

USERS = """\
id,creation_time,name,email,creation_source,last_session_creation_time,opted_in_to_mailing_list,enabled_for_marketing_drip,org_id,invited_by_user_id
1,2024-01-01 10:00:00,"Example, ""Ann""
the second",,SIGNUP,1704448800,1,0,7,
"""
MORE_USERS = """\
user_id,note,invited_by_user_id,org_id,enabled_for_marketing_drip,opted_in_to_mailing_list,last_session_creation_time,creation_source,email,name,creation_time
2,unused,1,7,1,0,,ORG_INVITE,bo@example.com,Zoë,2024-01-01 10:00:00
"""
VISITS = "when,visited,user_id\n" + "".join(f"2024-01-0{day} 09:30:00,1,1\n" for day in (1, 3, 5)) + "2024-01-02 08:00:00,,2\n"


@pytest.fixture()
def folder(tmp_path):
    for name, text in (("a_users", USERS), ("b b_users", MORE_USERS), ("log_engagement", VISITS),
                       ("x_plans", "plan,price\nbasic,1\n")):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    return tmp_path


def test_columns_are_found_by_header_and_the_key_by_place(spark, folder):
    found = csv_io.read_csv_folder(spark, str(folder))
    users = {r.user_id: r for r in found["users"].collect()}
    assert users[1].name == 'Example, "Ann"\nthe second' and users[1].email is None
    assert (users[2].name, users[2].invited_by_user_id, users[2].last_session_creation_time) == ("Zoë", 1, None)
    assert found["engagement"].count() == 4 and found["engagement"].where("visited is null").count() == 1
    assert [tuple(r) for r in found["plans"].collect()] == [("basic", "1")]


def test_study_runs_from_the_folder(spark, folder):
    rows = {r.user_id: r for r in jobs.study_from_csv_folder(spark, str(folder)).collect()}
    assert (rows[1].user_segment, rows[1].n_visits, rows[2].user_segment, rows[2].invited_by_user_id) == ("adopted", 3, "low", 1)


def test_missing_tables_and_columns_are_named(spark, tmp_path):
    (tmp_path / "a_users.csv").write_text(USERS)
    with pytest.raises(ValueError, match="no CSV files of engagement"):
        jobs.study_from_csv_folder(spark, str(tmp_path))
    (tmp_path / "b_engagement.csv").write_text("time_stamp,user_id\n")
    with pytest.raises(ValueError, match="no column visited"):
        csv_io.read_csv_folder(spark, str(tmp_path))


def test_large_tables_are_exported_as_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 50)
    log = spark.range(1000).selectExpr("timestamp_seconds(id) as time_stamp", "id as user_id", "1 as visited").coalesce(1)
    files = csv_io.write_csv_table(spark, log, str(tmp_path), "engagement")
    assert len(files) == 20
    assert max(spark.read.text(file).count() for file in files) < 100
    assert sorted(csv_io.read_csv_folder(spark, str(tmp_path))["engagement"].collect()) == sorted(log.collect())


def test_each_csv_file_has_a_task_of_its_own(spark):
    lines = csv_io.csv_parts(spark.range(2000), 40)
    tasks = lines.select("_part", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r.task for r in tasks}) == 40
