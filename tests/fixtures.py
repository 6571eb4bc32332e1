"""Small hand-made tables with worked answers, covering the rule's and the features' edge cases.

All accounts, names and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adoptscope.sources.tables import ENGAGEMENT_SCHEMA, USERS_SCHEMA


def t(day: int, hm: str = "00:00") -> dt.datetime:
    h, m = (int(x) for x in hm.split(":"))
    return dt.datetime(2024, 1, day, h, m, tzinfo=dt.timezone.utc)


# Visits (January 2024) per account.
VISITS = {
    1: [t(1, "10:15"), t(3, "10:45"), t(5, "10:05")],
    2: [t(1), t(11), t(21)],
    3: [t(1, "08:59"), t(2, "09:01")],
    4: [t(2, "12:00")],
    6: [t(1), t(4), t(8)],
    7: [t(1), t(20), t(21), t(22)],
    8: [t(1, "09:00"), t(1, "12:00"), t(1, "15:00")],
    9: [t(1), t(20), t(21), t(22), t(23)],
    10: [t(1), t(4), t(9)],
    99: [t(1), t(2), t(3)],
}

# Worked answers: n_visits, intersession_mu, gap_sum cohort, distinct_days cohort.
EXPECTED = {
    1: (3, 32.0, "adopted", "adopted"),
    2: (3, 160.0, "sporadic", "sporadic"),
    3: (2, 12.5, "low", "low"),
    4: (1, 999.0, "low", "low"),
    5: (0, 999.0, None, None),
    6: (3, 56.0, "adopted", "sporadic"),
    7: (4, 126.0, "sporadic", "adopted"),
    8: (3, 2.0, "adopted", "low"),
    9: (5, 105.6, "adopted", "adopted"),
    10: (3, 64.0, "sporadic", "sporadic"),
    99: (3, 16.0, "adopted", "adopted"),
}

# Worked tenure and invited flag for accounts 1-5.
TENURE = {1: (4, 0), 2: (20, 1), 3: (0, 0), 4: (-1, 1), 5: (0, 0)}


def _epoch(d: dt.datetime) -> int:
    return int(d.timestamp())


def users(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "2024-01-01 10:00:00", "Ann Example", "ann@example.com", "SIGNUP",
         _epoch(dt.datetime(2024, 1, 5, 10, 5, tzinfo=dt.timezone.utc)), 1, 0, 7, None),
        (2, "2023-12-31 23:00:00", "Bo, Example", "bo@example.com", "ORG_INVITE",
         _epoch(t(21)), 0, 1, 7, 1),
        (3, "2024-01-01 23:00:00", "Cy \"Q\" Example", "cy@example.com", "GUEST_INVITE",
         _epoch(t(2, "09:01")), 0, 0, 7, 0),
        (4, "2024-01-02 13:00:00", "Di Example", "di@example.com", None,
         _epoch(t(2, "12:00")), 1, 1, 8, 2),
        (5, "2024-01-01 00:00:00", "Ed Example", "ed@example.com", "PERSONAL_PROJECTS",
         None, 0, 0, 8, None),
    ]
    for uid in (6, 7, 8, 9, 10):
        rows.append((uid, "2024-01-01 00:00:00", f"User {uid}", f"u{uid}@example.com",
                     "PERSONAL_PROJECTS", None, 0, 0, 8, None))
    return spark.createDataFrame(rows, USERS_SCHEMA)


def engagement(spark: SparkSession) -> DataFrame:
    rows = [(ts, uid, 1) for uid, times in VISITS.items() for ts in times]
    return spark.createDataFrame(rows, ENGAGEMENT_SCHEMA)
