"""Structured Streaming jobs over the visit log: visit statistics, cohorts and idle-return alerts.

Every job reads the log as a stream of files, keeps its per-account state in
Spark's checkpointed state store, and writes each micro-batch's changed rows
to ``<output>/batch=<id>`` with an overwrite, so a replayed batch after a
restart rewrites the same folder instead of adding rows. The current table is
the latest row per key over the committed batches (``latest``).

Late rows are placed by their own time: visit statistics are order-free
aggregates, and cohorts and alerts follow from running totals per account and
day. One stream keeps these totals with built-in aggregates, which spread a
busy account's rows over all tasks; a second one reads the changed totals and
recomputes the accounts they belong to, many at once: accounts share their state in
``ACCOUNT_GROUPS`` groups. Nothing is dropped for being late.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adoptscope.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from adoptscope.operators.visits import GAP_SENTINEL_HOURS
from adoptscope.sources.tables import ENGAGEMENT_SCHEMA

BYTES_PER_BATCH = 256 << 20
# Calling Python costs about as much for a few hundred accounts as for one.
ACCOUNT_GROUPS = 1 << 11


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def visit_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The visit log at ``source`` (a folder or glob of Parquet files, or one file) as a stream.

    A batch takes ``files_per_batch`` files, or by default files of ``BYTES_PER_BATCH`` in all:
    each batch costs some seconds and may touch every account, however few visits it brings.
    """
    p, fs = _hadoop_path(spark, source)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = spark.readStream.schema(ENGAGEMENT_SCHEMA).option(*limit)
    if any(ch in source for ch in "*?[{") or fs.getFileStatus(p).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return write


def run_to_end(stream: DataFrame, output: str, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, writing batches under ``output``; resumable from ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(_batch_writer(output))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest(spark: SparkSession, output: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table: for each key, its row from the latest batch (tombstones removed).

    ``schema`` (DDL) describes the rows, for an output that received no batch yet.
    """
    p, fs = _hadoop_path(spark, output)
    df = (spark.read.parquet(output) if fs.exists(p)
          else spark.createDataFrame([], f"{schema}, batch long"))
    values = [c for c in df.columns if c not in (*keys, "batch")]
    current = (df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
               .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
    if "deleted" in values:
        current = current.where(~F.col("deleted")).drop("deleted")
    return current


# ---- visit statistics ------------------------------------------------------------------

def visit_stats_stream(stream: DataFrame) -> DataFrame:
    """Running per-account row count, visit sum and first/last visit hour (order-free aggregates)."""
    hour = (F.unix_seconds(F.date_trunc("hour", F.col("time_stamp"))) / SECONDS_PER_HOUR).cast("long")
    return (stream.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("visited"), F.lit(0)).cast("long").alias("n_visits"),
                 F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour")))


def visit_stats_table(state: DataFrame) -> DataFrame:
    """intersession_mu and n_visits from the running aggregates, with the 999-hour sentinel."""
    mu = (F.col("last_hour") - F.col("first_hour")).cast("double") / F.col("rows")
    return state.select("user_id", F.when(F.col("n_visits") <= 1, F.lit(GAP_SENTINEL_HOURS))
                        .otherwise(mu).alias("intersession_mu"), "n_visits")


def streaming_visit_stats(spark: SparkSession, source: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    run_to_end(visit_stats_stream(visit_stream(spark, source, files_per_batch)), output, checkpoint)
    state = latest(spark, output, ["user_id"],
                   "user_id long, rows long, n_visits long, first_hour long, last_hour long")
    return visit_stats_table(state)


# ---- totals per account and day --------------------------------------------------------------

_DAY_TOTALS = "user_id long, day long, log_rows long, rows long, visits long, first long, last long"


def day_totals_stream(stream: DataFrame) -> DataFrame:
    """Per account and day so far: log rows, rows with a value, visits, and first and last time in seconds."""
    seconds = F.unix_seconds("time_stamp")
    return (stream.where("user_id is not null and time_stamp is not null")
            .groupBy("user_id", F.floor(seconds / SECONDS_PER_DAY).alias("day"))
            .agg(F.count(F.lit(1)).alias("log_rows"), F.count("visited").alias("rows"),
                 F.coalesce(F.sum("visited"), F.lit(0)).cast("long").alias("visits"),
                 F.min(seconds).alias("first"), F.max(seconds).alias("last")))


def run_over_day_totals(stream: DataFrame, accounts: Callable[[DataFrame], DataFrame], output: str,
                        checkpoint: str) -> None:
    """Bring the day totals up to date, then what ``accounts`` makes of those that changed; both resume."""
    spark, totals = stream.sparkSession, f"{checkpoint}/day-totals"
    run_to_end(day_totals_stream(stream), totals, f"{checkpoint}/day-totals-state")
    p, fs = _hadoop_path(spark, totals)
    if fs.exists(p):
        run_to_end(accounts(spark.readStream.schema(_DAY_TOTALS).parquet(f"{totals}/*")), output, f"{checkpoint}/accounts")


def by_account_group(totals: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Totals grouped by a hash of their account; a group's state is one compressed table of long integers."""
    group = F.pmod(F.xxhash64("user_id"), F.lit(ACCOUNT_GROUPS))
    return totals.select(*columns, group.alias("account_group")).groupBy("account_group")


_GROUP_STATE = "totals binary"
_COHORT_TOTALS = ["user_id", "day", "log_rows", "rows", "visits"]
_ALERT_TOTALS = ["user_id", "day", "first", "last"]


# ---- cohorts ---------------------------------------------------------------------------------

_COHORT_SCHEMA = "user_id long, adopted boolean, user_segment string"


def cohort_updater(min_visits: int = 3, max_days: int = 7):
    """The state function of the cohort stream, for one group of accounts.

    Its helper is defined inside, so the function travels to the Python
    workers by value and needs nothing but numpy and pandas there.
    """
    columns = list(_COHORT_TOTALS)

    def segments(users: np.ndarray, days: np.ndarray, rows: np.ndarray, visits: np.ndarray) -> pd.DataFrame:
        # The gap-sum rule on day summaries sorted by account and day, as in operators.adoption.
        ids, first, account = np.unique(users, return_index=True, return_inverse=True)
        seen = np.cumsum(rows)
        before = (seen - rows)[first][account]
        active = rows > 0
        d, seen, before, account = days[active], seen[active], before[active], account[active]
        start = d[np.searchsorted(seen, before + np.maximum(seen - before - min_visits, 1), side="left")]
        hit = (seen - before >= min_visits) & (d - start <= max_days)
        low = np.add.reduceat(visits, first) < min_visits
        adopted = (np.bincount(account[hit], minlength=len(ids)) > 0) & ~low
        return pd.DataFrame({"user_id": ids, "adopted": adopted,
                             "user_segment": np.where(low, "low", np.where(adopted, "adopted", "sporadic"))})

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = np.concatenate([batch[columns].to_numpy(dtype=np.int64) for batch in batches])
        kept = zlib.decompress(state.get[0]) if state.exists else b""
        old = np.frombuffer(kept, dtype=np.int64).reshape(len(columns), -1).T
        totals = np.concatenate([old, new])
        totals = totals[np.lexsort((totals[:, 2], totals[:, 1], totals[:, 0]))]
        # a day's totals only grow, so the latest are those over most log rows
        totals = totals[np.append((totals[1:, :2] != totals[:-1, :2]).any(axis=1), True)]
        state.update((zlib.compress(totals.tobytes("F"), 1),))
        users, days, _, rows, visits = totals[np.isin(totals[:, 0], new[:, 0])].T
        yield segments(users, days, rows, visits)

    return update


def adoption_flags_stream(totals: DataFrame, min_visits: int = 3, max_days: int = 7) -> DataFrame:
    """Each account's current cohort, re-derived from its day totals whenever some have changed."""
    return by_account_group(totals, _COHORT_TOTALS).applyInPandasWithState(
        cohort_updater(min_visits, max_days), _COHORT_SCHEMA, _GROUP_STATE, "update", GroupStateTimeout.NoTimeout)


def streaming_adoption_flags(spark: SparkSession, source: str, output: str, checkpoint: str,
                             min_visits: int = 3, max_days: int = 7,
                             files_per_batch: int | None = None) -> DataFrame:
    run_over_day_totals(visit_stream(spark, source, files_per_batch),
                        lambda totals: adoption_flags_stream(totals, min_visits, max_days), output, checkpoint)
    return latest(spark, output, ["user_id"], _COHORT_SCHEMA)


# ---- idle-return alerts -----------------------------------------------------------------------

_ALERT_SCHEMA = ("user_id long, idle_end timestamp, idle_start timestamp, idle_hours double, "
                 "deleted boolean")


def alert_updater(idle_days: int = 14):
    """The state function of the alert stream, for one group of accounts (self-contained, like ``cohort_updater``).

    State: first and last visit time of each account's active days, from which the
    alerts already emitted follow. Visits within one day are less than a day apart,
    so with idle_days >= 1 only consecutive active days can form an alert.
    """
    if idle_days < 1:
        raise ValueError("idle_days must be at least 1")
    idle_seconds = idle_days * SECONDS_PER_DAY
    hour_seconds = SECONDS_PER_HOUR
    columns = list(_ALERT_TOTALS)

    def alerts_of(totals: np.ndarray) -> dict[tuple[int, int], int]:
        # (account, idle_end) -> idle_start over consecutive active days (sorted by account and day).
        users, _, first, last = totals.T
        i = np.flatnonzero((users[1:] == users[:-1]) & (first[1:] - last[:-1] >= idle_seconds))
        return dict(zip(zip(users[i].tolist(), first[i + 1].tolist()), last[i].tolist()))

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = zlib.decompress(state.get[0]) if state.exists else b""
        old = np.frombuffer(kept, dtype=np.int64).reshape(len(columns), -1).T
        totals = np.concatenate([old, *(batch[columns].to_numpy(dtype=np.int64) for batch in batches)])
        totals = totals[np.lexsort((totals[:, 1], totals[:, 0]))]
        starts = np.flatnonzero(np.append(True, (totals[1:, :2] != totals[:-1, :2]).any(axis=1)))
        totals = np.column_stack([totals[starts, :2], np.minimum.reduceat(totals[:, 2], starts),
                                  np.maximum.reduceat(totals[:, 3], starts)])
        state.update((zlib.compress(totals.tobytes("F"), 1),))
        emitted, alerts = alerts_of(old), alerts_of(totals)
        out = [(u, e, s, False) for (u, e), s in alerts.items() if emitted.get((u, e)) != s]
        out += [(u, e, s, True) for (u, e), s in emitted.items() if (u, e) not in alerts]
        if out:
            users, ends, begins, deleted = zip(*out)
            yield pd.DataFrame({
                "user_id": users,
                "idle_end": pd.to_datetime(ends, unit="s", utc=True),
                "idle_start": pd.to_datetime(begins, unit="s", utc=True),
                "idle_hours": (np.array(ends) - np.array(begins)) / hour_seconds,
                "deleted": deleted})

    return update


def reengagement_alerts_stream(totals: DataFrame, idle_days: int = 14) -> DataFrame:
    """Alert rows (and corrections) whenever an account returns after ``idle_days`` or more.

    A new alert is emitted once; a late visit that lands inside an alerted idle
    period emits a correction of that alert (or a deletion), never a repeat.
    """
    return by_account_group(totals, _ALERT_TOTALS).applyInPandasWithState(
        alert_updater(idle_days), _ALERT_SCHEMA, _GROUP_STATE, "update", GroupStateTimeout.NoTimeout)


def streaming_reengagement_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                                  idle_days: int = 14, files_per_batch: int | None = None) -> DataFrame:
    run_over_day_totals(visit_stream(spark, source, files_per_batch),
                        lambda totals: reengagement_alerts_stream(totals, idle_days), output, checkpoint)
    current = latest(spark, output, ["user_id", "idle_end"], _ALERT_SCHEMA)
    return current.select("user_id", "idle_start", "idle_end", "idle_hours")


def reengagement_alerts(engagement: DataFrame, idle_days: int = 14) -> DataFrame:
    """The same alerts over a whole table: per (account, day) first and last visit, then lag by day."""
    if idle_days < 1:
        raise ValueError("idle_days must be at least 1")
    per_day = (engagement.where(F.col("user_id").isNotNull())
               .groupBy("user_id", F.to_date("time_stamp").alias("day"))
               .agg(F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last")))
    prev = F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))
    gap = F.unix_seconds(F.col("first")) - F.unix_seconds(F.col("_prev"))
    return (per_day.withColumn("_prev", prev)
            .where(gap >= idle_days * SECONDS_PER_DAY)
            .select("user_id", F.col("_prev").alias("idle_start"), F.col("first").alias("idle_end"),
                    (gap / SECONDS_PER_HOUR).cast("double").alias("idle_hours")))
