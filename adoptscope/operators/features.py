"""Per-account features: tenure, invited flag, one-hot sign-up source, visit statistics.

The eleven model features, in order, are the two mailing flags, the invited
flag, ``usage_tenure``, one flag per ``creation_source`` level, then
``intersession_mu`` and ``n_visits``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptscope.functions.flags import invited_flag, level_flag, one_hot_name
from adoptscope.functions.times import epoch_to_time, parse_time_text, tenure_days
from adoptscope.operators.visits import apply_gap_sentinel, fill_missing, join_visit_aggregates

# Columns removed before modelling: identifying text, the workspace and the raw times.
DEFAULT_DROPPED = ("name", "email", "org_id", "last_session_creation_time", "creation_time")

# The sign-up sources the product exports; used when levels are not read from the data.
KNOWN_SOURCES = ("GUEST_INVITE", "ORG_INVITE", "PERSONAL_PROJECTS", "SIGNUP", "SIGNUP_GOOGLE_AUTH")

MAILING_FLAGS = ("opted_in_to_mailing_list", "enabled_for_marketing_drip")
ENGINEERED = ("n_visits", "intersession_mu", "usage_tenure")


def parse_user_times(users: DataFrame) -> DataFrame:
    """Sign-up text and last-session Unix seconds as UTC timestamps (null when absent or invalid)."""
    return users.select(
        "user_id",
        parse_time_text(F.col("creation_time")).alias("creation_time"),
        epoch_to_time(F.col("last_session_creation_time")).alias("last_session"))


def with_usage_tenure(users: DataFrame) -> DataFrame:
    return users.withColumn(
        "usage_tenure", tenure_days(F.col("creation_time"), F.col("last_session_creation_time")))


def usage_tenure(users: DataFrame) -> DataFrame:
    """Whole days from sign-up to last session, floored; 0 when either is missing."""
    return with_usage_tenure(users).select("user_id", "usage_tenure")


def binarize_invited(users: DataFrame, column: str = "invited_by_user_id") -> DataFrame:
    """The inviter id becomes 1 (invited) or 0 (null or 0), under the same name."""
    return users.withColumn(column, invited_flag(F.col(column)))


def category_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of ``column``: the names of the output's columns."""
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def one_hot(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Replace ``column`` by one 0/1 column ``<column>_<level>`` per level, in the order given."""
    flags = [level_flag(F.col(column), lv).alias(one_hot_name(column, lv)) for lv in levels]
    keep = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*keep, *flags)


def drop_features(df: DataFrame, columns: Sequence[str] = DEFAULT_DROPPED) -> DataFrame:
    """Remove ``columns``; naming a column the frame lacks is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}; available: {df.columns}")
    return df.drop(*columns)


def feature_names(levels: Sequence[str]) -> list[str]:
    """The model's feature columns, in order, for the given source levels."""
    return [*MAILING_FLAGS, "invited_by_user_id", "usage_tenure",
            *[one_hot_name("creation_source", lv) for lv in levels],
            "intersession_mu", "n_visits"]


def account_columns(users: DataFrame, levels: Sequence[str]) -> DataFrame:
    """The features that come from ``users`` alone: mailing flags, invited flag, tenure, source flags."""
    return users.select(
        "user_id",
        *[F.col(c) for c in MAILING_FLAGS],
        invited_flag(F.col("invited_by_user_id")).alias("invited_by_user_id"),
        tenure_days(F.col("creation_time"), F.col("last_session_creation_time")).alias("usage_tenure"),
        *[level_flag(F.col("creation_source"), lv).alias(one_hot_name("creation_source", lv))
          for lv in levels])


def user_features(users: DataFrame, engagement: DataFrame,
                  levels: Sequence[str] | None = None) -> DataFrame:
    """The eleven-feature table, one row per account (unordered; sort at the output).

    ``levels`` fixes the one-hot columns (for scoring with a model's stored
    levels); by default they are read from ``users``.
    """
    if levels is None:
        levels = category_levels(users, "creation_source")
    base = account_columns(users, levels)
    joined = fill_missing(base.join(join_visit_aggregates(engagement), "user_id", "left"))
    return apply_gap_sentinel(joined).select("user_id", *feature_names(levels))


def coded_user_features(users: DataFrame, engagement: DataFrame,
                        cat_columns: Sequence[str] = ("creation_source",)) -> DataFrame:
    """``user_features`` with every column of ``cat_columns`` as one 0/1 column per value.

    Flags stand where the coded column stood; columns that ``user_features`` lacks come
    last. The sign-up source is always coded. An unknown column is an error.
    """
    if unknown := [c for c in cat_columns if c not in users.columns]:
        raise ValueError(f"cannot code unknown columns {unknown}; available: {users.columns}")

    def flags(column: str) -> list[Column]:
        text = F.col(f"`{column}`").cast("string")
        levels = category_levels(users.select(text.alias(column)), column)
        return [level_flag(text, level).alias(one_hot_name(column, level)) for level in levels]
    plain = {
        **{c: F.col(c) for c in MAILING_FLAGS},
        "invited_by_user_id": invited_flag(F.col("invited_by_user_id")).alias("invited_by_user_id"),
        "usage_tenure": tenure_days(F.col("creation_time"), F.col("last_session_creation_time")).alias("usage_tenure"),
        "creation_source": None}
    coded = {*cat_columns, "creation_source"}
    columns = []
    for c in dict.fromkeys([*plain, *cat_columns]):
        columns += flags(c) if c in coded else [plain[c]]
    visits = join_visit_aggregates(engagement)
    joined = apply_gap_sentinel(fill_missing(users.join(visits, "user_id", "left")))
    return joined.select("user_id", *columns, "intersession_mu", "n_visits")
