"""0/1 flag expressions for categorical and id columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def invited_flag(inviter: Column) -> Column:
    """1 when an inviter id is stored and is not 0; 0 for null or 0."""
    return (F.coalesce(inviter, F.lit(0)) != 0).cast("int")


def level_flag(value: Column, level: str) -> Column:
    """1 where ``value`` equals ``level`` exactly; 0 elsewhere, nulls included."""
    return value.eqNullSafe(F.lit(level)).cast("int")


def one_hot_name(column: str, level: str) -> str:
    return f"{column}_{level}"
