"""Chains of invitations, followed back to the accounts that started them.

Every account knows its inviter, and each round doubles the steps that it looks back, so a
chain of n invitations takes about log2(n) joins. Accounts that have met the start of their
chain leave the rounds; those that never do were invited in a ring, whose smallest account
is then taken for its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptscope.session import shared_dir


def _follow(inviters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``inviters`` (user_id, inviter; null at a start) back.

    Returns (user_id, root, depth) of the accounts that reach a start, and (user_id, least)
    of those on a ring, ``least`` being the ring's smallest account.
    """
    state = inviters.select(
        "user_id", F.coalesce("inviter", "user_id").alias("at"), F.col("inviter").isNotNull().cast("int").alias("depth"),
        F.col("inviter").isNotNull().alias("open"), F.coalesce("inviter", "user_id").alias("least")).checkpoint()
    steps, left = 1, None
    while True:
        before, left = left, state.where("open").count()
        if left == 0 or (left == before and steps >= left):
            break
        ahead = state.select(F.col("user_id").alias("at"), F.col("at").alias("_at"), F.col("depth").alias("_depth"),
                             F.col("open").alias("_open"), F.col("least").alias("_least"))
        moved = state.where("open").join(ahead, "at").select(
            "user_id", F.col("_at").alias("at"), (F.col("depth") + F.col("_depth")).alias("depth"),
            F.col("_open").alias("open"), F.least("least", "_least").alias("least"))
        state = state.where("not open").unionByName(moved).checkpoint()
        steps *= 2
    # After more steps than there are accounts left, each of them stands on its ring.
    on_ring = state.where("open").select(F.col("at").alias("user_id")).distinct()
    return (state.where("not open").select("user_id", F.col("at").alias("root"), "depth"),
            on_ring.join(state.select("user_id", "least"), "user_id"))


def invitation_roots(users: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of every account: who started its chain, and how many steps back.

    Inviters that are null, 0 or not in ``users`` count as none. A ring of inviters starts
    at its smallest account.
    """
    shared_dir(users.sparkSession)
    known = users.select(F.col("user_id").alias("inviter"))
    invited = (users.where("invited_by_user_id != 0").select("user_id", F.col("invited_by_user_id").alias("inviter"))
               .join(known, "inviter", "left_semi"))
    inviters = users.select("user_id").join(invited, "user_id", "left")
    found, rings = _follow(inviters)
    starts = rings.where("user_id = least").select("user_id")
    rest = inviters.join(found, "user_id", "left_anti")
    opened = rest.join(starts, "user_id", "left_anti").unionByName(
        rest.join(starts, "user_id", "left_semi").withColumn("inviter", F.lit(None).cast("long")))
    return found.unionByName(_follow(opened)[0])


def invitation_trees(users: DataFrame, scored: DataFrame) -> DataFrame:
    """Per chain start with invited accounts: accounts, direct invitees, greatest depth and adopters."""
    adopted = scored.where("adopted").select("user_id", F.lit(1).alias("_adopted"))
    return (invitation_roots(users).join(adopted, "user_id", "left")
            .groupBy(F.col("root").alias("root_user_id"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("depth") == 1).alias("direct"),
                 F.max("depth").alias("max_depth"), F.count("_adopted").alias("adopted"))
            .where("accounts > 1"))
