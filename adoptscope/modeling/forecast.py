"""Forecasts of adoption from an account's first days, while there is time to step in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptscope.functions.times import SECONDS_PER_DAY, parse_time_text
from adoptscope.modeling import forest
from adoptscope.modeling.evaluation import fold_of
from adoptscope.operators.adoption import join_accounts, score_adopted
from adoptscope.operators.features import account_columns, category_levels, feature_names
from adoptscope.operators.visits import apply_gap_sentinel, fill_missing, join_visit_aggregates

N_FOLDS = 5


def early_accounts(users: DataFrame, engagement: DataFrame, levels: list[str], early_days: int = 3,
                   horizon_days: int = 60) -> DataFrame:
    """Accounts that had not adopted after ``early_days``, with their features by then.

    ``label`` is 1 if an account adopts within ``horizon_days`` of its sign-up. Only
    accounts whose horizon the log covers take part. Visit features stop at the early
    days, and ``usage_tenure`` is left out because it looks at the last session.
    """
    signed_up = F.unix_seconds(parse_time_text(F.col("creation_time")))
    log_end = engagement.agg(F.unix_seconds(F.max("time_stamp"))).first()[0]
    accounts = users.where(signed_up + horizon_days * SECONDS_PER_DAY <= F.lit(log_end).cast("long"))
    rows = engagement.groupBy("user_id").agg(F.count(F.lit(1)).alias("all_rows"))
    seen = join_accounts(engagement, accounts.select("user_id", signed_up.alias("signed_up")).join(rows, "user_id"), "inner")

    def within(days: int) -> DataFrame:
        return (seen.where(F.col("time_stamp") < F.timestamp_seconds(F.col("signed_up") + days * SECONDS_PER_DAY))
                .select("time_stamp", "user_id", "visited"))

    early = within(early_days)
    adopted_early, adopted = (score_adopted(rows).where("adopted").select("user_id")
                              for rows in (early, within(horizon_days)))
    rows = (account_columns(accounts, levels).drop("usage_tenure")
            .join(adopted_early, "user_id", "left_anti")
            .join(adopted.withColumn("label", F.lit(1)), "user_id", "left")
            .join(join_visit_aggregates(early), "user_id", "left"))
    return (apply_gap_sentinel(fill_missing(rows)).fillna({"label": 0})
            .withColumn("fold", fold_of(F.col("user_id"), N_FOLDS)))


def held_out_probability(rows: DataFrame, names: list[str], fold: int) -> DataFrame:
    """The rows of ``fold`` with the ``probability`` that a forest fitted on all others gives them."""
    held_out, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
    labels = forest.label_counts(others)
    if len(labels) < 2:  # nothing to tell apart
        return held_out.withColumn("probability", F.lit(float(next(iter(labels), 0))))
    model = forest.fit_pipeline(forest.in_fixed_order(others), names, forest.ForestSettings())
    return forest.scored(model, held_out)


def early_adoption_forecast(users: DataFrame, engagement: DataFrame, out_dir: str, early_days: int = 3,
                            horizon_days: int = 60) -> DataFrame:
    """Each early account's probability of adopting, from a forest that did not see it.

    A forest fitted on all of them is saved as ``out_dir``/model. If the rows to learn from
    have one label only, that label is the probability (0 without any rows), and a forest
    is saved only if there are rows.
    """
    spark = users.sparkSession
    levels = category_levels(users, "creation_source")
    names = [name for name in feature_names(levels) if name != "usage_tenure"]
    early_accounts(users, engagement, levels, early_days, horizon_days).write.parquet(f"{out_dir}/accounts")
    rows = spark.read.parquet(f"{out_dir}/accounts")
    columns = ["user_id", "fold", "label", "n_visits", "intersession_mu", "probability"]
    scored = [held_out_probability(rows, names, fold).select(*columns) for fold in range(N_FOLDS)]
    reduce(DataFrame.unionByName, scored).write.parquet(f"{out_dir}/forecast")
    if not rows.isEmpty():
        model = forest.fit_pipeline(forest.in_fixed_order(rows), names, forest.ForestSettings())
        forest.save_model(spark, model, f"{out_dir}/model", names, levels, forest.ForestSettings())
    return spark.read.parquet(f"{out_dir}/forecast")
