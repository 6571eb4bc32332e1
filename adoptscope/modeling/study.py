"""The adoption model study: search, refit the winner, explain it, report it and score accounts.

Searches are deterministic given their inputs (tables, features, cohorts,
candidates, folds and seed), so ``stored_search`` keeps each search's scores as
a table in the shared folder under a key of those inputs; the refit, the
importances, the report and the predictions of one study reuse one search.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptscope.modeling import evaluation, forest, search
from adoptscope.modeling.forest import DEFAULT_SEED, ForestSettings
from adoptscope.operators import features as feats
from adoptscope.operators import segments
from adoptscope.operators.adoption import GAP_SUM, SEGMENTS
from adoptscope.session import shared_dir
from adoptscope.sources import tables


@dataclass(frozen=True)
class SearchSpec:
    """What a search is run on (cohorts, dropped features, candidates, folds, seed) and ranked by."""
    segments: tuple[str, ...] = SEGMENTS
    drop: tuple[str, ...] = ()
    n_candidates: int = 1000
    n_folds: int = 5
    seed: int = DEFAULT_SEED
    min_visits: int = 3
    max_days: int = 7
    rule: str = GAP_SUM
    scoring: str = "f1"

    def __post_init__(self):
        if self.scoring not in evaluation.SCORINGS:
            raise ValueError(f"unknown scoring {self.scoring!r}; expected one of {evaluation.SCORINGS}")

    def key(self, inputs: str) -> str:
        """Names the search; all scorings rank the same one."""
        payload = json.dumps([inputs, list(self.segments), list(self.drop), self.n_candidates,
                              self.n_folds, self.seed, self.min_visits, self.max_days, self.rule,
                              evaluation.SCORINGS])
        return hashlib.sha256(payload.encode()).hexdigest()[:24]


def _fingerprint(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """Paths, sizes and modification times of the input tables."""
    jvm = spark._jvm
    parts = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, n))
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        st = fs.getFileStatus(p)
        size = fs.getContentSummary(p).getLength()
        parts.append(f"{fs.makeQualified(p).toString()}:{size}:{st.getModificationTime()}")
    return "|".join(parts)


@dataclass
class StudyData:
    """Training rows and feature names for one search spec."""
    training: DataFrame
    features: list[str]
    levels: list[str]


def study_data(users: DataFrame, engagement: DataFrame, spec: SearchSpec) -> StudyData:
    levels = feats.category_levels(users, "creation_source")
    names = feats.feature_names(levels)
    seg = segments.segment_engagement(users, engagement, spec.min_visits, spec.max_days,
                                      spec.rule, levels=levels)
    training = segments.training_set(seg, names, spec.segments, spec.drop)
    kept = [c for c in names if c not in spec.drop]
    return StudyData(training, kept, levels)


def stored_search(spark: SparkSession, tables_dir: str, spec: SearchSpec) -> DataFrame:
    """Scores of the search for ``spec`` on the tables in ``tables_dir``, computed once."""
    tables_dir = tables_dir.rstrip("/")
    inputs = _fingerprint(spark, tables_dir, ("users", "engagement", "param_space"))
    path = f"{shared_dir(spark)}/adoptscope/search/{spec.key(inputs)}"
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/scores/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        users, engagement = tables.users(spark, tables_dir), tables.engagement(spark, tables_dir)
        data = study_data(users, engagement, spec)
        cands = search.sample_candidates(tables.param_space(spark, tables_dir), spec.n_candidates,
                                         spec.seed)
        scores = search.cross_validate(spark, data.training, data.features, cands, spec.n_folds,
                                       spec.seed)
        search.draw_candidates(tables.param_space(spark, tables_dir), spec.n_candidates, spec.seed).write.mode("overwrite").parquet(f"{path}/candidates")
        scores.write.mode("overwrite").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def stored_candidates(spark: SparkSession, tables_dir: str, spec: SearchSpec) -> DataFrame:
    stored_search(spark, tables_dir, spec)
    tables_dir = tables_dir.rstrip("/")
    inputs = _fingerprint(spark, tables_dir, ("users", "engagement", "param_space"))
    return spark.read.parquet(f"{shared_dir(spark)}/adoptscope/search/{spec.key(inputs)}/candidates")


def leaderboard(scores: DataFrame, candidates: DataFrame, scoring: str = "f1") -> DataFrame:
    """top_models with each candidate's settings."""
    top = evaluation.top_models(evaluation.cv_score_summary(scores, scoring))
    return top.join(candidates, "candidate").orderBy("rank")


def best_by_scoring(scores: DataFrame) -> DataFrame:
    """The five best candidates under each of ``SCORINGS``."""
    boards = [evaluation.top_models(evaluation.cv_score_summary(scores, s)).withColumn("scoring", F.lit(s))
              for s in evaluation.SCORINGS]
    return reduce(DataFrame.unionByName, boards).select("scoring", "rank", "candidate", "mean_score", "std_score")


def settings_of(row) -> ForestSettings:
    return ForestSettings(row["max_depth"], row["n_estimators"], row["max_features"],
                          row["min_samples_split"], row["min_samples_leaf"], row["criterion"])


REFIT_SCHEMA = T.StructType([
    T.StructField("candidate", T.IntegerType()), T.StructField("mean_score", T.DoubleType()),
    T.StructField("std_score", T.DoubleType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("n_estimators", T.IntegerType()), T.StructField("max_features", T.StringType()),
    T.StructField("min_samples_split", T.IntegerType()),
    T.StructField("min_samples_leaf", T.IntegerType()), T.StructField("criterion", T.StringType()),
    T.StructField("n_rows", T.LongType())])


def model_path(spark: SparkSession, tables_dir: str, spec: SearchSpec) -> str:
    inputs = _fingerprint(spark, tables_dir.rstrip("/"), ("users", "engagement", "param_space"))
    return f"{shared_dir(spark)}/adoptscope/models/{spec.key(inputs)}/{spec.scoring}"


def best_model_refit(spark: SparkSession, tables_dir: str, spec: SearchSpec) -> DataFrame:
    """Refit the rank-1 setting on every training row and save it with features and levels."""
    scores = stored_search(spark, tables_dir, spec)
    board = leaderboard(scores, stored_candidates(spark, tables_dir, spec), spec.scoring)
    best = board.where(F.col("rank") == 1).first()
    settings = settings_of(best)
    users, engagement = tables.users(spark, tables_dir), tables.engagement(spark, tables_dir)
    data = study_data(users, engagement, spec)
    training = forest.in_fixed_order(data.training).cache()
    try:
        n_rows = training.count()
        model = forest.fit_pipeline(training, data.features, settings, spec.seed + best["candidate"])
    finally:
        training.unpersist()
    forest.save_model(spark, model, model_path(spark, tables_dir, spec), data.features, data.levels,
                      settings, {"scoring": spec.scoring, "candidate": best["candidate"], "mean_score": best["mean_score"],
                                 "std_score": best["std_score"], "n_rows": n_rows})
    row = (best["candidate"], best["mean_score"], best["std_score"], settings.max_depth,
           settings.n_estimators, settings.max_features, settings.min_samples_split,
           settings.min_samples_leaf, settings.criterion, n_rows)
    return spark.createDataFrame([row], REFIT_SCHEMA)


def saved_model(spark: SparkSession, tables_dir: str, spec: SearchSpec):
    """The refitted winner for ``spec``, refitting it first if it was never saved."""
    path = model_path(spark, tables_dir, spec)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/meta/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        best_model_refit(spark, tables_dir, spec)
    return forest.load_model(spark, path)


def feature_importances(spark: SparkSession, tables_dir: str, spec: SearchSpec) -> DataFrame:
    model, meta = saved_model(spark, tables_dir, spec)
    rows = forest.importances(model, meta["features"])
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.desc("importance"), "feature")


def report_lines(board_rows, importance_rows, metric: str = "f1") -> list[str]:
    """The text report: five best settings with mean and spread of the score, then importances."""
    lines = []
    for r in board_rows:
        params = {k: r[k] for k in ("max_depth", "n_estimators", "max_features",
                                    "min_samples_split", "min_samples_leaf", "criterion")}
        lines += [f"Model with rank: {r['rank']} ",
                  f"Mean {metric} score: {r['mean_score']:.3f} (std: {r['std_score']:.3f}) ",
                  f"Parameters: {params} ", ""]
    lines += ["Feature Importances: ", ""]
    lines += [f"{r['feature']}: {r['importance']}" for r in importance_rows]
    return lines


def search_report(spark: SparkSession, tables_dir: str, spec: SearchSpec, out_dir: str) -> DataFrame:
    """Write the report text, leaderboard and importances under ``out_dir``; return the lines."""
    board = leaderboard(stored_search(spark, tables_dir, spec),
                        stored_candidates(spark, tables_dir, spec), spec.scoring)
    imps = feature_importances(spark, tables_dir, spec)
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    imps.write.mode("overwrite").parquet(f"{out_dir}/importances")
    lines = report_lines(board.collect(), imps.collect(), spec.scoring)
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, line string")
    df.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")
    return df


def predict_adoption(spark: SparkSession, tables_dir: str, spec: SearchSpec) -> DataFrame:
    """Probability of adoption and predicted label for every account, with the saved model."""
    model, meta = saved_model(spark, tables_dir, spec)
    users, engagement = tables.users(spark, tables_dir), tables.engagement(spark, tables_dir)
    rows = feats.user_features(users, engagement, meta["levels"]).select("user_id", *meta["features"])
    out = forest.scored(model, rows)
    return out.select("user_id", "probability", "prediction")
