"""The model study end to end on a small search, and the forest jobs on their own."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from adoptscope.modeling import forest, study
from adoptscope.operators import features
from adoptscope.plans import jobs
from adoptscope.sources import tables

SPEC = study.SearchSpec(n_candidates=4, n_folds=3)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_search_scores_every_candidate_and_fold(spark, small):
    scores = study.stored_search(spark, small, SPEC).collect()
    assert {(r.candidate, r.fold) for r in scores} == {(c, f) for c in range(1, 5) for f in range(3)}


def test_refit_report_and_importances_agree(spark, small, tmp_dir):
    best = study.best_model_refit(spark, small, SPEC).first()
    board = study.leaderboard(study.stored_search(spark, small, SPEC), study.stored_candidates(spark, small, SPEC))
    top = board.where("rank = 1").first()
    assert (best.candidate, best.mean_score, best.n_estimators) == (top.candidate, top.mean_score, top.n_estimators)
    importances = study.feature_importances(spark, small, SPEC).collect()
    assert [r.importance for r in importances] == sorted((r.importance for r in importances), reverse=True)
    assert sum(r.importance for r in importances) == pytest.approx(1)
    lines = [r.line for r in study.search_report(spark, small, SPEC, tmp_dir).orderBy("line_no").collect()]
    assert lines[0] == "Model with rank: 1 " and lines[-1].startswith(importances[-1].feature)
    assert [r.value for r in spark.read.text(f"{tmp_dir}/report").collect()] == lines


def test_every_account_is_scored(spark, small):
    found = study.predict_adoption(spark, small, SPEC)
    users = tables.users(spark, small)
    assert found.count() == found.select("user_id").distinct().count() == users.count()
    assert found.where("not probability between 0 and 1 or prediction != int(probability > 0.5)").count() == 0


def test_a_source_the_model_never_saw_is_scored(spark, small):
    model, meta = study.saved_model(spark, small, SPEC)
    users = tables.users(spark, small).withColumn("creation_source", F.lit("BRAND_NEW"))
    rows = features.user_features(users, tables.engagement(spark, small), meta["levels"])
    assert forest.scored(model, rows).where("probability is null").count() == 0


def test_other_cohorts_and_features_are_searched(spark, small):
    for spec in (study.SearchSpec(n_candidates=2, n_folds=2, drop=jobs.ABLATED),
                 study.SearchSpec(n_candidates=2, n_folds=2, segments=("adopted", "sporadic"))):
        data = study.study_data(tables.users(spark, small), tables.engagement(spark, small), spec)
        scores = study.stored_search(spark, small, spec).where("candidate = 1")
        assert scores.agg(F.sum("n")).first()[0] == data.training.count()
        assert not set(spec.drop) & set(data.features)


def test_forest_fit_is_kept_and_does_not_depend_on_shuffle_settings(spark, small):
    found = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(sorted(jobs.random_forest_fit(spark, small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[0] == found[1]
    path = jobs.random_forest_fit(spark, small).inputFiles()[0].rsplit("/scores/")[0]
    _, meta = forest.load_model(spark, f"{path}/model")
    assert "n_visits" in meta["features"] and len(meta["features"]) == 11


def _own(model, rows):
    scored = DataFrame(model.setLeafCol("").transform(rows._jdf), rows.sparkSession)
    return {r[0]: r[1] for r in scored.select("user_id", vector_to_array("probability")[1]).collect()}
