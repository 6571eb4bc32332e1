"""Folds, weights, scores, the candidate sampler and the forest search."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from adoptscope.modeling import evaluation, forest
from adoptscope.operators import features, segments
from adoptscope.sources import tables


@pytest.fixture(scope="module")
def training(spark, data_root):
    d = f"{data_root}/sf0.01"
    u, e = tables.users(spark, d), tables.engagement(spark, d)
    levels = features.category_levels(u, "creation_source")
    names = features.feature_names(levels)
    seg = segments.segment_engagement(u, e, levels=levels)
    return segments.training_set(seg, names).cache(), names, seg


def test_f1_and_class_weight_examples(spark):
    rows = [(1, 1)] + [(1, 0)] + [(0, 1)] + [(0, 0)] * 7   # (prediction, label), made up
    df = spark.createDataFrame([(i, p, y) for i, (p, y) in enumerate(rows)], "user_id long, p int, label int")
    r = evaluation.with_scores(df.agg(*evaluation.confusion_sums(F.col("label"), F.col("p")))).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"], r["f1"]) == (1, 1, 1, 7, 0.5)
    w = {r["label"]: r["weight"] for r in evaluation.class_weights(
        spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "user_id long, label int")).collect()}
    assert w == {1: 2.5, 0: 0.625}


def test_f1_is_zero_without_positives(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 0, 0)], "user_id long, p int, label int")
    r = evaluation.with_scores(df.agg(*evaluation.confusion_sums(F.col("label"), F.col("p")))).first()
    assert r["f1"] == 0.0


def test_folds_partition_the_accounts(spark, training):
    tr, _, _ = training
    folds = evaluation.group_kfold(tr)
    assert folds.count() == tr.count() == folds.select("user_id").distinct().count()
    assert {r["fold"] for r in folds.select("fold").distinct().collect()} <= set(range(5))


def test_settings_mapping():
    s = forest.ForestSettings(max_depth=None, max_features="sqrt", min_samples_split=9, min_samples_leaf=2)
    assert s.features_per_split(11) == 3 and s.features_per_split(8) == 2
    assert forest.ForestSettings(max_features="log2").features_per_split(8) == 3
    assert s.min_rows_per_node() == 5
    assert forest.classifier(s, 11).getMaxDepth() == 30


def test_engineered_features_carry_the_model(spark, training):
    tr, names, _ = training
    model = forest.fit_pipeline(tr, names, forest.ForestSettings(max_depth=5), forest.DEFAULT_SEED)
    imps = forest.importances(model, names)
    assert abs(sum(v for _, v in imps) - 1.0) < 1e-6
    assert {imps[0][0], imps[1][0]} <= {"n_visits", "intersession_mu", "usage_tenure"}
    out = forest.scored(model, tr)
    assert out.where("probability < 0 or probability > 1").count() == 0
    assert out.where("prediction != cast(probability > 0.5 as int)").count() == 0


def test_segments_and_drop_change_the_training_set(spark, training):
    tr, names, seg = training
    subset = segments.training_set(seg, names, ["adopted", "sporadic"])
    assert subset.count() == seg.where("user_segment in ('adopted', 'sporadic')").count() < tr.count()
    ablated = segments.training_set(seg, names, drop=["n_visits", "intersession_mu", "usage_tenure"])
    assert len(ablated.columns) == 2 + 8
    with pytest.raises(ValueError):
        segments.training_set(seg, names, drop=["not_a_feature"])


def test_fits_remember_each_rows_node_and_grow_the_same_trees(spark):
    rows = spark.range(400).selectExpr("id as user_id", "id * 7 % 31 as a", "id * 11 % 17 as b",
                                       "cast(id * 7 % 31 > id * 11 % 17 as int) as label")
    data = forest.weighted(forest.binary_label(VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)))
    trees = forest.classifier(forest.ForestSettings(n_estimators=5), 2)
    assert trees.getCacheNodeIds()
    found = [trees.copy({trees.cacheNodeIds: cached}).fit(data).toDebugString.split("\n", 1)[1] for cached in (True, False)]
    assert found[0] == found[1]
