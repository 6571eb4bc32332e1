"""Class-weighted random forests on MLlib: settings, fitting, scoring, saving and loading.

Search settings use the study's names (``max_depth``, ``n_estimators``,
``max_features``, ``min_samples_split``, ``min_samples_leaf``, ``criterion``)
and map onto MLlib as follows:

* ``max_depth`` None (unlimited) -> ``maxDepth`` 30, MLlib's largest depth;
* ``max_features`` 'sqrt' / 'log2' -> that many features per split, rounded
  down (MLlib's own 'sqrt' and 'log2' round up);
* MLlib has no minimum split size, so ``minInstancesPerNode`` is
  max(min_samples_leaf, ceil(min_samples_split / 2)): a node that can be split
  into two children of that size has at least min_samples_split rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptscope.modeling.evaluation import weight_expression

MLLIB_MAX_DEPTH = 30
# Small training sets stay in one task per fit.
ROWS_PER_PARTITION = 200_000
DEFAULT_SEED = 20160214


@dataclass(frozen=True)
class ForestSettings:
    """One point of the search space, in the study's terms."""
    max_depth: int | None = None
    n_estimators: int = 33
    max_features: str = "sqrt"
    min_samples_split: int = 9
    min_samples_leaf: int = 2
    criterion: str = "entropy"

    def features_per_split(self, n_features: int) -> int:
        if self.max_features == "sqrt":
            return max(1, math.isqrt(n_features))
        if self.max_features == "log2":
            return max(1, int(math.floor(math.log2(n_features))))
        if self.max_features in ("all", "none", "None"):
            return n_features
        return max(1, min(n_features, int(self.max_features)))

    def min_rows_per_node(self) -> int:
        return max(self.min_samples_leaf, math.ceil(self.min_samples_split / 2))

    def as_params(self) -> dict:
        return asdict(self)


def classifier(settings: ForestSettings, n_features: int, seed: int = DEFAULT_SEED,
               features_col: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features_col, labelCol="label", weightCol="weight",
        numTrees=settings.n_estimators,
        maxDepth=MLLIB_MAX_DEPTH if settings.max_depth is None else settings.max_depth,
        featureSubsetStrategy=str(settings.features_per_split(n_features)),
        minInstancesPerNode=settings.min_rows_per_node(),
        impurity=settings.criterion, seed=seed,
        # Rows remember the node they are in, instead of going down every tree again for each level.
        cacheNodeIds=True, checkpointInterval=-1)


def label_counts(training: DataFrame) -> dict[int, int]:
    """Rows per label value (a tiny aggregate: one row per class)."""
    return {int(r["label"]): int(r["n"]) for r in
            training.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def weighted(training: DataFrame, counts: dict[int, int] | None = None) -> DataFrame:
    """Training rows with their balanced class weight, computed on these rows."""
    counts = label_counts(training) if counts is None else counts
    return training.withColumn("weight", weight_expression(counts))


def binary_label(df: DataFrame) -> DataFrame:
    """Declare the label as a two-class nominal column, so a single-class sample still fits two classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return df.withColumn("label", F.col("label").cast("double").alias("label", metadata=meta))


def in_fixed_order(training: DataFrame) -> DataFrame:
    """The rows in partitions that depend on the rows alone.

    MLlib samples rows partition by partition, so without this a fit would change with the
    session's shuffle settings.
    """
    parts = max(1, math.ceil(training.count() / ROWS_PER_PARTITION))
    return training.repartition(parts, "user_id").sortWithinPartitions("user_id")


def fit_pipeline(training: DataFrame, feature_columns: Sequence[str], settings: ForestSettings,
                 seed: int = DEFAULT_SEED) -> PipelineModel:
    """Assemble the features and fit a class-weighted forest on ``training`` (user_id, label, ...)."""
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features",
                                handleInvalid="keep")
    pipeline = Pipeline(stages=[assembler, classifier(settings, len(feature_columns), seed)])
    return pipeline.fit(binary_label(weighted(training)))


def jvm_forest(training: DataFrame, n_features: int, settings: ForestSettings,
               seed: int = DEFAULT_SEED, counts: dict[int, int] | None = None):
    """Fit on rows that already carry a ``features`` vector (the search's cached rows).

    Returns the forest on the JVM side: wrapping a model of many trees in Python takes
    longer than fitting it to a small table.
    """
    return classifier(settings, n_features, seed)._fit_java(weighted(training, counts))


def scored(model, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` = probability > 0.5."""
    p1 = vector_to_array(F.col("probability"))[1]
    out = model.transform(rows)
    return (out.withColumn("_p1", p1).drop("probability", "rawPrediction", "prediction")
            .withColumnRenamed("_p1", "probability")
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def importances(model: PipelineModel, feature_columns: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importances with names, descending (ties by name)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return sorted(zip(feature_columns, values), key=lambda x: (-x[1], x[0]))


def save_model(spark: SparkSession, model: PipelineModel, path: str, feature_columns: Sequence[str],
               levels: Sequence[str], settings: ForestSettings, extra: dict | None = None) -> None:
    """Save the fitted pipeline with the feature names, category levels and settings it used."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = {"features": list(feature_columns), "levels": list(levels),
            "settings": settings.as_params(), **(extra or {})}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The saved pipeline and its metadata (features, levels, settings)."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return PipelineModel.load(f"{path}/pipeline"), meta
