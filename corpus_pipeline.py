"""From raw documents to a training mix: five stages, each kept as a table.

``run`` writes each stage's result to the shared folder and reads it back for the next, so
a stage works only on what the one before has kept, and a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptscope.llm import decontamination, line_dedup, mixing, near_duplicates, quality_model
from adoptscope.llm.texts import read_table, saved

GOOD_ENOUGH = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for bad.

    Null and empty texts are scored like any other; repeated rows share one fate.
    """
    described = saved(quality_model.describe(docs), "text-statistics")
    model = quality_model.fit(described, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(quality_model.features("text")) >= GOOD_ENOUGH)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; keep every document.

    Null texts stay null, and a text that is nothing but repeats becomes empty.
    """
    return line_dedup.remove_repeated_lines(docs, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies; texts without words are one group."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their weights, as shards of text blocks; texts without words are in none."""
    return mixing.mix_texts(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
