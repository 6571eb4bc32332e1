"""The text jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Each takes ``(spark, tables_dir)`` and returns a row per document or finding. Texts that a
job cleans are left out here; the operators return them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptscope.llm import (byte_dedup, decontamination, lexical_search, line_dedup, mixing, near_duplicates, passage_dedup,
                            personal_data, quality_model, quality_rules, token_counts,
                            token_files)
from adoptscope.llm.texts import read_table
from adoptscope.session import new_work_dir


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near-copies of each other."""
    return near_duplicates.simhash_groups(read_table(spark, tables_dir, "documents"))


def mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.words_taken(read_table(spark, tables_dir, "documents"))


def lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has too."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice."""
    return byte_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents")).drop("kept")


def token_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled as good."""
    return quality_model.score_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_contaminated(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents name emails, IP addresses, cards and phone numbers."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that came earlier."""
    return passage_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the figures they rest on."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def token_files_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token ids for training and report, from the files, where each document lies."""
    folder = new_work_dir(spark, "token-ids")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_ids(read_table(spark, tables_dir, "documents"), vocabulary, folder)
    n_tokens = F.length("ids") / token_files.PLANES
    return token_files.read_documents(spark, folder).select(
        "doc_id", "start", n_tokens.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that best match each benchmark item by their words."""
    index = lexical_search.build_index(read_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, read_table(spark, tables_dir, "benchmark"))
