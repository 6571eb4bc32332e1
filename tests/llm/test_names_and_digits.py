"""Rows that once made a job fail; all texts are made up."""

import random
import re
from collections import Counter

from adoptscope.llm import line_dedup, personal_data, quality_rules
from rows import corpus, documents


def test_numbers_of_thousands_of_digits_are_no_addresses():
    text = "1.1.1." + "0" * 5000 + " 1.2.3." + "9" * 5000 + " 10.0.0.007"
    found = [text[start:end] for kind, start, end in personal_data.identifiers(text) if kind == 1]
    assert sorted(found) == ["1.1.1." + "0" * 5000, "10.0.0.007"]


def test_columns_named_like_the_counts(spark):
    docs = spark.createDataFrame([(1, "a b\n" * 30, "own", 5)], "doc_id long, text string, n_lines string, n_removed_lines long")
    counted = line_dedup.remove_repeated_lines(docs)
    assert sorted(counted.columns) == ["doc_id", "n_lines", "n_removed_lines", "text"]
    assert counted.first().n_lines == 31
    own = line_dedup.remove_repeated_lines(docs, counts=False)
    assert own.columns == docs.columns and own.first().n_lines == "own"


def test_rule_figures_equal_plain_counts(spark):
    texts = corpus(7) + ["# * <b>\nx x x x\n\nx x x x", " ".join(random.Random(1).choices("abcdefghijkl", k=80))]
    for row in quality_rules.judge_documents(documents(spark, texts)).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == \
            (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)
