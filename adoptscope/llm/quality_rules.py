"""Rule-based quality filter run as a short-circuit cascade.

Every rule gives the same verdict whatever the order; a document is kept if it breaks
none. On a sample the rules are timed and their rejections counted, and the rules that
reject most per second go first, so that most bad documents never reach the dear ones.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.texts import texts, words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


class TextFigures:
    """Figures of one text, each worked out when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_chars(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of three words that the text has twice or more."""
        triples = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(triples)) == len(triples):
            return 0
        times, covered, total = Counter(triples), 0, 0
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                total += i + 3 - max(covered, i)
                covered = i + 3
        return total

    @cached_property
    def upper_share(self) -> float:
        upper = sum(map(str.isupper, self.text))
        return upper / max(1, self.word_chars)


Rule = Callable[[TextFigures], bool]

#: Each tells whether a text breaks it.
RULES: dict[str, Rule] = {
    "too few words": lambda t: t.n_words < 50,
    "repeated phrases": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "symbols in place of prose": lambda t: 10 * t.n_symbols > 3 * t.n_words,
    "repeated lines": lambda t: 10 * t.dup_line_chars > 3 * len(t.text),
    "odd word lengths": lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words,
    "mostly capitals": lambda t: t.upper_share > 0.4,
}
BASE_RULES = ("too few words", "repeated phrases")
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def trial(docs: DataFrame, rules: dict[str, Rule], sample_size: int) -> list:
    """Seconds spent and texts rejected by each rule on a random sample of about ``sample_size`` texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                for name, rule in rules.items():
                    figures = TextFigures(text)  # anew, so each rule bears what it costs beyond the reported figures
                    for figure in FIGURES:
                        getattr(figures, figure)
                    start = time.perf_counter()
                    rejected[name] += rule(figures)
                    seconds[name] += time.perf_counter() - start
        yield pa.RecordBatch.from_pylist(
            [{"rule": name, "seconds": float(seconds[name]), "rejected": rejected[name]} for name in rules],
            pa.schema([("rule", pa.string()), ("seconds", pa.float64()), ("rejected", pa.int64())]))

    sample = texts(docs).sample(min(1.0, sample_size / max(1, docs.count())), seed=0).select("text")
    return (sample.mapInArrow(run, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
            .collect())


def best_order(docs: DataFrame, rules: dict[str, Rule], sample_size: int = 500) -> list[str]:
    """The rules' names, most rejections per second first."""
    gain = {row.rule: (row.rejected / max(row.seconds, 1e-9), -row.seconds)
            for row in trial(docs, rules, sample_size)}
    return sorted(rules, key=lambda name: gain.get(name, (0, 0)), reverse=True)


def passes(figures: TextFigures, rules: dict[str, Rule], order: Sequence[str]) -> bool:
    return not any(rules[name](figures) for name in order)


def judge_documents(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_size: int = 500) -> DataFrame:
    """One row per document: its base figures, ``base_failed`` and ``kept``.

    ``base_failed`` tells of the first two rules (under 50 words, or more than half the
    words in repeated phrases); such documents are not put to the other rules. Null and
    empty texts have no words and fail. Repeated rows are judged each for itself.
    """
    order = best_order(docs, {k: v for k, v in rules.items() if k not in BASE_RULES}, sample_size)
    kind = pa.struct([(name, pa.int64()) for name in FIGURES]
                     + [("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def judge(text: str) -> dict:
        t = TextFigures(text)
        failed = not passes(t, RULES, BASE_RULES)
        return {name: getattr(t, name) for name in FIGURES} | {
            "base_failed": failed, "kept": not failed and passes(t, rules, order)}

    @F.arrow_udf("struct<" + ",".join(f"{n}:long" for n in FIGURES) + ",base_failed:boolean,kept:boolean>")
    def judged(column: pa.Array) -> pa.Array:
        return pa.array((judge(text.as_py()) for text in column), kind)

    return texts(docs).select("doc_id", judged("text").alias("judged")).select("doc_id", "judged.*")
