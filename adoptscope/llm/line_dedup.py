"""Removal of runs of lines that a corpus has had before, in built-in functions only.

Of every few consecutive lines the one with the least hash is a fingerprint (winnowing), so
two equal runs are sure to share one. Shorter runs that still hold much text are
fingerprints as a whole, and so are single notices, which only count where the corpus is full of them. Fingerprints that occur once are done with. Around the others the
runs are extended both ways and compared whole; all but the first occurrence of a run go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BLANK = (1 << 63) - 1  # never the least hash of lines that hold something


def line_hashes(docs: DataFrame) -> DataFrame:
    """Per row its key, ``doc_id``, a hash for each line (blank ones last of all), and the lines' characters and words."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.xxhash64("doc_id", text).alias("row"), "doc_id",
        F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) == "", F.lit(BLANK))
                    .otherwise(F.xxhash64(line))).alias("lines"),
        F.transform(F.split(text, "\n"), F.length).alias("lengths"),
        F.transform(F.split(text, "\n"), lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("words"))


def short_runs(lines: int, run_words: int, long_line: int, notice_copies: int) -> str:
    """Runs of so few ``lines`` that count for their text; they start and end with a line that holds something."""
    much = f"aggregate(slice(words, i, {lines}), 0, (sum, n) -> sum + n) >= {run_words}"
    enough, least = much, "2"
    if lines == 1:
        enough, least = f"({much} or lengths[i - 1] >= {long_line})", f"if({much}, 2, {notice_copies})"
    return f"""if(size(lines) >= {lines}, transform(filter(sequence(1, size(lines) - {lines - 1}), i ->
        lines[i - 1] != {BLANK} and lines[i + {lines - 2}] != {BLANK} and {enough}),
        i -> struct(xxhash64(slice(lines, i, {lines})) as print, i as first, {lines} as span, {lines} as run,
                    {least} as least)), array())"""


def fingerprints(hashed: DataFrame, run_lines: int, run_words: int, long_line: int, notice_copies: int) -> DataFrame:
    """Winnowed lines with the lines around them, and the runs that are shorter; ``least`` copies make a repeat."""
    windows = f"""if(size(lines) >= {run_lines}, transform(array_distinct(transform(sequence(1, size(lines) - {run_lines - 1}), i ->
        array_min(transform(slice(lines, i, {run_lines}), (line, k) -> struct(line as print, i + k as at))))),
        x -> struct(x.print as print, greatest(1, x.at - {run_lines - 1}) as first,
                    least(x.at, {run_lines}) + {run_lines - 1} as span, {run_lines} as run, 2 as least)), array())"""
    shorter = [short_runs(n, run_words, long_line, notice_copies) for n in range(1, max(2, run_lines))]
    return (hashed.withColumn("chosen", F.explode(F.expr(f"concat({', '.join([windows, *shorter])})")))
            .where(F.col("chosen.print") != BLANK)
            .selectExpr("row", "doc_id", "chosen.print", "chosen.run", "chosen.first", "chosen.least",
                        "slice(lines, chosen.first, chosen.span) as around"))


def later_runs(docs: DataFrame, run_lines: int, run_words: int, long_line: int, notice_copies: int) -> DataFrame:
    """``row`` and ``removed``: the places (from 1) of its lines in runs that also start earlier."""
    prints = fingerprints(line_hashes(docs), run_lines, run_words, long_line, notice_copies)
    common = (prints.groupBy("print", "run").agg(F.count("*").alias("n"), F.min("least").alias("least"))
              .where("n >= least").select("print", "run"))
    runs = (prints.join(common, ["print", "run"], "left_semi")
            .withColumn("k", F.explode(F.expr("sequence(1, size(around) - run + 1)")))
            .selectExpr("row", "doc_id", "run", "cast(first + k - 1 as int) as start",
                        "xxhash64(slice(around, k, run)) as name", "hash(slice(around, k, run)) as name2")
            .distinct())
    place = F.struct(F.col("doc_id"), F.col("row"), F.col("start"))
    first = runs.groupBy("name", "name2", "run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (runs.join(first, ["name", "name2", "run"]).where(place != F.col("first"))
            .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(
                F.expr("sequence(start, start + run - 1)")))).alias("removed")))


def remove_repeated_lines(docs: DataFrame, run_lines: int = 3, long_line: int = 20,
                          run_words: int = 20, notice_copies: int = 20, counts: bool = True) -> DataFrame:
    """The documents, all columns kept, less the lines of runs that start earlier too.

    A run is ``run_lines`` consecutive lines or fewer that have ``run_words`` words together;
    longer repeats are made of several. A single shorter line of at least ``long_line``
    characters counts where the corpus has it ``notice_copies`` times or more, as it has "All
    rights reserved."; a heading that two documents share stays. Earlier means in a document with a
    smaller doc_id (null before all), or further up in the same one. With ``counts``, two columns
    are added, ``n_lines`` and ``n_removed_lines``, in place of any of these names. ``n_chars``, where it is there, is brought up to
    date. Blank lines are all alike and alone are no run. A null text stays null; rows equal in both doc_id
    and text are one document and fare alike.
    """
    runs = later_runs(docs, run_lines, run_words, long_line, notice_copies)
    text = F.coalesce("doc.text", F.lit(""))
    cut = (docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row"))
           .join(runs, "row", "left").withColumn("lines", F.split(text, "\n")))
    kept = F.expr("""if(removed is null, doc.text, array_join(transform(
        array_except(sequence(1, size(lines)), removed), i -> lines[i - 1]), '\n'))""")
    changed = {"text": kept, "n_chars": F.when(F.col("removed").isNull(), F.col("doc.n_chars"))
               .otherwise(F.length(kept).cast("long"))} if "n_chars" in docs.columns else {"text": kept}
    counted = {"n_lines": F.size("lines"), "n_removed_lines": F.coalesce(F.size("removed"), F.lit(0))} if counts else {}
    return cut.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c not in counted),
                      *(count.alias(name) for name, count in counted.items()))
