"""Exact search for windows of consecutive symbols that a corpus repeats.

A symbol is a byte or a word, a window is ``length`` of them in one document. Listing every
window would need a row for each byte of the corpus, so windows are first put under
anchors: of the shorter pieces inside a window, the one with the least hash. Equal windows
have equal anchors, and one anchor serves a stretch of neighbouring windows.

1. Anchors whose piece occurs once in the corpus are dropped, and their windows with them.
2. The rest are compared together with all that their stretch of windows covers (their
   path). Anchors that agree in it have every window in common.
3. Where a piece has several paths, one of each goes on with its symbols, and the windows
   are compared one by one. If there are too many paths for one task, their windows are
   counted by hash over all tasks.

Each step is an aggregate or a join over what the step before has left. Hashes have 64
bits; paths are told apart by those of piece and path together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.texts import saved, texts

CHUNK = 1 << 18  # symbols worked on at once
PATHS_IN_TASK = 20_000  # of one piece
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.r_[np.uint64(1), np.full(2 * CHUNK, BASE, np.uint64)])
INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(2 * CHUNK, pow(BASE, -1, 1 << 64), np.uint64)])

Symbols = Callable[[bytes], np.ndarray]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def sums(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any piece follows at once."""
    return np.r_[np.uint64(0), np.cumsum(mixed(symbols + np.uint64(BASE)) * POWERS[:len(symbols)])]


def hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((running[ends] - running[starts]) * INVERSES[starts])


def anchors(symbols: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of windows with one anchor: first window, windows, piece hash, path hash."""
    spread = 3 * length // 5  # places an anchor can have in its window
    piece = length - spread + 1
    for offset in range(0, len(symbols) - length + 1, CHUNK):
        running = sums(symbols[offset:offset + CHUNK + length - 1])
        at = np.arange(len(running) - piece)
        names = hashes(running, at, at + piece)
        least, width = names & np.uint64(~(2 * CHUNK - 1) % (1 << 64)) | at.astype(np.uint64), 1
        while 2 * width <= spread:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(least) - (spread - width)], least[spread - width:])
        chosen = (least & np.uint64(2 * CHUNK - 1)).astype(np.int64)
        first = np.r_[0, np.flatnonzero(np.diff(chosen)) + 1]
        count = np.diff(np.r_[first, len(chosen)])
        anchor = chosen[first]
        path = mixed(hashes(running, first, first + count - 1 + length)
                     + (anchor - first).astype(np.uint64) * np.uint64(BASE))
        yield first + offset, count, names[anchor], path


def anchor_rows(symbols_of: Symbols, length: int, whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, rows = [], []
            for i, text in enumerate(batch.column("text")):
                for part in anchors(symbols_of(text.as_py()), length):
                    parts.append(part)
                    rows.append(np.full(len(part[0]), i))
            if not parts:
                continue
            start, count, piece, path = map(np.concatenate, zip(*parts))
            columns = {"piece": pa.array(piece.view(np.int64))}
            if whole:
                row = pa.array(np.concatenate(rows))
                columns |= {"path": pa.array(path.view(np.int64)), "row": batch.column("row").take(row),
                            "doc_id": batch.column("doc_id").take(row), "start": pa.array(start),
                            "windows": pa.array(count.astype(np.int32))}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def path_rows(symbols_of: Symbols, length: int, symbol_bytes: int):
    """The symbols under each chosen stretch of windows."""
    kind = pa.schema([("piece", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()), ("start", pa.int64()),
                      ("members", pa.int64()), ("symbols", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, paths in zip(*(batch.column(name) for name in ("text", "row", "paths"))):
                symbols, rows = symbols_of(text.as_py()).astype(f"u{symbol_bytes}"), []
                for p in paths.as_py():
                    cut = symbols[p["start"]:p["start"] + p["windows"] - 1 + length]
                    rows.append({"piece": p["piece"], "doc_id": p["doc_id"], "row": row.as_py(),
                                 "start": p["start"], "members": p["members"], "symbols": cut.tobytes()})
                yield pa.RecordBatch.from_pylist(rows, kind)
    return run


def window_rows(symbols_of: Symbols, length: int):
    """Each window of the chosen stretches by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, paths in zip(*(batch.column(name) for name in ("text", "row", "paths"))):
                symbols = symbols_of(text.as_py())
                for p in paths.as_py():
                    at = np.arange(p["windows"])
                    running = sums(symbols[p["start"]:p["start"] + p["windows"] - 1 + length])
                    names = hashes(running, at, at + length) ^ mixed(np.array([p["piece"]]).view(np.uint64))
                    same = {name: np.full(len(at), value) for name, value in
                            (("doc_id", p["doc_id"]), ("row", row.as_py()), ("members", p["members"]))}
                    yield pa.RecordBatch.from_pydict({"name": names.view(np.int64), "start": p["start"] + at, **same})
    return run


def shared_windows(length: int, keep_first: bool, symbol_bytes: int):
    """Repeated windows among the paths of each piece; rows come sorted by piece."""
    def compare(paths: pa.Table) -> Iterator[pa.RecordBatch]:
        piece, doc, row, start, members = (
            paths.column(name).to_numpy() for name in ("piece", "doc_id", "row", "start", "members"))
        symbols = np.frombuffer(b"".join(paths.column("symbols").to_pylist()),
                                f"u{symbol_bytes}").astype(np.uint64)
        sizes = np.array([len(s) for s in paths.column("symbols").to_pylist()]) // symbol_bytes
        ends = np.cumsum(sizes)
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(sizes)), windows)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = np.repeat(ends - sizes, windows) + within
        names = np.empty(len(at), np.uint64)
        for low in range(0, len(symbols), CHUNK):  # windows lie in the chunk that they start in
            inside = slice(*np.searchsorted(at, (low, low + CHUNK)))
            running = sums(symbols[low:low + CHUNK + length])
            names[inside] = hashes(running, at[inside] - low, at[inside] - low + length)
        names ^= mixed(piece.view(np.uint64))[owner]
        place = start[owner] + within
        order = np.lexsort((place, row[owner], doc[owner], names))
        names, owner, place = names[order], owner[order], place[order]
        fresh = np.r_[True, names[1:] != names[:-1]][:len(names)]
        group = np.cumsum(fresh) - 1
        if keep_first:
            repeated = ~fresh
        else:
            repeated = np.bincount(group, members[owner])[group] > 1 if len(group) else fresh
        order = np.lexsort((place[repeated], owner[repeated]))
        owner, place = owner[repeated][order], place[repeated][order]
        if len(owner):  # neighbouring windows of a document make one row
            first = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(place) != 1)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[owner[first]]), pa.array(place[first]),
                 pa.array(np.diff(np.r_[first, len(owner)]))], ["row", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch.column("piece").to_numpy()
            if held and key[0] != held[-1].column("piece")[-1].as_py():
                yield from compare(pa.Table.from_batches(held))
                held = []
            ended = np.flatnonzero(key != key[-1])  # the last piece may go on in the next batch
            if len(ended):
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, ended[-1] + 1)]))
                held, batch = [], batch.slice(ended[-1] + 1)
            held.append(batch)
        if held:
            yield from compare(pa.Table.from_batches(held))
    return run


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Texts as bytes, with a key made of id and text, so that ids may repeat or be missing."""
    whole = texts(docs)
    return whole.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))


def repeated_windows(keyed: DataFrame, symbols_of: Symbols, length: int, keep_first: bool,
                     symbol_bytes: int) -> DataFrame:
    """Runs of windows that occur elsewhere: ``row``, ``start`` of the first, number of ``windows``.

    With ``keep_first``, the first occurrence of a window (smallest doc_id, null before
    all, then start) is not listed. ``keyed`` is what ``keyed_texts`` gives.
    """
    pieces = keyed.select("text").mapInArrow(anchor_rows(symbols_of, length, False), "piece long")
    common = pieces.groupBy("piece").count().where("count > 1").select("piece")
    found = saved(
        keyed.select("row", F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), "text")
        .mapInArrow(anchor_rows(symbols_of, length, True),
                    "piece long, path long, row long, doc_id long, start long, windows int")
        .join(common, "piece", "left_semi"), "repeated-pieces")

    paths = saved(found.groupBy("piece", "path").agg(
        F.count("*").alias("members"), F.min(F.struct("doc_id", "row", "start", "windows")).alias("first")), "paths")
    place = F.struct("doc_id", "row", "start", "windows")
    whole = (found.join(paths.where("members > 1"), ["piece", "path"])
             .where(place != F.col("first") if keep_first else F.lit(True))
             .select("row", "start", F.col("windows").cast("long").alias("windows")))

    branching = saved(paths.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1"), "branching-pieces")
    few, many = branching.where(F.col("n") <= PATHS_IN_TASK), branching.where(F.col("n") > PATHS_IN_TASK)

    def texts_with_paths(pieces: DataFrame) -> DataFrame:
        chosen = (paths.join(pieces, "piece", "left_semi")
                  .groupBy(F.col("first.row").alias("row"))
                  .agg(F.collect_list(F.struct("piece", "members", "first.doc_id", "first.start", "first.windows"))
                       .alias("paths")))
        return keyed.select("row", "text").join(chosen, "row")

    single = (texts_with_paths(few)
              .mapInArrow(path_rows(symbols_of, length, symbol_bytes),
                          "piece long, doc_id long, row long, start long, members long, symbols binary")
              .repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(shared_windows(length, keep_first, symbol_bytes), "row long, start long, windows long"))
    found_windows = whole.union(single)
    if not many.isEmpty():
        found_windows = found_windows.union(counted_windows(saved(texts_with_paths(many).mapInArrow(
            window_rows(symbols_of, length), "name long, start long, doc_id long, row long, members long"),
            "crowded-windows"), keep_first))
    return found_windows


def counted_windows(windows: DataFrame, keep_first: bool) -> DataFrame:
    """The windows whose hash occurs elsewhere, less the first of each with ``keep_first``."""
    place = F.struct("doc_id", "row", "start")
    if keep_first:
        repeated = windows.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    else:
        repeated = windows.groupBy("name").agg(F.sum("members").alias("n"))
    return (windows.join(repeated.where("n > 1"), "name").where(place != F.col("first") if keep_first else F.lit(True))
            .select("row", "start", F.lit(1).cast("long").alias("windows")))


def with_removals(keyed: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``removals``: the runs of repeated windows in each document."""
    runs = windows.groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("removals"))
    return keyed.select("row", "doc_id", "text").join(runs, "row", "left").drop("row")


def covered(removals: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal spans of symbols under the windows, as (start, end)."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["windows"] - 1 + length) for r in removals or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
