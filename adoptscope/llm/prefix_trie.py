"""The trie of conversation beginnings: which conversations share their first turns, and what that saves.

Conversations are sorted by their turns, so those with a common beginning lie next to each other,
and the number of turns shared with the neighbour before (``shared``) describes the whole trie. A
beginning of ``depth`` turns covers the longest stretch around a conversation in which no ``shared``
falls below ``depth``; both ends are found by binary search over a sparse table of range minima.

The sorted conversations are cut into blocks of bounded size. Each block is one row and is searched
in one task. Stretches that leave a block are continued from what the blocks before and after it
have at their edges; those edges are joined on the driver, which holds a few numbers per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.texts import saved

DIGEST = 16  # bytes that stand for a turn
BLOCK_CONVERSATIONS, BLOCK_TURNS = 100_000, 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").hexdigest()


class RangeMinimum:
    """Least value of any stretch of an array, from the minima of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (half := 1 << len(self.levels) - 1) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of values[first..last], both ends included, for arrays of ends."""
        found = np.empty(len(first), self.levels[0].dtype)
        sizes = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(sizes):
            at = sizes == k
            level = self.levels[k]
            found[at] = np.minimum(level[first[at]], level[last[at] + 1 - (1 << k)])
        return found

    def reach_right(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``start`` are at least ``bound``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            can = at + 1 < len(level)
            can[can] = level[at[can] + 1] >= bound[can]
            at[can] += 1 << k
        return at

    def reach_left(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from which all values after it, up to ``start``, are at least ``bound``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            begin = at + 1 - (1 << k)
            can = begin > 0
            can[can] = self.levels[k][begin[can]] >= bound[can]
            at[can] -= 1 << k
        return at


class Edge(NamedTuple):
    """For 0, 1, 2, ... shared turns: how far a stretch goes on beyond a block, and its least conversation id."""
    end: np.ndarray
    least_id: np.ndarray


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two conversations have in common at their beginning."""
    if a == b:
        return len(a) // DIGEST
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle - 1)
    return low


def _turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, its turns' digests in order as one binary value, and each turn's number of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    placed = turns.select("conv_id", F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    if conversations is not None:
        placed = placed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = placed.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return in_order.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("digests"), F.col("turns.words").alias("words"))


BLOCKS = ("block long, n int, first_turns binary, last_turns binary, conv_id array<long>, shared array<int>, depth array<int>, "
          "words array<int>, head_end array<long>, head_id array<long>, tail_end array<long>, tail_id array<long>")


def _block(number: int, rows: list[tuple]) -> dict:
    """Sorted conversations as one row, with the stretches that start at either edge."""
    ids, sequences, words = zip(*rows)
    ids = np.array(ids, np.int64)
    shared = np.array([0, *map(shared_turns, sequences, sequences[1:])], np.int32)
    depth = np.array([len(turns) for turns in words], np.int32)
    minima, least_ids = RangeMinimum(shared), RangeMinimum(ids)
    from_first, from_last = np.arange(depth[0] + 1), np.arange(depth[-1] + 1)
    head = minima.reach_right(np.zeros(len(from_first), np.int64), from_first)
    tail = minima.reach_left(np.full(len(from_last), len(ids) - 1), from_last)
    return {"block": number, "n": len(ids), "first_turns": sequences[0], "last_turns": sequences[-1], "conv_id": ids, "shared": shared,
            "depth": depth, "words": np.concatenate([*map(np.array, words), []]).astype(np.int32),
            "head_end": head, "head_id": least_ids.least(np.zeros_like(head), head),
            "tail_end": tail, "tail_id": least_ids.least(tail, np.full_like(tail, len(ids) - 1))}


def _blocks(schema: pa.Schema, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_turns, number = [], 0, 0
        for batch in batches:
            for conv_id, digests, words, part in zip(*(column.to_pylist() for column in batch.columns)):
                if not number:
                    number = part << 32
                rows.append((conv_id, digests, words))
                n_turns += len(words)
                if len(rows) >= size or n_turns >= BLOCK_TURNS:
                    yield pa.RecordBatch.from_pylist([_block(number, rows)], schema=schema)
                    rows, n_turns, number = [], 0, number + 1
        if rows:
            yield pa.RecordBatch.from_pylist([_block(number, rows)], schema=schema)
    return run


def _joined_edges(blocks: list) -> list[tuple]:
    """For each block, its first place and what lies before and after it, as far as turns are shared."""
    sizes = np.array([block.n for block in blocks], np.int64)
    first = np.concatenate([[0], sizes.cumsum()])
    shared = [shared_turns(a.last_turns, b.first_turns) for a, b in zip(blocks, blocks[1:])]
    before, after = [None] * len(blocks), [None] * len(blocks)
    for own, steps, way in ((before, range(1, len(blocks)), -1), (after, range(len(blocks) - 2, -1, -1), 1)):
        for i in steps:
            near = blocks[i + way]
            common = shared[min(i, i + way)] + 1
            ends, ids = (near.tail_end, near.tail_id) if way < 0 else (near.head_end, near.head_id)
            end, least = np.array(ends[:common]) + first[i + way], np.array(ids[:common])
            if own[i + way] is not None:  # stretches that cross the whole neighbour go on behind it
                beyond = own[i + way]
                n = min(common, len(beyond.end))
                through = end[:n] == (first[i + way] if way < 0 else first[i + way + 1] - 1)
                end[:n][through] = beyond.end[:n][through]
                least[:n][through] = np.minimum(least[:n], beyond.least_id[:n])[through]
            own[i] = Edge(end, least)
    lists = [[None, None] if edge is None else [edge.end.tolist(), edge.least_id.tolist()] for edge in (*before, *after)]
    return [(block.block, int(at), *lists[i], *lists[i + len(blocks)]) for i, (block, at) in enumerate(zip(blocks, first))]


EDGES = "block long, place long, before_end array<long>, before_id array<long>, after_end array<long>, after_id array<long>"


class Block:
    """A block of sorted conversations with what lies before and after it."""

    def __init__(self, row):
        self.ids, self.shared, self.length, self.words, self.place = row.conv_id, row.shared.copy(), row.depth, row.words, row.place
        self.before = None if row.before_end is None else Edge(row.before_end, row.before_id)
        self.after = None if row.after_end is None else Edge(row.after_end, row.after_id)
        self.shared[0] = -1 if self.before is None else len(self.before.end) - 1
        self.minima, self.least_ids = RangeMinimum(self.shared), RangeMinimum(self.ids)

    def stretches(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the first and last conversation that begin like those at ``at``, and their least id."""
        left, right = self.minima.reach_left(at, depth), self.minima.reach_right(at, depth)
        least = self.least_ids.least(left, right)
        first, last = left + self.place, right + self.place
        for edge, touched, own in ((self.before, left == 0, first), (self.after, right == len(self.ids) - 1, last)):
            if edge is not None:
                beyond = touched & (depth < len(edge.end))
                own[beyond] = edge.end[depth[beyond]]
                least[beyond] = np.minimum(least[beyond], edge.least_id[depth[beyond]])
        return first, last, least


PARTS = ("first long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long")


def _parts(block: Block) -> pd.DataFrame:
    """What a block adds to the beginnings of its conversations, named by ``first`` (a place) and ``depth``.

    Copies of the conversation before them add nothing, except for the last one of a leaf.
    """
    shared, length = block.shared, block.length
    next_shared = np.append(shared[1:], -1 if block.after is None else len(block.after.end) - 1)
    leaf = next_shared < length  # neither a copy nor a continuation follows
    adding = np.flatnonzero(leaf | (length > shared))
    steps = length[adding] + 1
    ends = steps.cumsum()
    at = np.repeat(adding, steps)
    depth = np.arange(len(at)) - np.repeat(ends - steps, steps)
    first, last, least = block.stretches(at, depth)

    new = depth > shared[at]
    turn = np.repeat((length.cumsum() - length)[adding], steps) + depth - 1
    words = np.where(depth > 0, np.append(block.words, 0)[turn], 0).astype(np.int64)
    below = np.append(np.where(new, (last - first) * words, 0)[::-1].cumsum()[::-1], 0)
    return pd.DataFrame({
        "first": first, "depth": depth, "conv_id": least, "parent_conv_id": np.append(0, least)[:-1],
        "n_convs": last - first + 1, "n_children": np.append(new, False)[1:].astype(np.int64),
        "n_leaves": leaf[at].astype(np.int64), "saved_tokens": below[:-1] - np.repeat(below[ends], steps)})


def _members(block: Block) -> pd.DataFrame:
    """The beginning that is each whole conversation."""
    first, _, _ = block.stretches(np.arange(len(block.ids)), block.length.astype(np.int64))
    return pd.DataFrame({"first": first, "depth": block.length, "conv_id": block.ids})


def _each_block(work):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from (work(Block(row)) for row in frame.itertuples())
    return run


def _hash_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each group's comma-joined ids, from sorted rows, without holding a group."""
    current, running = None, None
    for batch in batches:
        done = []
        starts = np.flatnonzero((batch[["first", "depth"]].diff() != 0).any(axis=1)) if len(batch) else []
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            group = (batch["first"].iat[start], batch["depth"].iat[start])
            text = ",".join(map(str, batch["conv_id"].iloc[start:stop].tolist())).encode()
            if group == current:
                running.update(b"," + text)
                continue
            if current:
                done.append((*current, running.hexdigest()))
            current, running = group, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["first", "depth", "ends_sha256"])
    if current:
        yield pd.DataFrame([(*current, running.hexdigest())], columns=["first", "depth", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (its order, nulls first), ``role`` and ``text``; null roles
    and texts count as empty, repeated rows as turns of their own, and rows without a ``conv_id``
    are left out. ``conversations`` may name ids (``conv_id``) that belong although they have no turns.

    * ``conv_id``, ``parent_conv_id``: smallest conversation that begins so, and that begins so
      up to the turn before (null for the empty beginning);
    * ``depth``: its turns; ``n_convs``: conversations that begin so;
    * ``n_children``, ``n_leaves``: distinct continuations by one turn, and distinct whole
      conversations below that nothing continues;
    * ``saved_tokens``: words that need not be read again if every beginning from here on is read once;
    * ``ends_sha256``: hash of the ascending, comma-joined ids of the conversations that end here.

    Without conversations there are no rows. A conversation's turns, at 20 bytes each, are held in one row.
    """
    spark = turns.sparkSession
    order = ["digests", "conv_id"]
    arrow = spark.createDataFrame([], BLOCKS).toArrow().schema
    blocks = saved(_turn_sequences(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", "digests", "words", F.spark_partition_id())
                   .mapInArrow(_blocks(arrow, BLOCK_CONVERSATIONS), BLOCKS), "conversation-blocks")
    edges = _joined_edges(blocks.drop("conv_id", "shared", "depth", "words").orderBy("block").collect())
    placed = (blocks.select("block", "conv_id", "shared", "depth", "words")
              .join(spark.createDataFrame(edges, EDGES), "block"))
    parts = placed.mapInPandas(_each_block(_parts), PARTS).groupBy("first", "depth").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id", "n_convs")),
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))
    members = (placed.mapInPandas(_each_block(_members), "first long, depth long, conv_id long")
               .repartition("first", "depth").sortWithinPartitions("first", "depth", "conv_id")
               .mapInPandas(_hash_members, "first long, depth long, ends_sha256 string"))
    return parts.join(members, ["first", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
