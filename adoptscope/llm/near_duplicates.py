"""Near-duplicate documents by SimHash fingerprints, linked through a ring of segments.

If two fingerprints differ in at most d of their bits, and the bits form a ring of m
segments, then from some segment on, every chain of l consecutive segments differs in at
most l * d / m bits. So the chain begins with equal segments, then has a stretch with at
most one differing bit, and up to the end of the next stretch at most two. With both
stretches halved, either the halves of the first are equal, or one of them and one of the
second's. Fingerprints that can be linked therefore share a key of the equal segments and
two halves; within a key, longer chains are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from adoptscope.llm.components import connected_components
from adoptscope.llm.texts import saved, texts

BITS, SEGMENTS = 64, 16
SMALL_GROUP, LARGE_GROUP = 8, 4096


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """SimHash over word shingles: a bit is set if over half of the shingle hashes have it."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    starts = [0, *ends]
    last = min(shingle_words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    votes, count = np.zeros(BITS, np.int64), len(found) - last
    for low in range(0, count, 65_536):
        high = min(count, low + 65_536)
        hashes = np.array([digest(line[a:b - 1], 42) for a, b in
                           zip(starts[low:high], ends[low + last:high + last])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(shingle_words: int):
    """A column function from texts to fingerprints, as signed 64-bit numbers."""
    @F.arrow_udf(LongType())
    def hashed(column: pa.Array) -> pa.Array:
        values = np.array([fingerprint(text.as_py() or "", shingle_words) for text in column], np.uint64)
        return pa.array(values.view(np.int64))
    return hashed


def rotated(values: np.ndarray, by: int) -> np.ndarray:
    return values >> np.uint64(by) | values << np.uint64(BITS - by) if by else values


def key_masks(distance: int) -> list[int]:
    """The bits of a chain that make its keys, for each choice of two halves."""
    if not 1 <= distance < SEGMENTS // 2:
        raise ValueError(f"the distance must be from 1 to {SEGMENTS // 2 - 1}")
    equal, one, two = (min(BITS, (n * SEGMENTS - 1) // distance * (BITS // SEGMENTS)) for n in (1, 2, 3))
    cuts = [equal, (equal + one) // 2, one, (one + two) // 2, two]
    a, b, c, d = ((1 << high) - (1 << low) for low, high in pairwise(cuts))
    return [(1 << equal) - 1 | first | second for first, second in ((a, b), (a, c), (a, d), (b, c), (b, d))]


def ring_keys(distance: int):
    """The keys of each fingerprint, for every segment that a chain can start at."""
    masks = key_masks(distance)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for segment in range(SEGMENTS):
                turned = rotated(values, segment * BITS // SEGMENTS)
                for i, mask in enumerate(masks):
                    key = (turned & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15)
                    key = (key ^ key >> np.uint64(32)) << np.uint64(7) | np.uint64(len(masks) * segment + i)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), batch.column(0)], ["key", "fingerprint"])
    return keyed


def linked(values: np.ndarray, segment: int, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all values within ``distance`` bits, fewer than there are values."""
    chains = [(np.uint64((1 << bits) - 1), bits * distance // BITS)
              for bits in range(8 * (BITS // SEGMENTS), BITS, 4 * (BITS // SEGMENTS))]
    rest = rotated(values, segment * BITS // SEGMENTS)
    names = values
    while len(rest):
        reached, rest, names = [(rest[0], names[0])], rest[1:], names[1:]
        while reached and len(rest):
            value, name = reached.pop()
            differ = rest ^ value
            near = np.arange(len(rest))
            for mask, budget in chains:
                near = near[np.bitwise_count(differ[near] & mask) <= budget]
            near = near[np.bitwise_count(differ[near]) <= distance]
            if len(near):
                reached += zip(rest[near], names[near])
                yield from ((name, other) for other in names[near])
                rest, names = np.delete(rest, near), np.delete(names, near)


def links_within_keys(distance: int):
    """Links among the fingerprints of each key; rows come sorted by key."""
    def link(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.diff(keys)) + 1
        bounds = np.r_[0, bounds, len(keys)]
        sizes = np.diff(bounds)
        size_at = np.repeat(sizes, sizes)
        small = np.flatnonzero(size_at <= SMALL_GROUP)
        found = [np.empty((0, 2), np.uint64)]
        for step in range(1, SMALL_GROUP):  # all small groups at once: each value and the one ``step`` on
            small = small[small + step < len(keys)]
            pairs = small[keys[small] == keys[small + step]]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + step]) <= distance]
            found.append(np.stack([values[pairs], values[pairs + step]], axis=1))
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            group = values[bounds[k]:bounds[k + 1]]
            segment = int(keys[bounds[k]] & np.uint64(127)) // len(key_masks(distance))
            found.append(np.array([*linked(group, segment, distance)], np.uint64).reshape(-1, 2))
        pairs = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, i].view(np.int64)) for i in (0, 1)],
                                          ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy().view(np.uint64)]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            ended = np.flatnonzero(keys != keys[-1])  # the last key may go on in the next batch
            if len(ended):
                whole = ended[-1] + 1
                yield link(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield link(keys, values)
    return run


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links that connect the fingerprints as all pairs within ``distance`` bits would.

    A key that more than ``LARGE_GROUP`` fingerprints share is split in blocks, and each
    pair of blocks is a task of its own.
    """
    keyed = saved(distinct.select("fingerprint").mapInArrow(ring_keys(distance), "key long, fingerprint long"),
                  "fingerprint-keys")
    sizes = keyed.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / LARGE_GROUP).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    spread = (keyed.join(sizes.withColumn("blocks", blocks), "key").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "fingerprint", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    return (spread.repartition("key", "low", "high").sortWithinPartitions("low", "high", "key")
            .select("key", "fingerprint").mapInArrow(links_within_keys(distance), "a long, b long"))


def group_fingerprints(printed: DataFrame, distance: int) -> DataFrame:
    """``fingerprint``, its group's smallest doc_id and the fingerprint of that document."""
    first = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = connected_components(fingerprint_links(first, distance)).toDF("fingerprint", "root")
    rooted = first.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min(F.struct(
        F.col("first").isNull().alias("unknown"), "first", "fingerprint")).alias("least"))
    return rooted.join(least, "root").select(
        "fingerprint", F.col("least.first").alias("component_id"),
        F.col("least.fingerprint").alias("component_fingerprint"))


def simhash_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. Texts without words, null ones too, have fingerprint zero and are linked
    like any other. A shorter text is one shingle. Equal texts, however many, share one
    fingerprint, which is compared once. Rows with a null doc_id are grouped, but give a
    group its id only if it has no other (then null).
    """
    printed = saved(texts(docs).select("doc_id", fingerprints(shingle_words)("text").alias("fingerprint")),
                    "simhash")
    groups = group_fingerprints(printed, distance).drop("component_fingerprint")
    return printed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents less their near-duplicates: of each group, the one with the smallest doc_id.

    All columns are kept. Of rows that repeat both doc_id and fingerprint, one stays.
    """
    own = saved(docs.withColumn("simhash of the text", fingerprints(shingle_words)("text"))
                .withColumn("simhash row key", F.xxhash64("doc_id", "simhash of the text")), "simhash")
    printed = own.select("doc_id", F.col("simhash of the text").alias("fingerprint"))
    kept = (group_fingerprints(printed, distance).select("component_id", "component_fingerprint").distinct()
            .toDF("kept_id", "kept_fingerprint").withColumn("kept_key", F.xxhash64("kept_id", "kept_fingerprint")))
    # One key for the join and for dropping repeats, so that texts are shuffled once.
    same = ((own["simhash row key"] == kept["kept_key"]) & own["doc_id"].eqNullSafe(kept["kept_id"])
            & (own["simhash of the text"] == kept["kept_fingerprint"]))
    helpers = ["simhash row key", "simhash of the text"]
    return own.join(kept, same, "left_semi").dropDuplicates([*helpers, "doc_id"]).drop(*helpers)
