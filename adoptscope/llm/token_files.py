"""Token ids of a corpus in files for training: blocks of ids, shuffled into byte planes and compressed.

The ids of all documents form one sequence in ascending ``doc_id`` order. It is cut into blocks
of a fixed number of ids (the last one of each shard may be shorter). A block is stored as four
planes, the lowest bytes of all its ids first: bytes of the same rank resemble each other, and the
upper planes are almost constant, so each plane compresses better alone. ``blocks`` holds the
planes, and the documents that end in each block; ``index`` says at which id each block starts, so
that any stretch of the sequence is read from its own blocks only.

A null text counts as an empty one, and a document without tokens holds the end id alone. Null
ids come first; documents of the same id follow each other in no particular order. Columns
besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from adoptscope.llm.texts import texts, use_small_batches

BLOCK_IDS = 65_536
PLANES = 4  # bytes of an id
CACHED_PIECES = 600_000
LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
# Pieces end where tokens of byte-level vocabularies always do: after letters if another ASCII character
# follows, before blanks, and around a single line break. The first branch matches common words quickly.
PIECE = re.compile(rf" ?[{LETTER}]++(?![^\x00-\x7f])"
                   rf"|(?<=\S)\n(?=[{LETTER}])"
                   rf"|.+?(?:(?<=[{LETTER}])(?=[\x00-@\[-`{{-\x7f])|(?<=\S)(?=[ \t-\r])|\Z)", re.S)


class Pieces(dict):
    """The ids of pieces of text, as bytes, each worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode = tokenizer.encode

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = array("I", self.encode(piece, add_special_tokens=False).ids).tobytes()
        return found


class IdEncoder:
    """Texts to token ids, as the tokenizer gives them for whole texts, without special tokens at the ends.

    Under a byte-level vocabulary, texts are cut where tokens always end, and each distinct piece
    is looked up once. Texts with the string of an added token are left whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        by_words = type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self.tokenizer.normalizer is None
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = re.compile("|".join(added) or "(?!)") if by_words else re.compile("")
        self.pieces = Pieces(self.tokenizer)

    def __call__(self, text: str) -> np.ndarray:
        if self.uncut.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, PIECE.findall(text))), "<u4")


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> IdEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return IdEncoder(tokenizer_file)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The ids' lowest bytes, then their second ones, and so on, each plane compressed."""
    compress = zstandard.ZstdCompressor().compress
    return [compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: Iterable[bytes]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes], axis=1).reshape(-1).view("<u4")


def _encode(tokenizer_file: str, end_id: int, block_ids: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, number = shared_encoder(tokenizer_file), None, 0
        parts: list[np.ndarray] = []
        waiting, ended = 0, []

        def block(ids: np.ndarray) -> pa.RecordBatch:
            row = {"shard": shard, "block": number, "n_ids": len(ids), "planes": to_planes(ids), "ended": ended}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text, shard in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.append(encode(text), np.uint32(end_id))
                while waiting + len(ids) > block_ids:
                    room = block_ids - waiting
                    yield block(np.concatenate([*parts, ids[:room]]))
                    parts, waiting, ended, ids, number = [], 0, [], ids[room:], number + 1
                parts.append(ids)
                waiting += len(ids)
                ended.append({"doc_id": doc_id, "end": waiting})
        if waiting:
            yield block(np.concatenate(parts))
    return run


def write_token_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                    block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new ``folder``.

    ``tokenizer_file`` must be readable on every executor. Each task writes a shard: a range
    of document ids.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, block int, n_ids int, planes array<binary>, ended array<struct<doc_id:{key},end:int>>"
    arrow = spark.createDataFrame([], schema).toArrow().schema
    order = ["doc_id", F.xxhash64("text")]  # the text's hash spreads documents of one id over tasks
    (texts(docs).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("shard", F.spark_partition_id())
     .mapInArrow(_encode(tokenizer_file, end_id, block_ids, arrow), schema)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks").select("shard", "block", "n_ids")
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
              .withColumn("first", F.sum("size").over(Window.orderBy("shard")) - F.col("size")))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    (blocks.join(shards, "shard").select("shard", "block", (F.col("first") + within).alias("start"), "n_ids")
     .write.parquet(f"{folder}/index"))


def _documents(schema: pa.Schema):
    """Documents from blocks in order; one that runs over several blocks is put together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun: list[np.ndarray] = []
        begun_at = None
        for batch in batches:
            for row in batch.to_pylist():
                ids, place, rows = from_planes(row["planes"]), 0, []
                for document in row["ended"]:
                    begun.append(ids[place:document["end"]])
                    start = row["start"] + place if begun_at is None else begun_at
                    rows.append({"doc_id": document["doc_id"], "start": start, "ids": np.concatenate(begun).tobytes()})
                    begun, begun_at, place = [], None, document["end"]
                if place < len(ids):
                    begun.append(ids[place:])
                    begun_at = row["start"] + place if begun_at is None else begun_at
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 4 bytes each)."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    key = blocks.schema["ended"].dataType.elementType["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start long, ids binary"
    arrow = spark.createDataFrame([], schema).toArrow().schema
    return (blocks.join(spark.read.parquet(f"{folder}/index").drop("n_ids"), ["shard", "block"])
            .repartition("shard").sortWithinPartitions("shard", "block")
            .mapInArrow(_documents(arrow), schema))


def read_stretch(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """The ids from position ``start`` up to ``stop``: a row of ``start`` and ``ids`` for each block they lie in."""
    index = spark.read.parquet(f"{folder}/index").where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))

    @F.udf("binary")
    def expand(planes):
        return from_planes(planes).tobytes()

    blocks = index.join(spark.read.parquet(f"{folder}/blocks").drop("n_ids"), ["shard", "block"])
    skipped = F.greatest(F.lit(start) - F.col("start"), F.lit(0)).cast("int")
    wanted = (F.least(F.lit(stop), F.col("start") + F.col("n_ids")) - F.col("start")).cast("int") - skipped
    return blocks.select((F.col("start") + skipped).alias("start"),
                         F.substring(expand("planes"), skipped * PLANES + 1, wanted * PLANES).alias("ids"))
