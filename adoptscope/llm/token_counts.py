"""Token counts of whole texts under a byte-pair vocabulary, without producing token ids.

A text's count is its number of initial symbols minus the merges that the vocabulary
allows. Merges are found with a heap of adjacent pairs over a linked list of symbols:
the best-ranked pair, leftmost on ties, is merged until no pair forms a known piece.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from adoptscope.llm.texts import texts

SPACE = "▁"  # what a blank becomes inside pieces
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
CACHED_CHUNKS = 500_000


class PieceCounter:
    """Counts tokens by the merge rules of one SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        spec, trainer = model.normalizer_spec, model.trainer_spec
        if (trainer.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or not trainer.byte_fallback
                or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces
                or any(p.type == kind.USER_DEFINED for p in model.pieces)):
            raise ValueError(f"{model_file}: only BPE models with byte fallback, no text "
                             "normalisation and no user-defined pieces are supported")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.cost = {p.piece: -p.score for p in model.pieces if p.type == kind.NORMAL}
        # No piece holds a line break, a blank after another character, or punctuation after a
        # letter, so texts can be cut there and the parts counted on their own.
        across = re.compile(f"\n|[^{SPACE}]{SPACE}|{LETTER}[^\\w]")
        if any(map(across.search, self.cost)):
            raise ValueError(f"{model_file}: has pieces that reach across words")
        self.chunk = re.compile(f"{SPACE}*\\w*{LETTER}(?!\\w)|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for chunk in self.chunk.findall(self.prefix + text.replace(" ", SPACE)):
            n = known.get(chunk)
            if n is None:
                n = self.merge(chunk)
                if len(known) >= CACHED_CHUNKS:
                    known.clear()
                if len(chunk) < 64:
                    known[chunk] = n
            total += n
        return total

    def merge(self, chunk: str) -> int:
        cost = self.cost
        if chunk in "\n" or len(chunk) == 1:
            return 1 if chunk in cost else len(chunk.encode())
        symbols = list(chunk)
        total = sum(1 if s in cost else len(s.encode()) for s in symbols)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        after[-1] = -1
        heap = [(cost[pair], i, pair) for i, pair in
                enumerate(map(str.__add__, symbols, symbols[1:])) if pair in cost]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            total -= 1
            if end >= 0:
                before[end] = left
                if (longer := pair + symbols[end]) in cost:
                    heapq.heappush(heap, (cost[longer], left, longer))
            start = before[left]
            if start >= 0 and (longer := symbols[start] + pair) in cost:
                heapq.heappush(heap, (cost[longer], start, longer))
        return total


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    No begin or end tokens are counted. Null and empty texts have 0 bytes and 0 tokens;
    repeated rows are counted each for itself. ``model_file`` must be readable on every
    executor. Each worker keeps the counts of words it has seen, at most
    ``CACHED_CHUNKS`` of them, so a text of any length needs little memory beside itself.
    """
    @F.arrow_udf("long")
    def n_tokens(column: pa.Array) -> pa.Array:
        count = counter(model_file).count
        return pa.array((count(text.as_py()) for text in column), pa.int64())

    counted = texts(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                 n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
