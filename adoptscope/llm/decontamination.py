"""Benchmark items inside documents, whole and with small edits.

An item of n characters may differ in a share of them. Cut into one piece more than that
error budget, at least one piece must be there unchanged, so an automaton looks for all
pieces of all items at once. Where one is found, the item's edit distance to the text
around it is taken with bit-parallel arithmetic. Short items must be there unchanged, as
whole words. A large benchmark is searched for in blocks, one after another.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adoptscope.llm.texts import saved

EDITED_CHARS = 40  # shorter items may not differ
ERROR_SHARE = 0.08
ITEM_BYTES_AT_ONCE = 8 << 20
#: Two characters of one word; Thai, Lao, Burmese, Khmer, Japanese and Chinese have no blanks between words.
IN_WORD = re.compile("(?:(?![\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])[^\\W_]){2}")


def plain(text: str) -> str:
    """Lower case, with single blanks between words."""
    return " ".join(text.lower().split())


class Item:
    def __init__(self, item_id: int | None, text: str):
        self.item_id, self.text, self.short = item_id, text, len(text) < EDITED_CHARS
        self.budget = 0 if self.short else int(ERROR_SHARE * len(text))
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        cuts = [i * len(self.text) // (self.budget + 1) for i in range(self.budget + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def distance(self, text: str) -> int:
        """Fewest edits between the item and any part of ``text`` (Myers' bit vectors)."""
        size = len(self.text)
        full, last = (1 << size) - 1, 1 << size - 1
        up, down, now = full, 0, size  # where the column's values rise and fall, and its last value
        best = size
        for c in text:
            equal = self.places.get(c, 0)
            across = ((equal & up) + up ^ up | equal | down) & full
            rise, fall = down | ~(across | up) & full, up & across
            now += bool(rise & last) - bool(fall & last)
            best = min(best, now)
            rise, fall = rise << 1, fall << 1
            up, down = (fall | ~((equal | down) | rise)) & full, rise & (equal | down) & full
        return best


class Searcher:
    def __init__(self, items: tuple[tuple[int | None, str], ...]):
        self.items = [Item(*item) for item in items]
        self.automaton = ahocorasick.Automaton()
        for item in self.items:
            for offset, piece in item.pieces():
                if piece not in self.automaton:
                    self.automaton.add_word(piece, (len(piece), []))
                self.automaton.get(piece)[1].append((item, offset))
        if self.items:
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[dict]:
        text, tried, found = plain(text), set(), {}
        if not self.items:
            return []
        for end, (size, places) in self.automaton.iter(text):
            for item, offset in places:
                start, margin = end + 1 - size - offset, 2 * item.budget + 1
                if item.short and any(i and IN_WORD.match(text, i - 1) for i in (start, end + 1)):
                    continue
                spot = (id(item), start // margin)
                if spot in tried or found.get(id(item), (1,))[0] == 0:
                    continue
                tried.add(spot)
                # the starts that share this spot are searched in one go
                low = spot[1] * margin - item.budget
                distance = item.distance(text[max(0, low):low + margin + len(item.text) + 2 * item.budget])
                if distance <= item.budget and distance < found.get(id(item), (item.budget + 1,))[0]:
                    found[id(item)] = (distance, item.item_id)
        return [{"item_id": item_id, "edits": edits} for edits, item_id in found.values()]


@lru_cache(maxsize=1)
def searcher(items: tuple[tuple[int | None, str], ...]) -> Searcher:
    return Searcher(items)


def item_blocks(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The items with the ``block`` each is in, and the number of blocks; a block's size is limited."""
    items = benchmark.where("text is not null").select(F.coalesce("item_id", F.lit(-1)).alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / ITEM_BYTES_AT_ONCE))
    return items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), blocks


def items_in(text: Column, items: DataFrame, block: int) -> Column:
    """An array of (item_id, edits) for each text: the items of one block that it holds."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
    rows = sorted((row.item_id, plain(row.text)) for row in items.where(F.col("block") == block).collect())
    wanted = tuple(row for row in rows if row[1])

    @F.arrow_udf("array<struct<item_id:long,edits:int>>")
    def matched(column: pa.Array) -> pa.Array:
        find = searcher(wanted).matches
        return pa.array((find(t.as_py() or "") for t in column), kind)
    return matched(text)


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item found in a document.

    Case and the amount of white space do not count. Up to ``ERROR_SHARE`` of an item's
    characters may be changed, added or missing. Items under ``EDITED_CHARS`` characters
    must be there unchanged and as whole words, as ordinary prose comes close to them too.
    Null and blank texts hold nothing and are nowhere. An item without an id is reported
    as -1. Repeated rows are reported each for itself.
    """
    items, blocks = item_blocks(benchmark)

    def found_of(block: int) -> DataFrame:
        return (docs.select("doc_id", F.explode(items_in(docs["text"], items, block)).alias("item"))
                .select("doc_id", "item.*"))

    # one block is searched and written before the next is read
    return reduce(DataFrame.union, (saved(found_of(block), "benchmark-items") for block in range(blocks)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item."""
    items, blocks = item_blocks(benchmark)
    for block in range(blocks):
        docs = docs.where(F.size(items_in(docs["text"], items, block)) == 0)
        if block + 1 < blocks:
            docs = saved(docs, "free-of-items")
    return docs
