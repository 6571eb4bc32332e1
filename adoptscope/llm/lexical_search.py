"""Ranked search for words: the best documents for each query text by a BM25-like integer score.

``build_index`` cuts the corpus into shards and stores, per shard and term, the documents that hold
the term in blocks of 128. Each block names its last document and a bound on what it can score, so it
is unpacked only if it may matter. ``search`` looks through each shard for all queries at once by
MaxScore: terms are taken in descending order of their bounds, and as soon as the terms left cannot
lift a new document among the best, they are only asked about documents already found, block bounds
first. The shards' best are then merged.

Terms are runs of ASCII letters and digits and of all other non-ASCII characters; only A-Z are
lower-cased. Documents without a term are never found and not counted; neither are rows without a
``doc_id``. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from adoptscope.llm.texts import saved, use_small_batches

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same rule on UTF-8 bytes: what separates terms becomes a blank.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

BLOCK = 128
SHARD_DOCUMENTS, SHARD_WORDS = 50_000, 8_000_000
GROUP_TERMS = 200_000  # query terms searched together in one task
INDEX = ("shard long, term string, n_docs int, occurrences long, last array<int>, most array<int>, shortest array<int>, "
         "gaps array<binary>, counts array<binary>, doc_id array<long>, length array<int>")


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each block's values in as few bytes as its largest one needs."""
    width = np.searchsorted([1 << 8, 1 << 16, 1 << 24], np.maximum.reduceat(values, starts), "right") + 1
    sizes = np.diff(starts, append=len(values))
    kept = np.arange(4) < np.repeat(width, sizes)[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[kept]
    offsets = np.concatenate([[0], (width * sizes).cumsum()]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpacked(data: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 4), np.uint8)
    wide[:, :len(data) // n] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return wide.view("<u4")[:, 0].astype(np.int64)


class Shard:
    """Documents gathered in one task until they are written as one inverted table."""

    def __init__(self, number: int):
        self.number, self.n_words = number, 0
        self.codes: dict[bytes, int] = defaultdict(count().__next__)
        self.doc_ids: list[int] = []
        self.documents: list[np.ndarray] = []

    def add(self, doc_id: int, text: bytes) -> None:
        terms = text.translate(TERM_BYTES).split()
        if terms:
            self.doc_ids.append(doc_id)
            self.documents.append(np.fromiter(map(self.codes.__getitem__, terms), np.int32, len(terms)))
            self.n_words += len(terms)

    def full(self) -> bool:
        return len(self.doc_ids) >= SHARD_DOCUMENTS or self.n_words >= SHARD_WORDS

    def table(self, schema: pa.Schema) -> pa.Table:
        """A row per term, and one of the empty term that lists the documents and their numbers of terms."""
        length = np.array([len(terms) for terms in self.documents], np.int64)
        n = len(length)
        found, tf = np.unique(np.concatenate(self.documents).astype(np.int64) * n + np.repeat(np.arange(n), length), return_counts=True)
        term, doc = np.divmod(found, n)
        first = np.flatnonzero(np.diff(term, prepend=-1))
        n_docs = np.diff(first, append=len(term))
        starts = np.flatnonzero((np.arange(len(term)) - np.repeat(first, n_docs)) % BLOCK == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[starts] = doc[starts]
        lists = np.append(np.searchsorted(starts, first), len(starts)).astype(np.int32)
        blocks = {"last": doc[np.append(starts[1:], len(doc)) - 1], "most": np.maximum.reduceat(tf, starts),
                  "shortest": np.minimum.reduceat(length[doc], starts), "gaps": _packed(gaps, starts), "counts": _packed(tf, starts)}
        columns = {name: pa.ListArray.from_arrays(lists, values if isinstance(values, pa.Array) else pa.array(values.astype(np.int32)))
                   for name, values in blocks.items()}
        columns |= {"shard": pa.array(np.full(len(first), self.number)), "term": pa.array(self.codes, pa.binary()).cast(pa.string()),
                    "n_docs": pa.array(n_docs.astype(np.int32)), "occurrences": pa.array(np.add.reduceat(tf, first))}
        documents = {"shard": self.number, "term": "", "n_docs": n, "occurrences": self.n_words, "doc_id": self.doc_ids, "length": length}
        terms = pa.table({f.name: columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(first), f.type) for f in schema},
                         schema=schema)
        return pa.concat_tables([pa.Table.from_pylist([documents], schema=schema), terms])


def _shards(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for doc_id, text, part in zip(*(column.to_pylist() for column in batch.columns)):
                shard = shard or Shard(part << 32)
                shard.add(doc_id, text)
                if shard.full():
                    yield from shard.table(schema).to_batches(10_000)
                    shard = Shard(shard.number + 1)
        if shard and shard.doc_ids:
            yield from shard.table(schema).to_batches(10_000)
    return run


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted table of ``docs`` (``doc_id``, ``text``), kept in the shared folder."""
    use_small_batches(docs.sparkSession)
    arrow = docs.sparkSession.createDataFrame([], INDEX).toArrow().schema
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.spark_partition_id())
    return saved(rows.mapInArrow(_shards(arrow), INDEX), "search-index")


class Corpus:
    """A shard's documents, with the part of the score that depends on their length."""

    def __init__(self, doc_ids: np.ndarray, length: np.ndarray, n_docs: int, n_words: int):
        self.doc_ids, self.n_docs, self.n_words = doc_ids, n_docs, n_words
        self.norm = self.norm_of(length)

    def norm_of(self, length: np.ndarray) -> np.ndarray:
        return 75 + 25 * length.astype(np.int64) * self.n_docs // self.n_words


def gain(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add for a term of weight 1; more for more occurrences and shorter documents."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


class Postings:
    """One term's documents in a shard, unpacked block by block when asked for."""

    def __init__(self, row, corpus: Corpus):
        self.row, self.corpus, self.weight, self.last = row, corpus, row.weight, row.last
        self.bounds = row.weight * gain(row.most.astype(np.int64), corpus.norm_of(row.shortest))
        self.bound = int(self.bounds.max())
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, numbers) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores in the blocks of these numbers."""
        for i in numbers:
            if i not in self.unpacked:
                n = BLOCK if i < len(self.last) - 1 else (self.row.n_docs - 1) % BLOCK + 1
                docs = _unpacked(self.row.gaps[i], n).cumsum()
                self.unpacked[i] = docs, self.weight * gain(_unpacked(self.row.counts[i], n), self.corpus.norm[docs])
        if len(numbers) == 1:
            return self.unpacked[numbers[0]]
        docs, scores = zip(*(self.unpacked[i] for i in numbers))
        return np.concatenate(docs), np.concatenate(scores)

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if -1 not in self.unpacked:
            self.unpacked[-1] = self.blocks(range(len(self.last)))
        return self.unpacked[-1]


def _kth_best(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def best_documents(terms: list[tuple[Postings, int]], corpus: Corpus, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard's ``k`` best documents for the terms of one query and their repeats."""
    terms = sorted(terms, key=lambda term: -term[0].bound * term[1])
    left = np.append(np.cumsum([postings.bound * n for postings, n in terms][::-1])[::-1], 0)  # from each term on
    scores = np.zeros(len(corpus.doc_ids), np.int64)
    found, threshold, essential = np.empty(0, int), 0, 0
    for postings, n in terms:
        if left[essential] < threshold:
            break  # no document of the terms left alone can be among the best
        docs, added = postings.all()
        scores[docs] += n * added
        essential += 1
        found = np.flatnonzero(scores)
        threshold = _kth_best(scores[found], k)
    for i, (postings, n) in enumerate(terms[essential:], essential):
        found = found[scores[found] + left[i] >= threshold]
        block = np.searchsorted(postings.last, found)
        inside = block < len(postings.last)
        bound = np.where(inside, n * postings.bounds[np.minimum(block, len(postings.last) - 1)], 0)
        possible = scores[found] + bound + left[i + 1] >= threshold
        found, wanted = found[possible], np.unique(block[possible & inside])
        if len(wanted):
            docs, added = postings.blocks(wanted.tolist())
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            hit = docs[at] == found
            scores[found[hit]] += n * added[at[hit]]
            threshold = max(threshold, _kth_best(scores[found], k))
    found = found[scores[found] > 0]
    found = found[np.lexsort((corpus.doc_ids[found], -scores[found]))[:k]]
    return corpus.doc_ids[found], scores[found]


def _search_shard(n_docs: int, n_words: int, k: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        documents = frame[frame["term"] == ""].iloc[0]
        corpus = Corpus(documents["doc_id"], documents["length"], n_docs, n_words)
        queries = defaultdict(list)
        for row in frame[frame["term"] != ""].itertuples():
            postings = Postings(row, corpus)
            for query, repeats in zip(row.queries, row.repeats):
                queries[query].append((postings, repeats))
        found = [pd.DataFrame(dict(zip(("doc_id", "score"), best_documents(terms, corpus, k)))).assign(query=query)
                 for query, terms in queries.items()]
        return pd.concat([pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype=np.int64), *found])
    return run


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), 0)


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``queries`` has ``item_id`` and ``text``; equal rows are one query, and null texts find nothing.
    Equal scores are ranked by ``doc_id``. The score sums, over the query's terms with their repeats,
    the term's rarity times a share that grows with its occurrences and falls with the document's length.
    """
    queries = saved(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), "search-queries")
    terms = (queries.select("query", F.explode(terms_of("text")).alias("term"))
             .groupBy("query", "term").agg(F.count("*").alias("repeats")))
    size = terms.count()
    n_groups = -(-size // GROUP_TERMS)
    totals = index.where("term = ''").agg(F.sum("n_docs"), F.sum("occurrences")).first()
    n_docs, n_words = (total or 0 for total in totals)
    held_by = index.select("term", "n_docs").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2 * n_docs + 2) / (2 * F.col("df") + 1)))
    group = F.pmod(F.xxhash64("query"), F.lit(max(n_groups, 1)))
    wanted = (terms.join(held_by.select("term", weight.alias("weight")).where("weight > 0"), "term")
              .groupBy(group.alias("group"), "term", "weight")
              .agg(F.collect_list("query").alias("queries"), F.collect_list("repeats").alias("repeats")))
    documents = wanted.select("group").distinct().withColumns({"term": F.lit(""), "weight": F.lit(0)})
    wanted = saved(wanted.unionByName(documents, allowMissingColumns=True), "search-terms")
    best = (index.join(wanted, "term").groupBy("group", "shard")
            .applyInPandas(_search_shard(n_docs, n_words, k), "query long, doc_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))
