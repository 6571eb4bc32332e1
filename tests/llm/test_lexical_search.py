"""Ranked search against scoring every document by the formula; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from adoptscope.llm import jobs, lexical_search

TERM = re.compile(lexical_search.TERM)
UPPER = re.compile("[A-Z]+")


def terms(text):
    return TERM.findall(UPPER.sub(lambda run: run[0].lower(), text or ""))


def plain_search(docs, queries, k=20):
    """Scores of all documents for all queries, straight from the formula."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in set(queries):
        scored = []
        for doc_id, tf in counts:
            norm = 75 + 25 * tf.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
                        for t in terms(text) if tf[t])
            if score > 0:
                scored.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("seed, shard, group", [(1, 50_000, 200_000), (2, 300, 30), (3, 7, 5)])
def test_equals_scoring_every_document(spark, monkeypatch, seed, shard, group):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group)
    rnd = random.Random(seed)
    vocabulary = [f"w{int(rnd.paretovariate(.7))}" for _ in range(3000)] + ["É", "漢字", "İ"]
    docs = [(i, rnd.choice([" ", "\n", "-", "_"]).join(rnd.choices(vocabulary, k=rnd.choice([1, 5, 40, 90])))) for i in range(1500)]
    docs += [(5000 + i, docs[3][1].upper()) for i in range(30)]  # equal scores
    docs += [(9000, None), (9001, ""), (9002, " .,;"), (9003, "w1 " * 70_000)]
    queries = [(i, " ".join(rnd.choices(vocabulary, k=rnd.choice([1, 3, 30])))) for i in range(12)]
    queries += [(90, docs[3][1]), (91, None), (92, "?"), (93, "unheard of"), (94, "w1 W1 w1"), (90, docs[3][1]), (90, "w2")]
    index = lexical_search.build_index(spark.createDataFrame(docs + [(None, "w1 lost")], "doc_id long, text string").repartition(3))
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert Counter(map(tuple, found)) == sum((Counter(plain_search(docs, [query])) for query in set(queries)), Counter())


def test_no_documents_and_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), queries.limit(0)).count() == 0


def test_blocks_keep_their_values():
    values = np.array([1, 2, 300, 4, 70_000, 6, 2**31, 8, 0])
    starts = np.array([0, 2, 4, 6, 8])
    packed = lexical_search._packed(values, starts).to_pylist()
    assert [len(block) for block in packed] == [2, 4, 6, 8, 1]
    assert np.concatenate([lexical_search._unpacked(b, n) for b, n in zip(packed, (2, 2, 2, 2, 1))]).tolist() == values.tolist()


def test_the_job_ranks_for_every_benchmark_item(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_search([tuple(r) for r in docs.select("doc_id", "text").collect()],
                            [tuple(r) for r in items.select("item_id", "text").collect()])
    assert {tuple(row) for row in jobs.benchmark_matches(spark, sf001).collect()} == expected
