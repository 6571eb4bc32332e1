"""The corpus pipeline, stage by stage, over made-up documents."""

import random

import pytest

import corpus_pipeline
from rows import documents

JUNK, COPY, NEAR_COPY, LEAK, PASSAGE, EMPTY, NOTHING = range(60, 67)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(800)]

    def prose(n=150):
        return " ".join(rnd.choices(words, k=n))

    junk = [" ".join(w + "$$$" for w in prose().split()) for _ in range(30)]
    texts = [text for pair in zip([prose() for _ in range(30)], junk) for text in pair]
    item, passage = prose(20), prose(60)
    texts[2] += "\n" + passage
    texts += [" ".join(w + "$$$" for w in prose().split()), texts[4], texts[6] + " end", f"{prose()} {item} {prose()}",
              f"{prose()}\n{passage}\n{prose()}", "", None]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def ids(frame):
    return {r.doc_id for r in frame.select("doc_id").collect()}


def test_each_stage_does_its_part(spark, tables):
    folder, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, folder)
    assert good.columns == docs.columns
    assert ids(good) - {EMPTY, NOTHING} == {*range(0, 60, 2), COPY, NEAR_COPY, LEAK, PASSAGE}

    cut = stages["repeated lines"](spark, docs, folder)
    assert cut.columns == docs.columns and ids(cut) == ids(docs)
    assert [r.doc_id for r in cut.collect() if passage in (r.text or "")] == [2]
    assert cut.where(f"doc_id = {NOTHING} and text is null").count() == 1

    single = stages["near-duplicates"](spark, docs, folder)
    assert single.columns == docs.columns
    assert ids(docs) - ids(single) == {COPY, NEAR_COPY, NOTHING}

    clean = stages["benchmark leaks"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(docs) - ids(clean) == {LEAK}


def test_the_mix_holds_only_what_the_stages_kept(spark, tables):
    found = ids(corpus_pipeline.run(spark, tables[0]))
    assert found and found <= {*range(0, 60, 2), PASSAGE}
