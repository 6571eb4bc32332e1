"""Token files: an exact round trip, and the ids that the tokenizer gives for whole texts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from adoptscope.llm import jobs, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def encode():
    return token_files.IdEncoder(VOCABULARY)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<|endoftext|>", *"ab'sS1 .\n\t\r\x1c\x85\xa0 éªд漢😀\u0301"]) | st.characters(codec="utf-8"), max_size=40).map("".join))
def test_pieces_give_the_ids_of_the_whole_text(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=50))
def test_planes_round_trip(ids):
    assert token_files.from_planes(token_files.to_planes(np.array(ids, "<u4"))).tolist() == ids


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_dir):
    # Invented texts; one runs over many blocks, one holds a special token's string.
    texts = ["one two", None, "", "word " * 300, "a <|endoftext|> b", "word " * 300, "  \n x"] + ["tail"] * 20
    docs = documents(spark, [(i * 3, text) for i, text in enumerate(texts)]).repartition(4)
    folder = f"{tmp_dir}/ids"
    token_files.write_token_ids(docs, VOCABULARY, folder, end_id=7, block_ids=64)
    rows = token_files.read_documents(spark, folder).orderBy("start").collect()
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [7] for text in texts]
    assert [row.doc_id for row in rows] == [i * 3 for i in range(len(texts))]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    sizes = [len(ids) for ids in expected]
    assert [row.start for row in rows] == [sum(sizes[:i]) for i in range(len(sizes))]
    everything = sum(expected, [])
    for start, stop in ((0, 5), (60, 70), (100, 400), (len(everything) - 3, len(everything) + 9)):
        found = token_files.read_stretch(spark, folder, start, stop).orderBy("start").collect()
        assert np.frombuffer(b"".join(row.ids for row in found), "<u4").tolist() == everything[start:stop]


def test_repeated_and_null_ids_and_no_documents(spark, tmp_dir):
    docs = documents(spark, [(None, "x"), (None, "x"), (1, "y"), (1, "z")])
    token_files.write_token_ids(docs, VOCABULARY, f"{tmp_dir}/odd", block_ids=3)
    rows = token_files.read_documents(spark, f"{tmp_dir}/odd").orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in rows] == [(None, 0), (None, 2), (1, 4), (1, 6)]
    token_files.write_token_ids(docs.limit(0), VOCABULARY, f"{tmp_dir}/none")
    assert token_files.read_documents(spark, f"{tmp_dir}/none").count() == 0


def test_the_job_reports_sizes_and_checksums(spark, sf001, tokenizer):
    found = {row.doc_id: row for row in jobs.token_files_written(spark, sf001).collect()}
    start = 0
    for doc_id, text in sorted(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found
