"""Removal of passages that a corpus has had before.

Windows of words are grouped under content-chosen anchors. Anchors that occur once are
dropped, and the windows under the others are compared by hash (see ``repeats``).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.repeats import covered, keyed_texts, repeated_windows, with_removals


def word_symbols(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)


def remove_repeated_passages(docs: DataFrame, words: int = 20) -> DataFrame:
    """One row per document without the words under a window that also starts earlier.

    A window is ``words`` consecutive words of one document; earlier means in a document
    with a smaller doc_id (null before all), or further up in the same one. Windows are
    judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    and the remaining words, joined by blanks, as ``kept``. Null texts have no words.
    Rows equal in both doc_id and text are one document and fare alike.
    """
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                      ("kept", pa.binary())])

    def cut(text: bytes, removals: list[dict] | None) -> dict:
        found, kept, at = text.split(), [], 0
        for start, end in covered(removals, words):
            kept += found[at:start]
            at = end
        kept += found[at:]
        rest = b" ".join(kept)
        return {"n_words": len(found), "n_removed": len(found) - len(kept),
                "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest}

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_sha256:string,kept:binary>")
    def removed(text: pa.Array, removals: pa.Array) -> pa.Array:
        return pa.array((cut(t.as_py(), r.as_py()) for t, r in zip(text, removals)), kind)

    keyed = keyed_texts(docs)
    windows = repeated_windows(keyed, word_symbols, words, keep_first=True, symbol_bytes=8)
    return (with_removals(keyed, windows)
            .select("doc_id", removed("text", "removals").alias("cut"))
            .select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept_sha256",
                    F.col("cut.kept").cast("string").alias("kept")))
