"""Removal of long byte strings that a corpus has more than once.

Windows of the threshold's length are grouped under content-chosen anchors. Anchors that
occur once are dropped, and the windows under the others are compared by hash (see
``repeats``).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.repeats import covered, keyed_texts, repeated_windows, with_removals


def byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64)


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document without the bytes that lie in a repeated string of ``length`` bytes.

    A string is repeated if it also starts anywhere else in the corpus, in the same
    document too and overlapping itself. All its occurrences go. Strings are judged on the
    input and do not cross documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and the remaining bytes as
    ``kept``, which may start or end inside a character. Null texts are empty; repeated
    rows are further copies, so they lose their bytes.
    """
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def cut(text: bytes, removals: list[dict] | None) -> dict:
        kept, at, spans = [], 0, covered(removals, length)
        for start, end in spans:
            kept.append(text[at:start])
            at = end
        rest = b"".join(kept) + text[at:]
        return {"n_bytes": len(text), "n_removed": len(text) - len(rest), "n_spans": len(spans),
                "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest}

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,kept:binary>")
    def removed(text: pa.Array, removals: pa.Array) -> pa.Array:
        return pa.array((cut(t.as_py(), r.as_py()) for t, r in zip(text, removals)), kind)

    keyed = keyed_texts(docs)
    windows = repeated_windows(keyed, byte_symbols, length, keep_first=False, symbol_bytes=1)
    return (with_removals(keyed, windows)
            .select("doc_id", removed("text", "removals").alias("cut")).select("doc_id", "cut.*"))
