"""Repeated bytes, words and lines against plain searches through all windows."""

from collections import Counter
from hashlib import sha256

import pytest

from adoptscope.llm import byte_dedup, line_dedup, passage_dedup, repeats
from rows import corpus, documents


def spans(marks):
    return sum(m and not before for before, m in zip([False, *marks], marks))


@pytest.mark.parametrize(("seed", "length"), [(1, 20), (2, 45), (3, 7)])
def test_repeated_bytes(spark, seed, length):
    texts = [t.encode() for t in corpus(seed)]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = {}
    for doc_id, text in enumerate(texts):
        marks = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                marks[i:i + length] = [True] * length
        kept = bytes(c for c, m in zip(text, marks) if not m)
        expected[doc_id] = (len(text), sum(marks), spans(marks), sha256(kept).hexdigest(), kept)
    found = byte_dedup.remove_repeated_bytes(documents(spark, [t.decode() for t in texts]), length)
    assert {r.doc_id: (*r[1:5], bytes(r.kept)) for r in found.collect()} == expected


@pytest.mark.parametrize(("seed", "length"), [(1, 5), (2, 12), (3, 20)])
def test_repeated_passages(spark, seed, length):
    texts, seen, expected = corpus(seed), set(), {}
    for doc_id, text in enumerate(texts):
        words = text.split()
        marks = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                marks[i:i + length] = [True] * length
            seen.add(window)
        expected[doc_id] = (len(words), sum(marks), " ".join(w for w, m in zip(words, marks) if not m))
    found = passage_dedup.remove_repeated_passages(documents(spark, texts), length)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


@pytest.mark.parametrize(("search", "length"), [(test_repeated_bytes, 20), (test_repeated_passages, 5)])
def test_no_task_holds_all_surroundings_of_a_frequent_piece(spark, monkeypatch, search, length):
    compare_all = repeats.shared_windows

    def watched(*options):
        compare = compare_all(*options)

        def run(batches):
            def counted():
                paths = Counter()
                for batch in batches:
                    paths.update(batch.column("piece").to_pylist())
                    assert max(paths.values(), default=0) <= 4
                    yield batch
            return compare(counted())
        return run

    monkeypatch.setattr(repeats, "PATHS_IN_TASK", 4)
    monkeypatch.setattr(repeats, "shared_windows", watched)
    search(spark, 1, length)


@pytest.mark.parametrize(("seed", "run", "long", "least"), [
    (1, 3, 40, 20), (2, 2, 1000, 20), (3, 4, 30, 20), (4, 3, 1000, 9), (5, 4, 1000, 12), (6, 1, 1000, 20)])
def test_repeated_lines(spark, seed, run, long, least):
    texts, seen, expected = corpus(seed, 200) + ["\n\n\n\n", "\n\n\n"], set(), {}
    copies = Counter(line for text in texts for line in text.split("\n"))
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        marks = [False] * len(lines)
        for i, line in enumerate(lines):
            for size in range(1, run + 1):
                window = (size, *lines[i:i + size])
                counts = size == run or (window[1] and window[-1] and (
                    len(" ".join(window[1:]).split()) >= least or size == 1 and len(line) >= long and copies[line] >= 7))
                if len(window) == size + 1 and any(window[1:]) and counts:
                    if window in seen:
                        marks[i:i + size] = [True] * size
                    seen.add(window)
        expected[doc_id] = ("\n".join(x for x, m in zip(lines, marks) if not m), sum(marks))
    found = line_dedup.remove_repeated_lines(documents(spark, texts), run, long, least, notice_copies=7).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)


def test_short_passages_and_notices_go_too(spark):
    passage = "\n".join([" ".join(f"a{i}" for i in range(18)), "and the end"])
    notice, heading = "All rights reserved.", "How to get the most from it"
    texts = [f"one\n{passage}\ntwo\n{heading}", f"three\n{passage}\nfour", f"five\n{heading}\none"]
    texts += [f"page {i}\n{notice}" for i in range(20)]
    found = sorted(line_dedup.remove_repeated_lines(documents(spark, texts)).collect())
    assert [r.text for r in found] == [texts[0], "three\nfour", texts[2], texts[3], *(f"page {i}" for i in range(1, 20))]
