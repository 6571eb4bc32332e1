"""SimHash groups against all pairs, and components against a plain search."""

import random
import re

import numpy as np
import xxhash

from adoptscope.llm import near_duplicates
from adoptscope.llm.components import connected_components
from rows import documents


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups(n, near):
    group = list(range(n))
    for i in range(n):
        for j in near(i):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_groups(spark):
    rnd = random.Random(4)
    words = [f"w{i}É" for i in range(300)]
    texts = ["", None, "One", "one ", "\xa0 one"]
    for _ in range(25):
        base = rnd.choices(words, k=rnd.randint(3, 150))
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = groups(len(texts), lambda i: [j for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4])
    docs = documents(spark, texts)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.simhash_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, expected))}
    kept = near_duplicates.keep_one_of_each_group(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected))


def test_keys_find_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE_GROUP", 20)  # so that common keys are split
    rnd = random.Random(6)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        prints |= {base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5))) for _ in range(8)}
    prints = sorted(int(np.uint64(p).astype(np.int64)) for p in prints)
    expected = groups(len(prints), lambda i: [j for j in range(i)
                                              if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 4])
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
