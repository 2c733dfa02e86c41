"""SimHash groups against a comparison of all pairs. The texts and fingerprints are made up for the tests."""

import random
import re

import numpy as np
import xxhash

from surveylake.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def plain_components(found):
    """Smallest id reachable over pairs that differ in at most three bits, for (id, fingerprint) rows."""
    least = dict(found)
    component = {i: i for i in least}
    changed = True
    while changed:
        changed = False
        for i, a in found:
            for j, b in found:
                if bin(a ^ b).count("1") <= 3 and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def test_fingerprints_and_groups_of_texts(spark):
    choice = random.Random(5)
    base = [f"Word{choice.randrange(500)}" for _ in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "É é\x0bÉ", "the same text " * 5000]
    for _ in range(60):
        copy = list(base)
        for _ in range(choice.randrange(4)):
            copy[choice.randrange(300)] = "changed"
        texts.append(choice.choice([" ", "\n", "  "]).join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.id: r for r in simhash.simhash_groups(docs).collect()}
    plain = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in rows.items()} == dict(plain)
    assert {i: r.component for i, r in rows.items()} == plain_components(plain)


def test_chains_and_dense_groups_are_found_whole(spark):
    """Chains of one to four differing bits, wherever these lie, and many fingerprints around one."""
    choice = random.Random(7)
    found = set()
    for _ in range(40):
        at = choice.getrandbits(64)
        for _ in range(6):
            found.add(at)
            for bit in choice.sample(range(64), choice.choice([1, 2, 3, 3, 4])):
                at ^= 1 << bit
    centre = choice.getrandbits(64)
    found |= {centre ^ sum(1 << b for b in choice.sample(range(64), choice.randrange(5))) for _ in range(300)}
    found = sorted(found)
    table = spark.createDataFrame([(int(np.uint64(f).view(np.int64)),) for f in found], "fingerprint long")
    groups = {r.key & (1 << 64) - 1: r.group for r in simhash.connected(simhash.near_fingerprints(table)).collect()}
    expected = plain_components(list(enumerate(found)))
    together = {(a, b) for a in range(len(found)) for b in range(a) if expected[a] == expected[b]}
    assert together == {(a, b) for a in range(len(found)) for b in range(a)
                        if groups.get(found[a], ("alone", a)) == groups.get(found[b], ("alone", b))}
