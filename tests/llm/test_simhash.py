import itertools

import numpy as np
import xxhash

from tablelearn.llm.simhash import fuzzy_keys, near_duplicate_groups


def slow_fingerprint(text, size=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in (text or "")).encode().split()]
    if not words:
        return 0
    span = min(size, len(words))
    shingles = [b" ".join(words[i : i + span]) for i in range(len(words) - span + 1)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, max_bits=2):
    prints = {i: slow_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                group[a] = group[b] = min(group[a], group[b])
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_keys_meet_for_all_fingerprints_within_two_bits():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 200, dtype=np.int64)
    for _ in range(20):
        other = base.copy()
        for k in range(200):
            for bit in rng.choice(64, rng.integers(0, 3), replace=False):
                other[k] ^= np.int64(1 << int(bit)) if bit < 63 else np.int64(-(1 << 63))
        left, right = (set(zip(*(x.tolist() for x in fuzzy_keys(v)))) for v in (base, other))
        assert {r for r, _ in left & right} == set(range(200))


def test_groups_match_brute_force(spark):
    # Invented texts: copies, one-word edits, blanks and nulls.
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, n)) for n in (400, 300, 500, 3, 1, 60)]
    texts = [*base, *base[:3], None, "", " \t\n", "É é A a", "é É a A"]
    for k in range(30):
        words = base[2].split()
        words[k * 7] = f"new{k}"
        texts.append(" ".join(words).upper() if k % 2 else " ".join(words))
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, print string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == slow_groups(rows)


def test_large_buckets_are_linked_through_midpoints(spark, monkeypatch):
    from tablelearn.llm import simhash

    rng = np.random.default_rng(9)
    prints = {0}
    while len(prints) < 150:  # a long chain of values one or two bits apart
        start = int(rng.choice(sorted(prints)[-20:]))
        for bit in rng.choice(40, 2, replace=False):
            start ^= 1 << int(bit)
        prints.add(start)
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    pairs = {r for r in map(tuple, simhash.link_fingerprints(df).collect())}
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", 2)
    stars = {r for r in map(tuple, simhash.link_fingerprints(df).collect())}
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs | stars)

    def classes(links):
        group = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert classes(pairs) == classes(stars)


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(df).count() == 0
