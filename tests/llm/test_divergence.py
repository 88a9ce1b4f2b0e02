"""Source differences against direct sums over every term."""

import itertools
import re
from collections import Counter

import numpy as np

from tablelearn.llm import divergence


def slow_divergence(rows, min_documents, top):
    groups, holders, counts = set(), Counter(), {}
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        groups.add((lang, source))
        found = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts.setdefault((lang, source), Counter()).update(found)
        holders.update((lang, t) for t in set(found))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for (l, t), n in holders.items() if l == lang and n >= min_documents]
        sources = sorted(s for l, s in groups if l == lang)
        count = {s: [counts[lang, s][t] for t in kept] for s in sources}
        count[None] = [sum(column) for column in zip(*(count[s] for s in sources))]

        def rates(c):
            return [1 + 10**9 * (n + 5) // (sum(c) + 5 * len(kept)) for n in c]

        rate = {s: rates(c) for s, c in count.items()}
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(rate[s], rate[o])), o) for o in sources if o != s]
            terms = [(b - a, t) for a, b, n, t in zip(rate[s], rate[None], count[s], kept) if n and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return out


def made_up(seed):
    rng = np.random.default_rng(seed)
    words = ["the", "The", "Zoë", "naïve", "x1y", "a-b", "中文", "STRASSE", "ß", "don't", "ÀB"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(300):
        source = None if i % 17 == 0 else f"s{int(rng.integers(0, 6) ** 1.5)}"
        lang = None if i % 29 == 0 else ["en", "de"][i % 2]
        rows.append((lang, source, None if i % 31 == 0 else " ".join(rng.choice(words, int(rng.integers(0, 30))))))
    return rows + [("xx", "a", "rare"), ("xx", "b", None), ("xx", None, ""), ("yy", "only", "word")]


def test_differences_equal_direct_sums(spark, monkeypatch):
    rows = made_up(1)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, block string")
    expected = sorted(slow_divergence(rows, 30, 50))
    assert sorted(map(tuple, divergence.source_divergence(docs.repartition(5)).collect())) == expected
    # The same from many small blocks.
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 7)
    found = divergence.source_divergence(docs, min_documents=3, top_terms=4).collect()
    assert sorted(map(tuple, found)) == sorted(slow_divergence(rows, 3, 4))


def test_walk_equals_dense_matrix():
    rng = np.random.default_rng(2)
    absent = rng.integers(1, 50, 7)
    dense = np.where(rng.random((7, 40)) < 0.4, rng.integers(1, 90, (7, 40)), 0)
    dense[:, dense.sum(0) == 0] = 3
    source, term = np.nonzero(dense)
    halves = np.array(list(divergence.peer_differences(source, term, dense[source, term], absent)))
    full = np.where(dense > 0, dense, absent[:, None])
    for a, b in itertools.combinations(range(7), 2):
        assert halves[a, b] + halves[b, a] == np.abs(full[a] - full[b]).sum()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_rates_stay_exact_for_large_counts(spark):
    n = 2**62
    row = spark.range(1).select(divergence._rate(*[divergence.F.lit(v) for v in (n, 2 * n - 1, 3)]).alias("r")).first()
    assert row.r == 1 + 10**9 * (n + 5) // (2 * n - 1 + 15)
