"""Near copies, lexical search and hard negatives against brute force on small invented rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import hard_negatives, lexical_search, near_copies

RANDOM = np.random.default_rng(8)
WORDS = ["".join(RANDOM.choice(list("abcdefghijklmnoprstuvéñ"), RANDOM.integers(2, 8))) for _ in range(400)]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def text(n):
    return " ".join(RANDOM.choice(WORDS, n))


def changed(base, n):
    words = base.split()
    for i in RANDOM.choice(len(words), n, replace=False):
        words[i] = "other" + str(RANDOM.integers(1000))
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: a large group of more and less similar copies, short, odd and repeated ones."""
    base, chain = text(150), text(100)
    out = [changed(base, int(n)) for n in RANDOM.integers(0, 14, 120)] + [base.upper(), base, base]
    for _ in range(8):  # each is close to the one before, but not to the first
        chain = changed(chain, 4)
        out.append(chain)
    out += ["", None, " \n\t", "one", "ONE", "É", "é", "one two", "one\vtwo", "x" * 5000, text(20_000)]
    return [(i, t) for i, t in enumerate(out + [text(60) for _ in range(40)])][::-1]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, i, "s") for i, t in rows], "doc_id bigint, text string, component bigint, common string").repartition(4)


def pairs(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}


def test_near_copies_equal_brute_force(docs, rows):
    sets, root = {i: pairs(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(rows) - 50  # the copies do form groups


def test_near_copies_of_odd_rows(spark, docs):
    assert near_copies.near_copies(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (None, None), (3, "a b c"), (3, "a b c"), (2, "A b c")], "doc_id int, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies.near_copies(odd).collect())
    assert found == [(0, 0), (0, 0), (2, 2), (3, 2), (3, 2)]


def ranked(rows, items, wanted=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in rows]
    count, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    asked, out = defaultdict(set), []
    for item, t in items:
        asked[item].update(term.findall((t or "").translate(LOWER)))
    for item, words in asked.items():
        weight = {w: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(w in c for _, c in held) + 1))) for w in words}
        scores = []
        for i, c in held:
            size = 10 + 90 * sum(c.values()) * count // total if total else 0
            score = sum(weight[w] * (10 ** 9 * c[w] // (1000 * c[w] + 8 * size)) for w in words if w in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:wanted])]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, docs, rows):
    items = [(1, text(12)), (2, "ONE, two! É"), (3, ""), (None, None), (4, text(90)), (5, "missing"), (1, text(3)), (6, rows[-1][1])]
    table = spark.createDataFrame(items, "item_id int, text string")
    want = ranked(rows, items)
    assert len({r[0] for r in want}) == 4
    for chars in (4_000_000, 300):  # one block of items, and several
        found = lexical_search.ranked_documents(docs, table, block_chars=chars).collect()
        assert sorted(map(tuple, found), key=str) == want
    assert lexical_search.ranked_documents(docs.limit(0), table).count() == 0
    assert lexical_search.ranked_documents(docs, table.limit(0)).count() == 0


def test_search_breaks_ties_by_id(spark):
    same = [(i, "alpha beta") for i in range(30, 0, -1)] + [(None, "alpha beta"), (99, "gamma " * 50)]
    found = lexical_search.ranked_documents(spark.createDataFrame(same, "doc_id int, text string").repartition(5),
                                            spark.createDataFrame([(1, "beta")], "item_id int, text string"))
    assert [(r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [(n, n) for n in range(1, 11)]


@pytest.mark.parametrize("scale", [1, 1e6])
def test_negatives_equal_brute_force(spark, scale):
    # Invented vectors; the larger scale leaves the range in which doubles hold whole numbers exactly.
    centre = RANDOM.normal(size=16)
    vectors = [(i, ((centre + RANDOM.normal(size=16)) * scale).tolist(), int(RANDOM.integers(3))) for i in range(300)]
    vectors += [(i + 300, vectors[i][1], 1) for i in range(40)]  # ties
    odd = [(901, None, 1), (902, [1.0] * 16, None), (903, [float("nan")] * 16, 1), (904, [None] * 16, 1), (None, [1.0] * 16, 1),
           (900, [0.0] * 16, 1), (905, [3.0], 2), vectors[0]]
    table = spark.createDataFrame(vectors + odd, "vec_id int, embedding array<double>, label int").repartition(3)
    whole = {i: (label, [math.floor(256 * x) for x in v] + [0] * (16 - len(v))) for i, v, label in vectors + [odd[5], odd[6]]}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    want = []
    for a in (i for i in whole if i % 20 == 0):
        near = sorted((-score(a, b), b) for b in whole if b != a)
        for s, p in [(s, b) for s, b in near if whole[b][0] == whole[a][0]][:5]:
            hard = [(t, b) for t, b in near if whole[b][0] != whole[a][0] and 80 * -s <= 100 * -t <= 100 * -s][:5]
            want += [(a, p, n + 1, b, -s, -t) for n, (t, b) in enumerate(hard)]
    for block in (20_000, 5):
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
