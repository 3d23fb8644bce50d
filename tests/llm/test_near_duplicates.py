import itertools
import random

import numpy as np

from stayline.llm import near_duplicates
from stayline.llm.components import component_roots
from stayline.llm.near_duplicates import near_duplicate_groups, one_of_each_group


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected(rows, size):
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def variants(count, length, changes):
    """Made-up texts: copies of one base with a few replaced words."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(length)]
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(changes)):
            words[rng.randrange(length)] = f"x{rng.randrange(9999)}"
        yield " ".join(words)


def test_groups_equal_brute_force(spark, documents):
    texts = [*variants(120, 90, 9), *variants(3, 20, 2), None, "", " \n\t", "one", "ONE", "one two", "two one", "a b c", "a  B\tc", "long " * 5000]
    rows = list(enumerate(texts, 10))
    random.Random(1).shuffle(rows)
    for size in (2, 5):
        found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents(rows), words=size).collect()}
        assert found == expected(rows, size)


def test_crowded_buckets_lose_no_pair(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 1)
    rows = list(enumerate([*variants(150, 90, 16), *variants(60, 40, 9)], 10))
    for size in (2, 5):
        found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents(rows), words=size).collect()}
        assert found == expected(rows, size)


def test_compared_pairs_grow_with_a_group_not_its_square(documents, monkeypatch):
    compared, verified = [], near_duplicates._verified

    def counting(pairs, *rest):
        compared[-1] += pairs.distinct().count()
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", counting)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.1 else w for w in base) for _ in range(800)]
    for size in (200, 400, 800):
        compared.append(0)
        near_duplicate_groups(documents(list(enumerate(texts[:size]))), words=2)
    assert compared[2] <= 8 * max(compared[0], 200) and compared[2] < 10 * 800


def test_parity_sketches_never_differ_in_more_bits_than_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 3000, n).astype(np.uint64)) for n in (1, 5, 400, 410, 2000)]
    sketches = near_duplicates.parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for (x, a), (y, b) in itertools.combinations(zip(sets, sketches), 2):
        assert sum(int(v).bit_count() for v in a ^ b) <= len(np.setxor1d(x, y))


def test_one_row_of_each_group_stays_with_its_columns(documents):
    docs = documents([(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (None, "a b c d e f"), (4, ""), (5, "")], id=list("uvwxyz"))
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["id"] for r in kept.collect()) == ["u", "w", "x", "y", "z"]


def test_empty_table(documents, spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert roots == {**{i: 1 for i in range(2, 41)}, **{100 + i: 100 for i in range(1, 30)}}
