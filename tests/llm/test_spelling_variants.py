import random

import pytest
from pyspark.sql import functions as F

from stayline.llm.spelling_variants import frequent_words, spelling_variants, trie_nodes, word_runs


def expected(counts):
    """Form, root, near words and the form's count of every word, all pairs of words compared."""
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    form, found = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        found[word] = (form[word], n, len(others), counts.get(form[word]))
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] += (root,)
    return found


def test_nodes_stand_for_prefixes_across_ranges():
    words = sorted({"a", "ab", "abba", "abbé", "b", "ba", "baab", "c"})
    paths = list(trie_nodes(words, 1))
    first, last = ("ab", paths[words.index("ab")]), ("baab", paths[words.index("baab")])
    middle = list(trie_nodes(words[1:-1], 1000, first, last))
    prefix = {}
    for word, path in zip(words[1:-1], middle):
        for i, node in enumerate(path):
            assert prefix.setdefault(node, word[:i]) == word[:i]
    assert len(prefix) == len({word[:i] for word in words[1:-1] for i in range(len(word) + 1)})


@pytest.mark.parametrize("letters,most", [("ab", 7), ("abcé", 5), ("ÿz", 9)])
def test_variants_equal_brute_force(spark, letters, most):
    rng = random.Random(most)
    counts = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, most))): rng.choice([1, 2, 9, 20, 100, 1000, 1000, 9999])
              for _ in range(250)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x"), ("", 5, "x")], "word string, n int, form string")
    found = {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"], r["root"]) for r in spelling_variants(table.repartition(7)).collect()}
    assert found == expected(counts)


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Straße, ABCÉdefg x1y",), (None,), ("",), ("abcÉdefg-abcdefg",)], "text string")
    runs = texts.select(F.explode(word_runs(F.col("text"))).alias("word"))
    assert sorted(r["word"] for r in runs.collect()) == ["abcdefg", "abcÉdefg", "abcÉdefg", "straße", "x", "y"]
    assert [tuple(r) for r in frequent_words(runs).collect()] == [("abcÉdefg", 2)]


def test_very_long_and_no_words(spark):
    word = "ab" * 20_000
    table = spark.createDataFrame([(word, 30), (word[1:], 2)], "word string, n long")
    found = {r["word"]: r["form"] for r in spelling_variants(table).collect()}
    assert found == {word: None, word[1:]: word}
    assert spelling_variants(table.limit(0)).count() == 0
