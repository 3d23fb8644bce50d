"""Spelling variants: words one letter apart, found through pairs of trie nodes.

Every word runs through two tries, one from its first letter and one from its
last.  All nodes are numbered, so a pair of integers (prefix node, suffix node)
stands for a word with or without a gap:

* two words that differ in one letter have the same pair around that letter;
* a word with an extra letter has, around that letter, a pair that the other
  word has at one of its joints.

Numbers are exact, so no candidate needs to be compared again, and a pair has
at most as many words as the alphabet has letters.  Tries are numbered in
sorted order: words are range-partitioned, and the paths of the partitions'
first and last words are numbered beforehand, which lets every partition number
the rest alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.tables import stored

WORD = r"[a-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is taken for a variant of a near word that occurs so many times as often.
TIMES_AS_OFTEN = 10


def word_runs(text: Column) -> Column:
    """All runs of Latin letters, A-Z as a-z; null for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _shared(a: str, b: str) -> int:
    """Number of letters that both words begin with."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def trie_nodes(words: Iterable[str], next_node: int, first: tuple[str, list[int]] = ("", [0]),
               last: tuple[str, list[int]] = ("", [0])) -> Iterator[list[int]]:
    """Trie nodes on the path of each of the sorted ``words``, the root (0) first.

    New nodes are numbered from ``next_node`` on.  ``first`` and ``last`` are
    words with known paths, the first no later and the last no earlier than all ``words``.
    """
    before, path = first
    for word in words:
        same, ahead = _shared(before, word), _shared(last[0], word)
        path = path[:same + 1] + last[1][same + 1:ahead + 1]
        new = len(word) + 1 - len(path)
        path += range(next_node, next_node + new)
        next_node, before = next_node + new, word
        yield path


def _with_nodes(words: DataFrame, column: str) -> DataFrame:
    """``words`` in order of ``column``, with ``place`` (from 0) in that order and the trie ``nodes`` of each word."""
    ranges = stored(words.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "ranges")
    parts = (ranges.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.length(column)).alias("letters"),
                                        F.min(column).alias("first"), F.max(column).alias("last")).orderBy("part").collect())
    ends = [word for row in parts for word in (row["first"], row["last"])]
    paths = list(trie_nodes(ends, 1))
    known, place, node = {}, 0, 1 + sum(map(len, ends))
    for i, row in enumerate(parts):
        known[row["part"]] = (place, node, (row["first"], paths[2 * i]), (row["last"], paths[2 * i + 1]))
        place, node = place + row["n"], node + row["letters"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {}
        for batch in batches:
            for number in batch.column("part").unique().to_pylist():
                rows = batch.filter(pa.compute.equal(batch.column("part"), number))
                at, free, first, last = state.get(number, known[number])
                here = rows.column(column).to_pylist()
                nodes = list(trie_nodes(here, free, first, last))
                free = max(free, 1 + max(path[-1] for path in nodes))
                state = {number: (at + len(here), free, (here[-1], nodes[-1]), last)}
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(range(at, at + len(here)), pa.int64()), pa.array(nodes, pa.list_(pa.int64()))],
                    [*rows.schema.names[:-1], "place", "nodes"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return (ranges.repartition("part").sortWithinPartitions("part", column)
            .mapInArrow(run, f"{kinds}, place long, nodes array<long>"))


def _joints(words: DataFrame) -> DataFrame:
    """A row per word and pair of trie nodes: around each letter (``gap``), and at each joint between letters.

    ``first`` marks the first of equal neighbouring letters: leaving out another one gives the same word.
    """
    size, letters, suffixes = F.size("nodes") - 1, F.split("word", ""), F.reverse("ends")
    first = F.zip_with(letters, F.concat(F.array(F.lit("")), F.slice(letters, 1, size - 1)), lambda letter, before: letter != before)
    kinds = "array<struct<prefix: long, suffix: long, gap: boolean, first: boolean>>"
    gaps = F.arrays_zip(F.slice("nodes", 1, size), F.slice(suffixes, 2, size), F.array_repeat(F.lit(True), size), first)
    joints = F.arrays_zip("nodes", suffixes, F.array_repeat(F.lit(False), size + 1), F.array_repeat(F.lit(False), size + 1))
    pairs = words.select("id", "n", F.explode(F.concat(gaps.cast(kinds), joints.cast(kinds))).alias("pair"))
    return pairs.select("id", "n", "pair.*")


def _near(joints: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (count, negative id) of the words that have a near word."""
    pair = Window.partitionBy("prefix", "suffix")
    gap, first, word = F.col("gap"), F.col("first"), F.struct("n", (-F.col("id")).alias("id"))
    met = (joints.select("prefix", "suffix", "id", "gap", "first", word.alias("word"), F.count("*").over(pair).alias("size"),
                         F.count_if(gap).over(pair).alias("gaps"), F.count_if(first).over(pair).alias("extra"),
                         F.max(F.when(~gap, word)).over(pair).alias("whole"), F.max(F.when(gap, word)).over(pair).alias("most"),
                         F.max(F.when(first, word)).over(pair).alias("longer"))
           .where("gaps > 0 and size > 1")
           .withColumn("second", F.max(F.when(gap & (F.col("word") != F.col("most")), F.col("word"))).over(pair)))
    other = F.when(F.col("word") == F.col("most"), F.col("second")).otherwise(F.col("most"))
    shorter = F.when(first, F.col("whole"))
    near = F.when(gap, F.col("gaps") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("extra"))
    best = F.when(gap, F.greatest(other, shorter)).otherwise(F.col("longer"))
    return (met.select("id", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where each chain of forms (``id``, ``form``) ends.

    Each round doubles the steps taken.  Counts rise tenfold with every form, so chains are short.
    """
    reached = forms.select("id", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return reached


def frequent_words(words: DataFrame, letters: int = LEAST_LETTERS, times: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each of the ``words`` occurs, without short and rare ones."""
    return (words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times))


def spelling_variants(counts: DataFrame, times: int = TIMES_AS_OFTEN) -> DataFrame:
    """Near words, form and root of every word of ``counts`` (``word``, ``n``).

    Two words are near if one letter inserted, deleted or replaced turns one
    into the other.  ``n_near`` counts a word's near words.  The commonest of
    them (ties: the first in code point order) is its ``form`` if it occurs at
    least ``times`` as often, else null; ``form_n`` is that word's count.
    ``root`` is where the chain of forms ends, the word itself without one.
    Null and empty words have no row; every other word must have one row in ``counts``.
    """
    counted = counts.select("word", F.col("n").cast("long").alias("n")).where("word != ''")
    words = stored(_with_nodes(counted, "word").withColumnRenamed("place", "id"), "words")
    backward = _with_nodes(words.select("id", F.reverse("word").alias("backward")), "backward")
    near = stored(_near(_joints(words.join(backward.select("id", F.col("nodes").alias("ends")), "id"))), "near")
    linked = words.select("id", "word", "n").join(near, "id", "left").withColumn(
        "form_id", F.when(F.col("best.n") >= times * F.col("n"), -F.col("best.id")))
    linked = stored(linked.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_id"), "linked")
    forms = linked.where("form_id is not null")
    chains = forms.select("id", "form_id").join(_roots(forms.select("id", F.col("form_id").alias("form"))), "id")
    named = lambda column: words.select(F.col("id").alias(f"{column}_id"), F.col("word").alias(column), F.col("n").alias(f"{column}_n"))
    found = (chains.withColumnRenamed("root", "root_id").join(named("form"), "form_id").join(named("root"), "root_id")
             .select("id", "form", "root", "form_n"))
    return (linked.join(found, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
