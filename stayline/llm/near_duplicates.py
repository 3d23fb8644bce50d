"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard checks.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches the threshold; connected documents form a group.  The steps:

1. Every text gets ``BANDS * ROWS`` MinHash coordinates.  One permutation of
   the 32-bit numbers scatters the shingles, a second one ranks them, and each
   coordinate applies the second after a further circular shift.
2. Texts with equal shingle sets collapse to one representative.
3. Representatives that agree on a band share a bucket.  Each is first held
   against its bucket's smallest id only, so a large group costs one check
   per member.  What is then still apart within a bucket is compared pair by
   pair.
4. The texts of crowded buckets are compared where they share one of their
   rarest shingles.  Similar sets always do, so no such pair is lost.
5. A pair counts after its full shingle sets have been compared.

Pairs are screened before their texts are read.  A parity sketch has a bit per
group of hashes, which tells whether the set holds an odd number of them: two
sets differ in at least as many shingles as their sketches in bits, so what
this screens out can't be similar.  A compact sketch of the coordinates also
serves for long texts; it screens pairs out only where it is six standard
errors below the threshold.  A pair at the threshold of 0.8 misses all 32 bands
with a probability of 5e-8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.components import component_roots
from stayline.llm.tables import stored
from stayline.llm.words import distinct_sets, mix64, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 32, 4
#: The texts of a bucket that would compare a member with more others, on average, are compared by their rarest shingles.
CROWDED = 64
#: Shingles are counted by the last bits of their hashes; a shared count only makes a shingle look less rare.
COUNTERS = 1 << 18

PARITY_BITS = 512
PARITIES = [f"parity_{i}" for i in range(PARITY_BITS // 64)]
SKETCHES = ["sketch_a", "sketch_b", *PARITIES]

SIGNATURE = (f"id long, n_shingles long, set_a long, set_b long, {' long, '.join(SKETCHES)} long, bands array<long>")


def _rank(x: np.ndarray) -> np.ndarray:
    """The ranking permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def minhash(hashes: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates (one row per set) of non-empty sets of 64-bit hashes."""
    scattered = mix64(hashes).astype(np.uint32)
    out = np.empty((coordinates, len(offsets) - 1), np.uint32)
    for k in range(coordinates):
        shift = np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)
        out[k] = np.minimum.reduceat(_rank(scattered + shift), offsets[:-1])
    return out.T


def parities(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity sketches of sets of 64-bit hashes, a row of 64-bit numbers per set."""
    sets = len(offsets) - 1
    place = np.repeat(np.arange(sets), np.diff(offsets)) * PARITY_BITS + (mix64(hashes) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(place, minlength=sets * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64).reshape(sets, -1)


def _signatures(words: int):
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    band_seed = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, at in text_slices(batch.column(1)):
                hashes, offsets = distinct_sets(*shingle_hashes(*word_hashes(data, at), words))
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                summary = np.zeros((4, len(sizes)), np.uint64)
                keys = np.zeros((0, BANDS), np.uint64)
                if len(full):
                    first = np.concatenate([offsets[:-1][full], offsets[-1:]])
                    mins = minhash(hashes, first, BANDS * ROWS).astype(np.uint64)
                    keys = np.tile(band_seed, (len(full), 1))
                    for row in range(ROWS):
                        keys = mix64(keys ^ mins[:, row::ROWS])
                    odd = mix64(mins) & np.uint64(1)
                    for i, half in enumerate((0, 64)):
                        summary[i, full] = np.add.reduceat(mix64(hashes ^ np.uint64(i + 1)), first[:-1])
                        summary[2 + i, full] = (odd[:, half:half + 64] * bits).sum(1, dtype=np.uint64)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(sizes),
                     *[pa.array(x.view(np.int64)) for x in (*summary, *np.ascontiguousarray(parities(hashes, offsets).T))],
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", *SKETCHES, "bands"])

    return run


def _similar(words: int, percent: int):
    """Keeps the pairs (a, b, text_a, text_b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sides = []
                for column in (part.column(2), part.column(3)):
                    sets: list[np.ndarray] = []
                    for _, _, data, at in text_slices(column):
                        hashes, offsets = distinct_sets(*shingle_hashes(*word_hashes(data, at), words))
                        sets += np.split(hashes, offsets[1:-1])
                    sides.append(sets)
                similar = []
                for x, y in zip(*sides, strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
                yield part.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return run


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many of the texts hold a shingle of each counter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, at in text_slices(batch.column(0)):
                hashes, _ = distinct_sets(*shingle_hashes(*word_hashes(data, at), words))
                counts += np.bincount(_counter(hashes), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    found = texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rarest(words: int, percent: int, counts: np.ndarray):
    """A row for each of a text's rarest shingles, with its ``place`` in the order from rare to common.

    Sets that reach the similarity share so many shingles that the first
    common one in this order is among these in both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, at in text_slices(batch.column(batch.num_columns - 1)):
                hashes, offsets = distinct_sets(*shingle_hashes(*word_hashes(data, at), words))
                sizes = np.diff(offsets)
                text = np.repeat(np.arange(len(sizes)), sizes)
                often = counts[_counter(hashes)]
                order = np.lexsort((hashes, often, text))
                place = np.arange(len(hashes)) - offsets[:-1][text]
                first = np.flatnonzero((place <= sizes[text] - (percent * sizes[text] + 99) // 100) & (often[order] > 1))
                rows = batch.slice(start, end - start).take(pa.array(text[first]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(place[first]), pa.array(hashes[order[first]].view(np.int64))],
                    [*rows.schema.names[:-1], "place", "shingle"])

    return run


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of a pair's sides leave room for the similarity."""
    small, large = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    bits = lambda columns: sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in columns)
    share = (1 - percent / 100) / 2
    most = math.ceil(128 * share + 6 * math.sqrt(128 * share * (1 - share)))
    return ((100 * small >= percent * large) & (bits(["sketch_a", "sketch_b"]) <= most)
            & ((100 + percent) * bits(PARITIES) <= (100 - percent) * (small + large)))


def _side(sets: DataFrame, side: str) -> DataFrame:
    """What a pair's screening needs of one side."""
    return sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ["n_shingles", *SKETCHES]])


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full shingle sets reach the similarity."""
    text_of = lambda side: texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    both = stored(pairs.distinct(), "pairs").join(text_of("a"), "a").join(text_of("b"), "b")
    return (both.select("a", "b", "text_a", "text_b")
            .mapInArrow(_similar(words, percent), "a long, b long").distinct())


def _crowding(rows: DataFrame) -> DataFrame:
    """Buckets that hold texts of several groups, and whether they have too many pairs to compare."""
    return (rows.groupBy("bucket", "root").agg(F.count("*").alias("own"))
            .groupBy("bucket").agg(F.count("*").alias("groups"), F.sum("own").alias("members"),
                                   F.sum(F.col("own") * F.col("own")).alias("inside"))
            .where("groups > 1")
            .select("bucket", (F.col("members") * F.col("members") - F.col("inside")
                               > 2 * CROWDED * F.col("members")).alias("crowded")))


def _sharing_rare_shingles(members: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of all ``members`` (``id``, ``root``) of different groups whose shingle sets may be similar."""
    full = stored(members.join(texts, "id").select("id", "root", "text"), "crowded")
    rare = stored(full.mapInArrow(_rarest(words, percent, _shingle_counts(full, words)), "id long, root long, place long, shingle long"), "rarest")
    side = lambda name: rare.select("shingle", F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("root", "place")]).join(_side(sets, name), name)
    a, b = side("a"), side("b")
    # b is the smaller set.  What stands before the first common shingle is in one set only, and leaves too little in common if it is much.
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    left = F.least(n_a - F.col("place_a"), n_b - F.col("place_b"))
    b = b.where((100 + percent) * (n_b - F.col("place_b")) >= 2 * percent * n_b)
    ordered = (n_a > n_b) | ((n_a == n_b) & (F.col("a") < F.col("b")))
    return (a.join(b, (a["shingle"] == b["shingle"]) & ordered & (F.col("root_a") != F.col("root_b"))
                   & ((100 + percent) * left >= percent * (n_a + n_b)) & _may_link(percent)).select("a", "b"))


def _still_apart(sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a bucket and may be similar, but have no group (``root``) in common yet."""
    rows = sets.select("id", "root", F.explode("bands").alias("bucket"))
    rows = stored(rows.join(_crowding(rows), "bucket"), "buckets")
    together = rows.where("not crowded")
    one = together.select("bucket", "root", F.col("id").alias("a")).join(_side(sets, "a"), "a")
    other = together.select("bucket", F.col("id").alias("b"), F.col("root").alias("other")).join(_side(sets, "b"), "b")
    pairs = one.join(other, (one["bucket"] == other["bucket"]) & (F.col("root") < F.col("other")) & _may_link(percent)).select("a", "b")
    members = stored(rows.where("crowded").select("id", "root").distinct(), "members")
    return pairs if members.isEmpty() else pairs.union(_sharing_rare_shingles(members, sets, texts, words, percent))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group of every document: ``id``, ``n_shingles`` and ``component_id``, one row per input row.

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` percent Jaccard similarity between sets of ``words``-word
    shingles (A-Z as a-z; a shorter text is one shingle).  Texts without
    words, and null, are linked with nothing.  Rows that repeat an id are one
    document; a row without an id stays alone and has no group (null).
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words), SIGNATURE), "signatures")
    carried = ["n_shingles", *SKETCHES, "bands"]
    sets = stored(signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b")
                  .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in carried]), "sets")
    buckets = sets.select("id", F.explode("bands").alias("bucket"))
    leads = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    stars = buckets.withColumnRenamed("id", "a").join(leads, "bucket").where("a > b").select("a", "b").distinct()
    likely = stars.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_may_link(percent)).select("a", "b")
    links = stored(_verified(likely, texts, words, percent), "verified")
    roots = component_roots(links, "a", "b")
    rooted = lambda: sets.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    more = stored(_verified(_still_apart(stored(rooted(), "rooted"), texts, words, percent), texts, words, percent), "verified")
    if not more.isEmpty():
        roots = component_roots(links.union(more), "a", "b")
    groups = rooted().select("set_a", "set_b", "root")
    return (signed.join(groups, ["set_a", "set_b"], "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id; columns as given.

    Rows without an id, and texts without words, stay.  Of rows that repeat
    an id all stay or none.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words, percent)
    copies = groups.where("component_id < id").select(F.col("id").alias(id_column)).distinct()
    return docs.join(copies, id_column, "left_anti").select(docs.columns)
