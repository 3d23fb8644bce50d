"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, as often as repeats are
allowed.  A copy's virtual finish time is the number of words its source has
queued up to its end, divided by the source's weight.  Taking the copies of
all sources in order of that time serves the sources in proportion to their
weights; the mix ends when the word budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.tables import stored

MOST_COPIES = 3
#: Documents per slice of a source's queue, about; slices only spread the work.
SLICE_DOCUMENTS = 2_000
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``weights`` (source, weight) with ``source_size`` and ``target`` words.

    ``sizes`` holds a ``source`` and a ``size`` per document.  The sources
    share the words of all documents by weight.  A source that can't supply
    its share with ``most`` copies of everything stops there, and the others
    share what it leaves.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = stored(totals.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed")))
                   .select("source", "weight", "source_size", (F.col("source_size") * most / F.col("weight")).alias("ends")),
                   "sources")
    time = 0.0  # the virtual time at which the budget is spent; sources that end before it give all they have
    while True:
        left = known.agg(F.sum("source_size").alias("budget"),
                         F.sum(F.when(F.col("ends") <= time, F.col("source_size") * most)).alias("ended"),
                         F.sum(F.when(F.col("ends") > time, F.col("weight"))).alias("active")).first()
        if not left["active"] or (later := (left["budget"] - (left["ended"] or 0)) / left["active"]) <= time:
            break
        time = later
    return known.select("source", "weight", "source_size",
                        F.least(F.col("weight") * F.lit(time), F.col("source_size") * F.lit(float(most))).alias("target"))


def fair_queue(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", source_column: str = "source",
               text_column: str = "text", most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """What the mix takes of every document, one row per input row.

    Returns ``id``, ``text_key`` (a hash of the text), ``source``, ``size``, ``source_size``, ``target``, the
    number of whole ``copies``, the words ``cut`` from one more copy where the
    budget ends, and ``finish``, the first copy's virtual finish time.
    ``weights`` names every source once (null is a source).  Texts without
    words are never taken.  The order within a source depends on ``seed`` and
    the ids alone, or the text where there is no id, so reruns agree.
    """
    sizes = stored(docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size")), "sizes")
    slices = max(1, sizes.count() // SLICE_DOCUMENTS)
    place = F.when(F.col("id").isNull(), F.xxhash64(F.lit(seed), "text_key")).otherwise(F.xxhash64(F.lit(seed), "id"))
    queued = sizes.withColumn("place", place).withColumn("slice", F.pmod(F.shiftrightunsigned("place", 1), F.lit(slices)))
    before = (queued.groupBy("source", "slice").agg(F.sum("size").alias("own"))
              .withColumn("before", F.sum("own").over(Window.partitionBy("source").orderBy("slice")) - F.col("own"))
              .select(F.col("source").alias("of"), F.col("slice").alias("part"), "before"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "served")
    within = Window.partitionBy("source", "slice").orderBy("place", "id", "size", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    ended = (queued.withColumn("through", F.sum("size").over(within))
             .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
             .join(targets, F.col("source").eqNullSafe(F.col("served")))
             .withColumn("end", F.col("through") + F.col("before")))
    # Copy k of a document ends k source sizes after the first; the budget ends at the source's target.
    room = F.col("target") - F.col("end")
    copies = F.when((F.col("size") > 0) & (room >= 0),
                    F.least(F.floor(room / F.col("source_size")) + 1, F.lit(most))).otherwise(0).cast("int")
    cut = F.floor(F.col("size") + room - F.col("copies") * F.col("source_size"))
    return (ended.withColumn("copies", copies)
            .withColumn("cut", F.when((F.col("copies") < most) & (F.col("size") > 0), F.greatest(cut, F.lit(0))).otherwise(0).cast("long"))
            .select("id", "text_key", "source", "size", "source_size", "target", "copies", "cut",
                    (F.col("end") / F.col("weight")).alias("finish"), (F.col("source_size") / F.col("weight")).alias("round")))


def mixed_documents(docs: DataFrame, queue: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The mix itself: a row per whole copy taken, range-sorted by virtual finish time.

    Columns are those of ``docs`` and ``finish_time``.  A copy that the end of
    the budget cuts is taken whole if more than half of it fits.  Documents
    are told apart by id and text, so those without an id or with another's
    take part too; rows that repeat both are all taken as often as one of them.
    """
    taken = F.col("copies") + (2 * F.col("cut") > F.col("size")).cast("int")
    times = (queue.withColumn("taken", taken).where("taken > 0").groupBy("id", "text_key")
             .agg(F.min(F.struct("finish", "round", "taken")).alias("first")).select("id", "text_key", "first.*"))
    copies = times.select(F.col("id").alias("taken_id"), F.col("text_key").alias("taken_key"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("taken") - 1), lambda k: F.col("finish") + k * F.col("round"))).alias("finish_time"))
    same = docs[id_column].eqNullSafe(F.col("taken_id")) & (F.xxhash64(docs[text_column]) == F.col("taken_key"))
    return (docs.join(copies, same).drop("taken_id", "taken_key")
            .repartitionByRange("finish_time", id_column).sortWithinPartitions("finish_time", id_column))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), source_column: str = "source") -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, get ``weights`` in turn.

    Numbering takes one task, over one row per source.
    """
    names = docs.select(F.col(source_column).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).alias("weight"))
