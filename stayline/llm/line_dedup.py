"""Repeated lines across a corpus, found through deletion neighbourhoods.

Lines are sequences of words, or of characters in scripts that put no spaces
between words.  A line repeats one of an earlier document if both are equal, or
if one inserted, deleted or replaced word turns one into the other and the
longer has ten or more.  Within a document only equal lines are repeats: the
steps of a list, which often differ in a number, all stay.

Every variant of a line with one word left out becomes a hashed key.  Two
lines within one edit have a key in common: a line without its extra word
equals the other line, and two lines that differ in one word are equal without
it.  All lines that lose the word at the same place to reach a key are within
one edit of each other, so the smallest document per key decides, and no pairs
are formed.  One edit also leaves the first or the last half of a line as it
was; only lines that share a half with another line get variants at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.tables import free_name, sized, stored

#: Shorter lines are too common by chance to count as repeats.
LEAST_WORDS = 5
#: From this length on, a line may differ by one word.
EDIT_WORDS = 10
#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"
#: From this number of characters on, a line in such a script is long enough to count.
LEAST_CHARACTERS = 10


def _words(line: Column) -> Column:
    trimmed = F.trim(line)
    words = F.split(trimmed, " ")
    unspaced = (F.size(words) < LEAST_WORDS) & (F.length(trimmed) >= LEAST_CHARACTERS) & trimmed.rlike(UNSPACED)
    return F.when(unspaced, F.split(trimmed, "")).otherwise(words)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """``id``, ``key``, ``line`` and ``words`` of every line of at least ``least`` words."""
    return (docs.select("id", F.explode(F.split("text", "\n")).alias("line"))
            .select("id", "line", _key(F.col("line")).alias("key"), _words(F.col("line")).alias("words"))
            .where(F.size("words") >= least))


def _halves(words: Column) -> Column:
    """Hashes of the line's first and last half; both roundings, as an edit may change the length."""
    n = F.size(words)
    size = lambda k: [F.xxhash64(F.lit(side), F.slice(words, start, k)) for side, start in (("first", F.lit(1)), ("last", n - k + 1))]
    return F.when(n >= EDIT_WORDS - 1, F.array(*size(F.floor(n / 2).cast("int")), *size(F.floor((n - 1) / 2).cast("int"))))


def _variants(lines: DataFrame) -> DataFrame:
    """Every line whole (``gap`` -1), and long ones without each of their words: ``key``, ``first``, ``gap``, ``variant``.

    A variant's hash combines one hash per word and place.  Words after the
    gap move up by one place, so all variants follow from two running sums.
    """
    before = Window.partitionBy("key").orderBy("gap").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy("key").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    placed = (lines.select("key", "first", (F.size("words") >= EDIT_WORDS).alias("long"), F.posexplode("words").alias("gap", "word"))
              .withColumn("here", F.xxhash64("word", "gap")).withColumn("moved", F.xxhash64("word", F.col("gap") - 1)))
    whole = Window.partitionBy("key")
    left_out = placed.where("long").select(
        "key", "first", "gap", F.coalesce(F.bit_xor("here").over(before), F.lit(0))
        .bitwiseXOR(F.bit_xor("moved").over(whole)).bitwiseXOR(F.bit_xor("moved").over(through)).alias("variant"))
    full = placed.groupBy("key", "first").agg(F.bit_xor("here").alias("variant"))
    return left_out.union(full.select("key", "first", F.lit(-1).alias("gap"), "variant"))


def _earlier(variants: DataFrame) -> DataFrame:
    """``key`` of lines with a line within one edit in an earlier document, and that line's key and gaps."""
    who = F.struct("first", "key", "gap")
    same = variants.groupBy("variant", "gap").agg(F.min(who).alias("same"))
    every = variants.groupBy("variant").agg(F.min(who).alias("any"), F.min(F.when(F.col("gap") < 0, who)).alias("whole"))
    best = F.when(F.col("gap") < 0, F.col("any")).otherwise(F.least("same", "whole"))
    return (variants.join(same, ["variant", "gap"]).join(every, "variant").withColumn("best", best)
            .where(F.col("best.first") < F.col("first"))
            .groupBy("key").agg(F.min(F.struct(F.col("best.key").alias("other"), F.col("gap"), F.col("best.gap").alias("other_gap"))).alias("near"))
            .select("key", "near.*"))


def _without(words: Column, gap: Column) -> Column:
    return F.when(gap < 0, words).otherwise(F.concat(F.slice(words, 1, gap), F.slice(words, gap + 2, F.size(words))))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``keys``: hashes of the lines that each document has from an earlier one.

    Documents are ordered by id, those without one last; rows that share an
    id, or have none, count as one document.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(text_column).alias("text"))
    lines = stored(_lines(texts, LEAST_WORDS).select("id", "key", _halves(F.col("words")).alias("halves"))
                   .groupBy("key", "halves", "id").agg(F.lit(1).alias("one")).drop("one"), "lines")
    firsts = stored(lines.groupBy("key", "halves").agg(F.min("id").alias("first")), "firsts")
    halves = firsts.where("halves is not null").select("key", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    similar = halves.join(shared, "half").select("key").distinct()
    wanted = stored(firsts.join(similar, "key").select("key", F.col("first").alias("id")), "wanted")
    candidates = stored(_lines(texts, EDIT_WORDS - 1).select("id", "key", "line").join(sized(wanted), ["key", "id"])
                        .groupBy("key", F.col("id").alias("first")).agg(F.first("line").alias("line"))
                        .select("key", "first", _words(F.col("line")).alias("words")), "candidates")
    near = _earlier(stored(_variants(candidates), "variants"))
    other = candidates.select(F.col("key").alias("other"), F.col("words").alias("other_words"))
    edited = (near.join(candidates, "key").join(other, "other")
              .where(_without(F.col("words"), F.col("gap")) == _without(F.col("other_words"), F.col("other_gap")))
              .select(F.col("key").alias("edited")))
    return (lines.join(firsts.select("key", "first"), "key").join(edited, F.col("key") == F.col("edited"), "left")
            .where((F.col("id") > F.col("first")) | F.col("edited").isNotNull())
            .groupBy("id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``lines_dropped`` per document.

    Within a document, too, only the first of several equal lines stays.
    Lines of fewer than five words always stay, unless they have ten or more
    characters of a script without spaces.  Null texts stay null; a
    document of repeats only ends up with an empty text.  ``lines_dropped``
    gets an underscore if ``docs`` has such a column.
    """
    repeats = stored(repeated_lines(docs, id_column, text_column), "repeats").withColumnRenamed("id", "repeating")
    joined = docs.join(repeats, F.coalesce(docs[id_column].cast("long"), F.lit(2**63 - 1)) == F.col("repeating"), "left")
    lines = F.split(docs[text_column], "\n")
    long_enough = lambda line: F.size(_words(line)) >= LEAST_WORDS
    fresh = F.filter(lines, lambda line: ~F.array_contains(F.col("keys"), _key(line)) | ~long_enough(line))
    name, kept = free_name(docs, "lines_dropped"), F.when(F.col("keys").isNull(), lines).otherwise(fresh)
    first = F.filter(kept, lambda line, i: ~long_enough(line) | (F.array_position(kept, line) == i + 1))
    repeats_itself = F.size(F.array_distinct(kept)) < F.size(kept)
    final = joined.withColumn(free_name(docs, "kept_lines"), F.when(repeats_itself, first).otherwise(kept))
    left = F.col(free_name(docs, "kept_lines"))
    return final.select(*[F.array_join(left, "\n").alias(c) if c == text_column else docs[c] for c in docs.columns],
                        F.coalesce(F.size(lines) - F.size(left), F.lit(0)).alias(name))
