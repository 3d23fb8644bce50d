"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter per language holds the n-grams that are common in it.  The filters
share their hash functions and are stored side by side: every slot is a mask
with one bit per language, so one lookup tells all languages that contain an
n-gram.  A text's language is the one that contains most of its n-grams, after
each language's expected share of false positives has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import free_name
from stayline.llm.words import mix64, text_slices

GRAM_BYTES = 4
HASHES = 3
#: At most about this many documents are read to learn the languages.
SAMPLE_DOCUMENTS = 20_000
#: An n-gram belongs to a language that uses it at least this often, against the language that uses it most.
LEAST_SHARE = 0.2
LEAST_COUNT = 5
UNKNOWN = "und"

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All byte n-grams within each text (case of A-Z and signs ignored) and the texts' offsets."""
    letters = _LETTERS[data].astype(np.uint32)
    n = max(0, len(letters) - GRAM_BYTES + 1)
    grams = np.zeros(n, np.uint32)
    for i in range(GRAM_BYTES):
        grams |= letters[i:i + n] << np.uint32(8 * i)
    lengths = np.diff(offsets)
    made = np.maximum(0, lengths - GRAM_BYTES + 1)
    at = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(made)[:-1]]), made) + np.arange(made.sum())
    return grams[at], np.concatenate([[0], np.cumsum(made)])


@dataclass
class LanguageFilters:
    """Names of the learned languages, their filters in groups of eight, and false positive rates."""

    names: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Per group of eight languages, the mask of those that contain each n-gram."""
        found = None
        for k in range(HASHES):
            at = (mix64(grams.astype(np.uint64) + np.uint64(k << 32)) % np.uint64(self.slots.shape[1])).astype(np.int64)
            found = self.slots[:, at] if found is None else found & self.slots[:, at]
        return found

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language contains, without false positives."""
        grams, at = _grams(data, offsets)
        masks = self.masks(grams)
        counts = np.empty((len(self.names), len(offsets) - 1))
        for i in range(len(self.names)):
            hits = np.concatenate([[0], np.cumsum(masks[i // 8] >> np.uint8(i % 8) & np.uint8(1), dtype=np.int64)])
            counts[i] = hits[at[1:]] - hits[at[:-1]]
        shares = counts / np.maximum(1, np.diff(at))
        return np.clip((shares - self.false_rate[:, None]) / (1 - self.false_rate[:, None]), 0, 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column(0)):
            languages = np.array(batch.column(1).slice(start, end - start).to_pylist(), object)
            grams, at = _grams(data, offsets)
            of = np.repeat(languages, np.diff(at))
            for language in set(languages):
                values, counts = np.unique(grams[of == language], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()),
                                                  pa.array(values.astype(np.int64)), pa.array(counts)],
                                                 ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                    sample: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Filters of all languages named in ``labelled``; rows without a text or language don't count.

    About ``sample`` documents are read, chosen by a hash of their text.
    """
    known = (labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
             .where("text is not null and lang is not null"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = (chosen.mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    if not names:
        return LanguageFilters([], np.zeros((0, 1), np.uint8), np.zeros(0))
    counts["rate"] = counts["n"] / counts.groupby("lang")["n"].transform("sum")
    common = counts[(counts["rate"] >= LEAST_SHARE * counts.groupby("gram")["rate"].transform("max"))
                    & (counts["n"] >= min(LEAST_COUNT, counts["n"].max()))]
    size = 1 << int(16 * common.groupby("lang").size().max()).bit_length()
    slots = np.zeros((-(-len(names) // 8), size), np.uint8)
    for i, name in enumerate(names):
        grams = common.loc[common["lang"] == name, "gram"].to_numpy().astype(np.uint64)
        for k in range(HASHES):
            slots[i // 8, (mix64(grams + np.uint64(k << 32)) % np.uint64(size)).astype(np.int64)] |= np.uint8(1 << i % 8)
    filled = np.array([(slots[i // 8] >> np.uint8(i % 8) & np.uint8(1)).mean() for i in range(len(names))])
    return LanguageFilters(names, slots, np.minimum(filled, 0.99) ** HASHES)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def identify_language(docs: DataFrame, filters: LanguageFilters, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; only the text is looked at, all of it.

    ``score`` is the language's part of all languages' shares, 0 to 1.  A null
    text, a text without letters, and every text if no language was learned,
    is ``und`` with score 0.  A text too short for an n-gram, or unlike all
    languages, gets the first language by name, with score 0.  Where
    ``docs`` has columns of these names, the results' names end in an underscore.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores = [], []
        for start, end, data, offsets in text_slices(texts):
            plain = np.concatenate([[0], np.cumsum((_LETTERS[data] > 0x20) & (data < 128))])
            letters = plain[offsets[1:]] > plain[offsets[:-1]]
            for i in np.flatnonzero(~letters):
                letters[i] = _has_letter(texts[start + int(i)].as_py())
            if model.names:
                shares = model.shares(data, offsets)
                best, total = shares.argmax(0), shares.sum(0)
                top = shares.max(0) / np.where(total > 0, total, 1)
                names += [model.names[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
                scores += np.where(letters, top, 0).tolist()
            else:
                names += [UNKNOWN] * (end - start)
                scores += [0.0] * (end - start)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    found = free_name(docs, "language")
    return (docs.withColumn(found, identify(F.col(text_column)))
            .select(*docs.columns, F.col(f"{found}.lang_pred").alias(free_name(docs, "lang_pred")),
                    F.col(f"{found}.score").alias(free_name(docs, "score"))))
