"""Document quality: a text classifier corrected by what its site is like.

A logistic classifier judges each text by its words, their beginnings and
endings, and repeated words.  Its verdicts over all documents give every host,
and every section of a host, a rate of good texts.  Rates of sites with few
documents are drawn towards those of the level above (sections to their host,
hosts to the corpus) by the strength that the spread between large sites
suggests.  A document's final score moves its own evidence by how far its
section's rate lies from the corpus's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stayline.llm.tables import free_name, sized, stored
from stayline.llm.words import mix64, span_hashes, text_slices, word_bounds

FEATURES = 1 << 18
#: About this many different labelled texts, at most, take part in fitting the classifier.
SAMPLE_DOCUMENTS = 12_000
STEPS = 300
#: Standard errors between a feature's shares in good and bad texts from which it counts.
CLEAR = 8.0
#: Rates of more sections than this are joined by a shuffle instead of being sent to every executor.
MOST_SENT_SITES = 200_000
#: Documents below this probability of being good are rejected.
LEAST_QUALITY = 0.5


def _features(texts: pa.Array):
    """Per slice of texts: distinct feature numbers and the texts' offsets into them."""
    for start, end, data, offsets in text_slices(texts):
        starts, ends, first = word_bounds(data, offsets)
        words, heads, tails = span_hashes(data, (starts, ends), (starts, np.minimum(ends, starts + 5)),
                                          (np.maximum(starts, ends - 2), ends))
        again = np.zeros(len(words), np.uint64)
        if len(words) > 2:
            again[2:] = (words[2:] == words[1:-1]) & (words[1:-1] == words[:-2])
        parts = np.stack([words, mix64(heads + np.uint64(1)), mix64(tails + np.uint64(2)), again + np.uint64(3)])
        numbers = (parts % np.uint64(FEATURES)).astype(np.int32)
        sets = [np.unique(numbers[:, first[i]:first[i + 1]]) for i in range(end - start)]
        yield sets


@dataclass
class TextClassifier:
    """Weights of the classifiers whose probabilities are multiplied; no weights: every text is good."""

    weights: np.ndarray
    bias: np.ndarray

    def good(self, texts: pa.Array) -> np.ndarray:
        out = []
        for sets in _features(texts):
            for numbers in sets:
                margins = self.bias + self.weights[:, numbers].sum(1)
                out.append(float(np.prod(1 / (1 + np.exp(-np.clip(margins, -30, 30))))))
        return np.array(out)


@F.arrow_udf(ArrayType(IntegerType()))
def _feature_numbers(texts: pa.Array) -> pa.Array:
    sets = [numbers for part in _features(texts) for numbers in part]
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *sets])))


def _clear(seen: Column, seen_good: Column, good: int, n: int) -> Column:
    """Whether a feature's shares in ``good`` of ``n`` texts and in the others differ clearly.

    Chance finds among many rare words thus carry no weight.
    """
    share, bad = seen / n, n - good
    gap = F.abs(seen_good / good - (seen - seen_good) / bad)
    return (gap > CLEAR * F.sqrt(share * (1 - share) * (1 / good + 1 / bad))) & (seen >= 3)


def _fit(flat: np.ndarray, doc: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on binary features (Adam, light shrinkage).

    Text ``doc[i]`` has feature ``flat[i]``; ``good`` has a value per text.
    """
    n = len(good)
    names, flat = np.unique(flat, return_inverse=True)
    w = np.zeros(len(names) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        margin = np.bincount(doc, w[flat], n) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good) / n
        gradient = np.append(np.bincount(flat, error[doc], len(names)), error.sum()) + 1e-6 * w
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient * gradient - square)
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(FEATURES)
    weights[names] = w[:-1]
    return weights, float(w[-1])


def _sample(labelled: DataFrame, good_columns: tuple[Column, ...], text_column: str, sample: int, key_column: str | None = None) -> DataFrame:
    """``key``, ``good`` and feature ``numbers`` of about ``sample`` different texts, chosen by their hash."""
    key = F.col(key_column) if key_column else F.xxhash64(text_column)
    known = labelled.select(key.alias("key"), F.col(text_column).alias("text"), F.array(*good_columns).alias("good"))
    known = known.where(F.col("text").isNotNull() & ~F.exists("good", lambda x: x.isNull()))
    texts = known.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    share = min(1.0, sample / max(1, texts))
    votes = [F.avg(F.col("good")[i].cast("int")) >= 0.5 for i in range(len(good_columns))]
    chosen = known.where(F.pmod("key", F.lit(1 << 20)) < int(share * (1 << 20)))
    return (chosen.groupBy("key").agg(F.first("text").alias("text"), F.array(*votes).alias("good"))
            .select("key", "good", _feature_numbers("text").alias("numbers")))


def fit_classifier(labelled: DataFrame, good_columns: tuple[Column, ...], text_column: str = "text",
                   sample: int = SAMPLE_DOCUMENTS, key_column: str | None = None) -> TextClassifier:
    """One classifier per boolean column of ``good_columns``; a text is good if all say so.

    A text that stands in many rows counts once, with the label that at least
    half of them give (good if tied).  Rows without a text or label don't
    count, and a column with one value only says nothing.  Executors turn
    texts into feature numbers and choose the telling ones; the driver receives
    only those of the sampled texts.  ``key_column`` may name a 64-bit hash of
    the text; where labels come from a join, one made before it saves moving
    whole texts to count them.
    """
    texts = stored(_sample(labelled, good_columns, text_column, sample, key_column), "labelled")
    goods = [F.count_if(F.col("good")[i]).alias(f"good{i}") for i in range(len(good_columns))]
    whole = texts.agg(F.count("*").alias("n"), *goods).first()
    fitted = [i for i in range(len(good_columns)) if 0 < whole[f"good{i}"] < whole["n"]]
    if not fitted:
        return TextClassifier(np.zeros((0, FEATURES)), np.zeros(0))
    numbers = texts.select("key", "good", F.explode("numbers").alias("number"))
    clear = [_clear(F.col("seen"), F.col(f"good{i}"), whole[f"good{i}"], whole["n"]) for i in fitted]
    telling = stored(numbers.groupBy("number").agg(F.count("*").alias("seen"), *goods)
                     .select("number", F.array(*clear).alias("clear")).where(F.exists("clear", lambda x: x)), "telling")
    # At most FEATURES rows, so the broadcast is small.
    told = numbers.join(F.broadcast(telling), "number").groupBy("key").agg(F.array_sort(F.collect_list("number")).alias("told"))
    rows = texts.select("key", "good").join(told, "key", "left").orderBy("key").toArrow()
    lists, labels = rows["told"].combine_chunks(), np.array(rows["good"].to_pylist(), bool)
    flat = pc.list_flatten(lists).to_numpy()
    doc = np.repeat(np.arange(len(labels)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    marks = telling.toArrow()
    clear_for = np.zeros((FEATURES, len(fitted)), bool)
    clear_for[marks["number"].to_numpy()] = np.array(marks["clear"].to_pylist(), bool).reshape(-1, len(fitted))
    fits = [_fit(flat[kept], doc[kept], labels[:, i]) for i, kept in zip(fitted, clear_for[flat].T)]
    return TextClassifier(np.array([w for w, _ in fits]), np.array([b for _, b in fits]))


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def _strength(rates: DataFrame) -> float:
    """Documents that a site's prior weighs as much as, by the method of moments."""
    n, good = F.col("n"), F.col("good")
    row = rates.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.count("*").alias("sites"),
                    F.sum(good * good / n).alias("squares")).first()
    if not row["n"]:
        return 1.0
    mean, sites = row["good"] / row["n"], row["sites"]
    spread = (row["squares"] - row["n"] * mean**2 - (sites - 1) * mean * (1 - mean)) / row["n"]
    return 1e6 if spread <= 0 else max(1.0, mean * (1 - mean) / spread - 1)


def score_quality(docs: DataFrame, classifier: TextClassifier, host: str = "source", section: str = "lang",
                  text_column: str = "text") -> DataFrame:
    """``docs`` with ``evidence`` (the text alone), ``site_rate`` and ``quality``, all 0 to 1.

    A null text counts as empty; null hosts and sections are sites of their
    own.  Where ``docs`` has columns of these names, the results' names end in
    an underscore.  The corpus is read twice: for the sites' rates and for the
    scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.good(texts), pa.float64())

    evidence, rate, quality = (free_name(docs, name) for name in ("evidence", "site_rate", "quality"))
    judged = docs.withColumn(evidence, good(F.col(text_column)))
    sections = stored(judged.groupBy(F.col(host).alias("host"), F.col(section).alias("section"))
                      .agg(F.sum(evidence).alias("good"), F.count("*").alias("n")), "sections")
    hosts = stored(sections.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "hosts")
    whole = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = whole["good"] / whole["n"] if whole["n"] else 0.5
    above, below = _strength(hosts), _strength(sections)
    prior = hosts.select(F.col("host").alias("of"), ((F.col("good") + above * overall) / (F.col("n") + above)).alias("prior"))
    rates = (sections.join(prior, F.col("host").eqNullSafe(F.col("of")))
             .select(F.col("host").alias("rated_host"), F.col("section").alias("rated_section"),
                     ((F.col("good") + below * F.col("prior")) / (F.col("n") + below)).alias("rated")))
    rates = sized(stored(rates, "rates"), MOST_SENT_SITES)
    known = judged.join(rates, judged[host].eqNullSafe(F.col("rated_host"))
                        & judged[section].eqNullSafe(F.col("rated_section")), "left")
    moved = _logit(F.col(evidence)) + _logit(F.col("rated")) - _logit(F.lit(overall))
    return known.select(*[judged[c] for c in judged.columns], F.col("rated").alias(rate),
                        (1 / (1 + F.exp(-moved))).alias(quality))
