"""Document fingerprints: threshold-scaled sketches of word shingles.

A text's fingerprint holds every distinct shingle hash below one fixed
fraction of the hash range, so it grows with the text.  The union of two
fingerprints is the fingerprint of the two texts together, and the share of a
short text contained in a long one can be read from the two sketches alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stayline.llm.words import distinct_sets, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def sketch_texts(texts: pa.Array, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> pa.Array:
    """Fingerprints of an Arrow string array; see ``fingerprint``."""
    limit = np.uint64(int(fraction * 2**64) - 1)
    out: list[str] = []
    for _, _, data, offsets in text_slices(texts):
        hashes, at = distinct_sets(*shingle_hashes(*word_hashes(data, offsets), words))
        for i in range(len(at) - 1):
            own = hashes[at[i]:at[i + 1]]
            kept = own[:max(1, int(np.searchsorted(own, limit, "right")))]
            out.append(kept.astype(">u8").tobytes().hex(" ", 8))
    return pa.array(out, pa.string())


def fingerprint(text: Column, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """The fingerprint of each text: ascending 16-digit hexadecimal hashes, separated by spaces.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer than ``words`` words has its whole word sequence as one shingle.  A
    text too short to have a hash below the threshold keeps its smallest one,
    so only texts without words, and null, have the empty fingerprint.  Equal
    texts have equal fingerprints, however rows are grouped.
    """
    @F.arrow_udf(StringType())
    def sketches(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, words, fraction)

    return sketches(text)


def _hashes(sketch: Column) -> Column:
    return F.when(F.coalesce(sketch, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(sketch, " "))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger one has, 0 to 1.

    Two empty fingerprints count as equal (1); an empty and another one as
    unrelated (0).
    """
    x, y = _hashes(a), _hashes(b)
    smaller = F.least(F.size(x), F.size(y))
    return (F.when(a.eqNullSafe(b) | ((F.size(x) == 0) & (F.size(y) == 0)), 1.0)
            .when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(x, y)) / smaller))


def union_fingerprint(a: Column, b: Column) -> Column:
    """Fingerprint of two texts taken together.

    Exact for texts with a hash below the threshold; a smallest hash kept in
    place of one stays in the union.
    """
    return F.array_join(F.sort_array(F.array_union(_hashes(a), _hashes(b))), " ")
