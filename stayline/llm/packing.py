"""Token sequences of fixed length, filled by multiway differencing.

Documents are dealt evenly to groups of some million tokens, and each group is
packed alone.  Texts beyond the capacity first fill sequences of their own;
what remains of them and the other texts is shared out by the differencing
method of Karmarkar and Karp: every text starts as a partition that only
fills one window, and the two partitions with the largest imbalances are merged
again and again, the fullest windows of one with the emptiest of the other.
That leaves windows of nearly equal length.  If the longest exceeds the
capacity, long texts are cut into smaller pieces, then the number of windows
rises.
"""

from __future__ import annotations

import heapq
import os
import re
from bisect import insort
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 4096
END_OF_TEXT = 2
#: Characters per group, about; bounds what one task holds.
GROUP_CHARACTERS = 1 << 22
#: About so many characters are encoded at a time.
PART_CHARACTERS = 1 << 23
#: Texts whose words are looked up together, at most; a word that many of them have is looked up once.
ROWS = 2000
#: Words that a task remembers as they stand in the texts; of words in small letters it remembers twice as many.
MOST_KNOWN = 600_000
#: Stands between words that are encoded together.
SEPARATOR = "\x01"

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _positions(contents) -> list[int]:
    found, left = [], [contents]
    while left:
        inside = left.pop()
        if isinstance(inside, tuple):
            left += inside
        else:
            found.append(inside)
    return found


def even_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Positions of ``sizes`` dealt to at most ``windows`` windows whose sums are nearly equal."""
    serial = count()
    # A partition lists its used windows in order of their sums; their contents are nested pairs of positions.
    heap = [(-size, next(serial), [(size, next(serial), i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        some, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(some) < len(other):
            some, other = other, some
        full = max(0, len(some) + len(other) - windows)  # so many windows are used by both
        merged = some[full:]
        for window in other[full:]:
            insort(merged, window)
        for a, b in zip(some[:full], reversed(other[:full])):
            insort(merged, (a[0] + b[0], next(serial), (a[2], b[2])))
        if len(merged) == windows and (least := merged[0][0]):
            merged = [(total - least, number, contents) for total, number, contents in merged]
        heapq.heappush(heap, (-merged[-1][0], next(serial), merged))
    return [_positions(contents) for _, _, contents in heap[0][2]] if heap else []


def packed(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of at most ``capacity`` tokens as lists of pieces (text, start, length)."""
    whole = [[(i, start, capacity)] for i, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rest = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    windows = -(-sum(n for _, _, n in rest) // capacity)
    while rest:
        for most in (capacity, max(1, capacity // 4), max(1, capacity // 16)):
            pieces = [(i, start + at, min(most, n - at)) for i, start, n in rest for at in range(0, n, most)]
            dealt = [[pieces[p] for p in window] for window in even_windows([n for _, _, n in pieces], windows)]
            if max(sum(n for _, _, n in window) for window in dealt) <= capacity:
                return whole + dealt
        windows += 1
    return whole


_loaded: dict[int, tuple[Tokenizer, dict[str, bytes], dict[str, bytes]]] = {}

#: Letters that a tokenizer changes one by one, whatever stands beside them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_letters_and_marks = re.compile(f"([{LETTERS}]+)([!-/:-@\\[-`{{-~]*)").fullmatch
_letters = re.compile(f"[{LETTERS}]+").fullmatch


def _ids_together(model: Tokenizer, words: list[str]) -> dict[str, bytes]:
    """Ids of each of the words.  They are encoded as one text with a separator between them, which is much faster."""
    mark = model.encode(SEPARATOR, add_special_tokens=False).ids
    alone = [word for word in words if SEPARATOR in word or len(mark) != 1]
    found = {word: np.array(model.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in alone}
    together = [word for word in words if word not in found]
    if together:
        ids = np.array(model.encode_batch_fast([f" {SEPARATOR} ".join(together)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * np.append(np.flatnonzero(ids == mark[0]), len(ids))
        starts, data = np.append(0, ends[:-1] + 4), ids.tobytes()
        found.update(zip(together, [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], strict=True))
    return found


def _new_ids(model: Tokenizer, words: list[str]) -> dict[str, bytes]:
    """Ids of each of the words.  Those of letters alone go straight to the vocabulary's merges."""
    plain = [word for word in words if _letters(word)]
    found = _ids_together(model, [word for word in words if not _letters(word)])
    as_merged = {ord(letter): "".join(part for part, _ in model.pre_tokenizer.pre_tokenize_str(model.normalizer.normalize_str(letter)))
                 for letter in set().union(*plain)}
    merge, ids, ends = model.model.tokenize, [], [0]
    for word in plain:
        ids += [token.id for token in merge(word.translate(as_merged))]
        ends.append(4 * len(ids))
    data = np.array(ids, "<u4").tobytes()
    found.update(zip(plain, [data[a:b] for a, b in zip(ends, ends[1:])]))
    return found


def _units(word: str) -> tuple[str, ...]:
    """The word in small letters and the punctuation after it, which are encoded apart anyway; other words as they are."""
    found = _letters_and_marks(word)
    return (found[1].lower(), found[2]) if found else (word,)


def encoder(tokenizer: str):
    """Function from texts to their ids as little-endian 32-bit integers; ``tokenizer`` is a tokenizer's JSON.

    The tokenizer must ignore case, drop spaces, treat words between spaces,
    and punctuation after letters, alone, and change ``LETTERS`` one by one; a
    task then encodes each word once.
    """
    key = hash(tokenizer)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[key] = Tokenizer.from_str(tokenizer), {}, {}
    model, known, known_units = _loaded[key]

    def encode(texts: list[str]) -> list[bytes]:
        for table, most in ((known, MOST_KNOWN), (known_units, 2 * MOST_KNOWN)):
            if len(table) > most:
                table.clear()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        units = {word: _units(word) for word in distinct if word not in known}
        known_units.update(_new_ids(model, list({unit for parts in units.values() for unit in parts}.difference(known_units))))
        known.update((word, b"".join([known_units[unit] for unit in parts])) for word, parts in units.items())
        # The ids of all words lie one after another in a single buffer; a text's are those from its first word to its last.
        ids = pa.array([known[word] for word in distinct], pa.large_binary()).take(words.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    return encode


def _parts(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """The texts with their positions, in lists of about ``PART_CHARACTERS``; longer texts are split at spaces."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = text.find(" ", start + PART_CHARACTERS)
            end = end if end > 0 else len(text)
            parts.append((i, text[start:end]))
            size, start = size + end - start, end + 1
            if size >= PART_CHARACTERS:
                yield parts
                parts, size = [], 0
    yield parts


def _encoded(tokenizer: str, closing: int):
    end = np.array([closing], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                ids = [[] for _ in range(rows.num_rows)]
                for parts in _parts([text or "" for text in rows.column(2).to_pylist()]):
                    for (i, _), found in zip(parts, encode([text for _, text in parts])):
                        ids[i].append(found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([b"".join([*x, end]) for x in ids], pa.binary())], ["id", "group", "ids"])

    return run


def _pieces(capacity: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("ids").to_pylist()
        number = group.column("group")[0].as_py()
        rows = [(i, start, length, ids[i][4 * start:4 * (start + length)], len(ids[i]) // 4, number << 32 | sequence, offset)
                for sequence, pieces in enumerate(packed([len(x) // 4 for x in ids], capacity))
                for (i, start, length), offset in zip(pieces, accumulate((n for _, _, n in pieces), initial=0))]
        text, *columns = zip(*rows)
        names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table([group.column("id").take(pa.array(text)), *map(pa.array, columns)], ["id", *names])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, closing: int = END_OF_TEXT,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token sequences of at most ``capacity`` ids made of all ``docs``, a row per piece of a text.

    Every text is encoded whole (null as empty) and closed by the id
    ``closing``.  A piece has the text's ``id``, its ``start`` and ``length``
    there, its ``ids`` (little-endian 32-bit integers), the text's number of
    ids, and its place: ``sequence_id`` and ``offset``.  A sequence's pieces
    follow each other without gaps.  Ids may repeat or be null: every row is
    packed.  ``tokenizer`` is a tokenizer's JSON, see ``encoder``.
    """
    characters = docs.agg(F.sum(F.length(text_column) + 1)).first()[0] or 0
    groups = characters // GROUP_CHARACTERS + 1
    dealt = docs.select(F.col(id_column).cast("long").alias("id"), F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("group"),
                        F.col(text_column).alias("text"))
    encoded = dealt.mapInArrow(_encoded(tokenizer, closing), "id long, group long, ids binary")
    return encoded.groupBy("group").applyInArrow(_pieces(capacity), f"id long, {PIECES}")
