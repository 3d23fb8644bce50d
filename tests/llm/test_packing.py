import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayline.llm import packing
from stayline.llm.packing import even_windows, pack_documents, packed


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def model(vocabulary):
    return Tokenizer.from_str(vocabulary)


def test_windows_are_nearly_equal():
    rng = random.Random(4)
    sizes = [rng.randrange(1, 900) for _ in range(3000)]
    windows = even_windows(sizes, 70)
    assert sorted(i for w in windows for i in w) == list(range(3000))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert len(sums) == 70 and max(sums) - min(sums) <= 3


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 200), max_size=60), st.sampled_from([16, 50, 64]))
def test_every_token_has_one_place(lengths, capacity):
    sequences = packed(lengths, capacity)
    places = [(i, at) for pieces in sequences for i, start, n in pieces for at in range(start, start + n)]
    assert sorted(places) == [(i, at) for i, n in enumerate(lengths) for at in range(n)]
    assert all(0 < sum(n for _, _, n in pieces) <= capacity for pieces in sequences)


@settings(max_examples=200, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'sdABÉé́ \x01\x1c\x85ﬁ1.<|>"), st.characters(codec="utf-8")), max_size=40))
def test_words_encoded_alone_give_the_ids_of_the_text(text, vocabulary, model):
    ids = np.frombuffer(packing.encoder(vocabulary)([text])[0], "<u4").tolist()
    assert ids == model.encode(text, add_special_tokens=False).ids


def test_words_of_letters_skip_the_text_rules(vocabulary, model, monkeypatch):
    seen, together = [], packing._ids_together
    monkeypatch.setattr(packing, "_loaded", {})
    monkeypatch.setattr(packing, "_ids_together", lambda model, words: seen.extend(words) or together(model, words))
    latin = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
    text = f"Été, WORD word! it's {latin} {latin.lower()}zZ x2"
    ids = np.frombuffer(packing.encoder(vocabulary)([text])[0], "<u4").tolist()
    assert ids == model.encode(text, add_special_tokens=False).ids
    assert set(seen) - {""} == {",", "!", "it's", "x2"}


def test_sequences_hold_all_documents(spark, documents, vocabulary, model, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_CHARACTERS", 100_000)
    monkeypatch.setattr(packing, "PART_CHARACTERS", 1_000)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["one", "Two", "trois", "vier!"]) for _ in range(rng.randrange(700))) for _ in range(400)]
    rows = list(enumerate([*texts, None, "", "word " * 30_000, "<|endoftext|> a"]))
    pieces = pack_documents(documents(rows, id=["x"] * len(rows)), vocabulary).collect()
    found, sequences = {}, {}
    for r in pieces:
        found.setdefault(r["id"], []).append((r["start"], r["length"], bytes(r["ids"]), r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in rows:
        want = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        parts = sorted(found[i])
        assert b"".join(ids for _, _, ids, _ in parts) == want and {n for *_, n in parts} == {len(want) // 4}
        assert [start for start, *_ in parts] == [sum(n for _, n, *_ in parts[:k]) for k in range(len(parts))]
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    used = sum(r["length"] for r in pieces)
    assert max(sum(n for _, n in parts) for parts in sequences.values()) <= 4096 and used > 0.9 * 4096 * len(sequences)


def test_no_documents(documents, vocabulary):
    assert pack_documents(documents([]), vocabulary).count() == 0
