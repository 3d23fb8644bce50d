import random

import pytest
from stayline.llm.line_dedup import drop_repeated_lines

LINE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def cleaned(docs):
    return {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}


def test_lines_within_one_word_are_repeats(documents):
    words = LINE.split()
    rows = [(1, LINE), (2, LINE.replace("delta", "DELTA")), (3, " ".join(words[:4] + ["new"] + words[4:])), (4, " ".join(words[1:])),
            (5, " ".join(words[:-1])), (6, " ".join(["x", *words[1:-1], "y"])), (7, f"start\n{LINE}\nend")]
    assert cleaned(documents(rows)) == {1: LINE, 2: "", 3: "", 4: "", 5: "", 6: rows[5][1], 7: "start\nend"}


def test_short_lines_and_odd_texts_stay(documents):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, None), (4, ""), (5, "\n\n"), (6, "one two three four five\nx\none two three four five"), (7, "one two three four six")]
    found = cleaned(documents(rows))
    assert found == {**dict(rows), 6: "one two three four five\nx"}


def test_repeated_and_missing_ids_count_as_one_document(documents):
    rows = [(1, LINE), (1, LINE), (None, LINE), (None, "p q r s t u")]
    assert sorted(r["text"] for r in drop_repeated_lines(documents(rows)).collect()) == ["", LINE, LINE, "p q r s t u"]


def test_a_line_in_many_documents_is_kept_once(documents):
    found = cleaned(documents([(i, f"{LINE}\nonly {i}") for i in range(1, 300)]))
    assert sum(LINE in text for text in found.values()) == 1 and LINE in found[1]


def repeats(a, b):
    """Whether two lines are equal, or within one word of each other and long enough for that."""
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    if a == b:
        return True
    if len(b) < 10 or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lines_equal_brute_force(documents):
    rng = random.Random(8)
    bases = [[rng.choice("abcdefgh") for _ in range(n)] for n in (4, 5, 8, 9, 9, 10, 10, 11, 14, 30) for _ in range(2)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(words))
            words[i:i + 1] = rng.choice([[], ["x"], [rng.choice("yz")], [words[i], "v"]])
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(6)))) for i in range(150)]
    earlier, want = [], {}
    for i, text in rows:
        kept, lines = [], text.split("\n")
        for at, one in enumerate(lines):
            if len(one.split(" ")) < 5 or not (one in lines[:at] or any(repeats(one, other) for other in earlier)):
                kept.append(one)
        earlier += [one for one in lines if len(one.split(" ")) >= 5]
        want[i] = "\n".join(kept)
    rng.shuffle(rows)
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(rows)).collect()} == want


def test_steps_of_a_list_stay_and_unspaced_lines_repeat(documents):
    steps = "\n".join(f"Step {i} turn the handle to the left until it clicks once" for i in range(6))
    thai, short = "ประเทศไทยมีประชากรมากกว่าหกสิบล้านคน", "你好世界"
    found = drop_repeated_lines(documents([(1, steps), (2, f"{thai}\n{short}"), (3, f"new\n{thai}\n{short}")])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: steps, 2: f"{thai}\n{short}", 3: f"new\n{short}"}
