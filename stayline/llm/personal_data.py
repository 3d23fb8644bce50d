"""Personal data in texts, found through disguises and located in the text as written.

Identifiers are searched twice: in the text itself and in a normalised copy,
where look-alike letters, spelled digits and ``at``/``dot`` disguises are
undone.  The copy remembers which characters each of its pieces came from, so
a find there is reported at its place in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType()), StructField("disguised", BooleanType())]))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other scripts, and full-width forms, that look like ASCII letters, digits or signs.
_LOOK_ALIKE = {ord(a): b for a, b in zip("авеёкмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                                         "abeekmhopctyxijsdqwABEKMHOPCTYXIJSaeiknoptuxABEZHIKMNOPTYX", strict=True)}
_LOOK_ALIKE |= {0xFF01 + i: chr(0x21 + i) for i in range(94)} | {0x2024: ".", 0xFE52: ".", 0xFE6B: "@", 0x2010: "-",
                                                                0x2011: "-", 0x2012: "-", 0x2013: "-", 0x00A0: " "}
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9"}
_DIGIT_WORD = re.compile(r"\b(?:" + "|".join(_DIGITS) + r")\b", re.IGNORECASE)
_BESIDE_DIGIT = re.compile(r"[ -]?(?:[0-9]|\b(?:" + "|".join(_DIGITS) + r")\b)", re.IGNORECASE)
#: Written-out signs, bracketed or between spaces; the first group is the sign's name.
_BRACKETED = r"[\[({<]\s*(at|dot|@|\.)\s*[\])}>]"
_SIGN = re.compile(rf"\s*{_BRACKETED}\s*|\s(at|dot)\s|(@)", re.IGNORECASE)
_BRACKETED_SIGN = re.compile(_BRACKETED, re.IGNORECASE)
_ADDRESS_PART = re.compile(r"[A-Za-z0-9._%+-]{1,64}")
_ANY_DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[str, int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their @ signs in linear time."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the plainly written identifiers, leftmost first and apart within a kind.

    IP parts are at most 255, cards have 14 to 19 digits with a valid Luhn
    sum, and phone numbers 10 to 15 digits after a plus sign.
    """
    found = []
    if "@" in text:
        found += _emails(text)
    if _ANY_DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text)
                  if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _sign_pieces(text: str) -> list[tuple[int, int, str]]:
    """Replacements for disguised signs that join the parts of one address.

    Signs belong together when only an address part stands between them.  They
    count if exactly one of them is an at sign, followed by a dot; a bare word
    "at" needs a written-out dot after it.
    """
    pieces: list[tuple[int, int, str]] = []
    chain: list[tuple[int, int, str, bool]] = []

    def end_chain() -> None:
        ats = [i for i, sign in enumerate(chain) if sign[2] == "@"]
        if len(ats) == 1 and (chain[-1][2] == "." and ats[0] < len(chain) - 1 or chain[ats[0]][3]):
            pieces.extend(sign[:3] for sign in chain)
        chain.clear()

    for found in _SIGN.finditer(text):
        name = (found[1] or found[2] or found[3]).lower()
        if chain and not _ADDRESS_PART.fullmatch(text, chain[-1][1], found.start()):
            end_chain()
        chain.append((*found.span(), "@" if name in ("at", "@") else ".", not found[2]))
    end_chain()
    return pieces


def _digit_pieces(text: str) -> list[tuple[int, int, str]]:
    """Replacements for spelled digits that stand beside another digit."""
    words = [m.span() for m in _DIGIT_WORD.finditer(text)]
    pieces, last = [], -2
    for start, end in words:
        beside = start - last <= 1 or start >= 1 and text[max(0, start - 2):start].strip(" -")[-1:].isdecimal()
        if beside or _BESIDE_DIGIT.match(text, end):
            pieces.append((start, end, _DIGITS[text[start:end].lower()]))
            last = end
    return pieces


def _disguised(text: str) -> list[tuple[str, int, int]]:
    """Identifiers of the normalised text, at their places in the source."""
    plain = text if text.isascii() else text.translate(_LOOK_ALIKE)
    small = plain.lower()
    pieces = _digit_pieces(plain) if any(word in small for word in _DIGITS) else []
    if "dot" in small or _BRACKETED_SIGN.search(plain):
        pieces += _sign_pieces(plain)
    if not pieces and plain == text:
        return []
    # Piece i of the copy starts at copied[i] and stands for the source from origin[i]; odd pieces are replacements.
    parts, copied, origin, length, end = [], [], [], 0, 0
    for start, stop, new in [*sorted(pieces), (len(plain), len(plain), "")]:
        for piece, source in ((plain[end:start], end), (new, start)):
            parts.append(piece)
            copied.append(length)
            origin.append(source)
            length += len(piece)
        end = stop
    origin.append(len(plain))

    def source(position: int, closing: int) -> int:
        i = bisect_right(copied, position) - 1
        return origin[i + 1] if i % 2 and closing else origin[i] + (0 if i % 2 else position - copied[i] + closing)

    return [(kind, source(start, 0), source(end - 1, 1)) for kind, start, end in identifiers("".join(parts))]


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all personal data, by start and then kind.

    A disguised find that touches a plain one of its kind is left out.
    """
    if not text:
        return []
    plain = identifiers(text)
    more = [x for x in _disguised(text) if not any(k == x[0] and s < x[2] and x[1] < e for k, s, e in plain)]
    spans = [(*x, False) for x in plain] + [(*x, True) for x in more]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    names = [f.name for f in SPANS.elementType]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("disguised", pa.bool_())]))
    return pa.array(([dict(zip(names, x, strict=True)) for x in personal_spans(t.as_py())] for t in texts), kind)


def find_personal_data(text: Column) -> Column:
    """Array of (kind, start, end, disguised) per text; positions count code points, the end is exclusive.

    Kinds are email, ip, card and phone.  Null and empty texts have none.
    """
    return _spans(text)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every found span replaced by its kind in brackets; overlapping spans merge into the first."""
    start = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["done"].alias("done")))
        .otherwise(F.struct(s["end"].alias("at"), F.concat(
            acc["done"], F.substring(text, acc["at"].cast("int") + 1, (s["start"] - acc["at"]).cast("int")),
            F.lit("["), s["kind"], F.lit("]")).alias("done"))),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"].cast("int") + 1, F.length(text))))
    return F.when(F.size(spans) > 0, start).otherwise(text)
