"""License statements in texts, found by ordered signature rules.

A rule is a pattern over the text's words with a label, a priority and a
keyword.  The keyword must occur in the text before the pattern is tried.  A
detection inside another one's words is dropped if the other's rule has
priority, or the same priority and more words.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import free_name

#: Phrases that always count: words in order, and their label.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

#: Version and kind of a Creative Commons license.
_PORT = "(?: [1-4] [05])?(?: (?:international|unported|generic))?"

#: Label: (keyword, pattern of the license's name, its identifier in SPDX tags), as lower-case words.
LICENSES = {
    "0bsd": ("bsd", "(?:zero clause|0) bsd", "0bsd"),
    "afl-3": ("academic", "academic free license(?: version| v)? 3(?: 0)?", "afl 3 0"),
    "agpl-3": ("affero", "(?:gnu )?affero general public license(?: version| v)? 3(?: 0)?", "agpl 3 0"),
    "apache-1": ("apache", "apache(?: software)? license(?: version| v)? 1(?: [01])?", "apache 1 [01]"),
    "apache-2": ("apache", "apache(?: software)? license(?: version| v)? 2(?: 0)?", "apache 2 0"),
    "artistic-2": ("artistic", "artistic license(?: version| v)? 2(?: 0)?", "artistic 2 0"),
    "bsd-2": ("bsd", "(?:2|two) clause bsd|simplified bsd|freebsd", "bsd 2 clause"),
    "bsd-3": ("bsd", "(?:3|three) clause bsd|new bsd|modified bsd|revised bsd", "bsd 3 clause"),
    "bsd-4": ("bsd", "(?:4|four) clause bsd|original bsd", "bsd 4 clause"),
    "bsl-1": ("boost", "boost software license(?: version| v)?(?: 1 0)?", "bsl 1 0"),
    "busl-1": ("business", "business source license(?: version| v)?(?: 1 1)?", "busl 1 1"),
    "cc-by": ("attribution", "(?:creative commons|cc) attribution" + _PORT, "cc by [1-4] 0"),
    "cc-by-nc": ("attribution", "(?:creative commons|cc) attribution non ?commercial" + _PORT, "cc by nc [1-4] 0"),
    "cc-by-nc-nd": ("attribution", "(?:creative commons|cc) attribution non ?commercial no ?derivatives" + _PORT, "cc by nc nd [1-4] 0"),
    "cc-by-nc-sa": ("attribution", "(?:creative commons|cc) attribution non ?commercial share ?alike" + _PORT, "cc by nc sa [1-4] 0"),
    "cc-by-nd": ("attribution", "(?:creative commons|cc) attribution no ?derivatives" + _PORT, "cc by nd [1-4] 0"),
    "cc-by-sa": ("attribution", "(?:creative commons|cc) attribution share ?alike" + _PORT, "cc by sa [1-4] 0"),
    "cc0-1": ("cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    "cddl-1": ("distribution", "common development and distribution license(?: version| v)?(?: 1 [01])?", "cddl 1 [01]"),
    "cecill-2": ("cecill", "cecill(?: free software)?(?: license)?(?: version| v)?(?: 2 [01])?", "cecill 2 [01]"),
    "cpal-1": ("attribution", "common public attribution license(?: version| v)?(?: 1 0)?", "cpal 1 0"),
    "ecl-2": ("educational", "educational community license(?: version| v)?(?: 2 0)?", "ecl 2 0"),
    "elastic-2": ("elastic", "elastic license(?: version| v)?(?: 2 0)?", "elastic 2 0"),
    "epl-1": ("eclipse", "eclipse public license(?: version| v)? 1(?: 0)?", "epl 1 0"),
    "epl-2": ("eclipse", "eclipse public license(?: version| v)? 2(?: 0)?", "epl 2 0"),
    "eupl-1": ("european", "european union public licen[cs]e(?: version| v)?(?: 1 [0-2])?", "eupl 1 [0-2]"),
    "gfdl-1": ("documentation", "gnu free documentation license(?: version| v)?(?: 1 [1-3])?", "gfdl 1 [1-3]"),
    "gpl-1": ("gnu", "gnu (?:general public license|gpl)(?: version| v)? 1(?: 0)?", "gpl 1 0"),
    "gpl-2": ("gnu", "gnu (?:general public license|gpl)(?: version| v)? 2(?: 0)?", "gpl 2 0"),
    "gpl-3": ("gnu", "gnu (?:general public license|gpl)(?: version| v)? 3(?: 0)?", "gpl 3 0"),
    "isc": ("isc", "isc", "isc"),
    "lgpl-2": ("lesser", "(?:gnu )?lesser general public license(?: version| v)? 2(?: [01])?", "lgpl 2 [01]"),
    "lgpl-3": ("lesser", "(?:gnu )?lesser general public license(?: version| v)? 3(?: 0)?", "lgpl 3 0"),
    "lppl-1": ("latex", "latex project public license(?: version| v)?(?: 1 [0-3][abc]?)?", "lppl 1 [0-3][abc]?"),
    "mit": ("mit", "mit(?: x11)?|expat", "mit"),
    "mit-0": ("mit", "mit no attribution", "mit 0"),
    "mpl-1": ("mozilla", "mozilla public license(?: version| v)? 1(?: [01])?", "mpl 1 [01]"),
    "mpl-2": ("mozilla", "mozilla public license(?: version| v)? 2(?: 0)?", "mpl 2 0"),
    "ms-pl": ("microsoft", "microsoft public license|ms pl", "ms pl"),
    "ms-rl": ("microsoft", "microsoft reciprocal license|ms rl", "ms rl"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", "ncsa"),
    "odbl-1": ("database", "open (?:data commons open )?database license(?: version| v)?(?: 1 0)?", "odbl 1 0"),
    "odc-by-1": ("commons", "open data commons attribution license(?: version| v)?(?: 1 0)?", "odc by 1 0"),
    "ofl-1": ("font", "(?:sil )?open font license(?: version| v)?(?: 1 [01])?", "ofl 1 [01]"),
    "openssl": ("openssl", "openssl", "openssl"),
    "osl-3": ("open", "open software license(?: version| v)?(?: 3 0)?", "osl 3 0"),
    "pddl-1": ("dedication", "public domain dedication and license(?: version| v)?(?: 1 0)?", "pddl 1 0"),
    "php-3": ("php", "php license(?: version| v)?(?: 3 0[01]?)?", "php 3 0[01]?"),
    "postgresql": ("postgresql", "postgresql", "postgresql"),
    "python-2": ("python", "python(?: software foundation)? license(?: version| v)?(?: 2 0)?", "python 2 0"),
    "ruby": ("ruby", "ruby license", "ruby"),
    "sspl-1": ("server", "server side public license(?: version| v)?(?: 1 0)?", "sspl 1 0"),
    "unlicense": ("unlicense", "(?:the )?unlicense", "unlicense"),
    "upl-1": ("universal", "universal permissive license(?: version| v)?(?: 1 0)?", "upl 1 0"),
    "vim": ("vim", "vim license", "vim"),
    "w3c": ("w3c", "w3c(?: software)?(?: notice and)? license", "w3c"),
    "wtfpl": ("wtfpl", "wtfpl", "wtfpl"),
    "x11": ("x11", "x11 license", "x11"),
    "zlib": ("zlib", "zlib(?: libpng)?", "zlib"),
    "zpl-2": ("zope", "zope public license(?: version| v)?(?: 2 [01])?", "zpl 2 [01]"),
}

#: Label: (keyword, pattern of the license's usual short name).
SHORT_NAMES = {
    "agpl-3": ("agpl", "(?:gnu )?agpl ?v? ?3(?: 0)?"),
    "apache-1": ("apache", "apache v? ?1(?: [01])?"),
    "apache-2": ("apache", "apache v? ?2(?: 0)?"),
    "artistic-2": ("artistic", "artistic 2(?: 0)?"),
    "bsd-2": ("bsd", "bsd 2(?: clause)?"),
    "bsd-3": ("bsd", "bsd 3(?: clause)?"),
    "bsd-4": ("bsd", "bsd 4(?: clause)?"),
    "bsl-1": ("bsl", "bsl 1 0"),
    "busl-1": ("sl 1 1", "(?:busl|bsl) 1 1"),
    "cc-by": ("cc by", "cc by(?: [1-4] [05])?"),
    "cc-by-nc": ("cc by nc", "cc by nc(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    "cc-by-nd": ("cc by nd", "cc by nd(?: [1-4] [05])?"),
    "cc-by-sa": ("cc by sa", "cc by sa(?: [1-4] [05])?"),
    "cddl-1": ("cddl", "cddl(?: ?v? ?1 [01])?"),
    "epl-1": ("epl", "epl ?v? ?1(?: 0)?"),
    "epl-2": ("epl", "epl ?v? ?2(?: 0)?"),
    "eupl-1": ("eupl", "eupl(?: ?v? ?1 [0-2])?"),
    "gfdl-1": ("gfdl", "(?:gnu )?gfdl(?: ?v? ?1 [1-3])?"),
    "gpl-1": ("gpl", "gpl ?v? ?1(?: 0)?"),
    "gpl-2": ("gpl", "gpl ?v? ?2(?: 0)?"),
    "gpl-3": ("gpl", "gpl ?v? ?3(?: 0)?"),
    "lgpl-2": ("lgpl", "(?:gnu )?lgpl ?v? ?2(?: [01])?"),
    "lgpl-3": ("lgpl", "(?:gnu )?lgpl ?v? ?3(?: 0)?"),
    "mpl-1": ("mpl", "mpl ?v? ?1(?: [01])?"),
    "mpl-2": ("mpl", "mpl ?v? ?2(?: 0)?"),
    "odbl-1": ("odbl", "odbl(?: ?v? ?1 0)?"),
    "ofl-1": ("ofl", "(?:sil )?ofl(?: ?v? ?1 [01])?"),
    "osl-3": ("osl", "osl ?v? ?3(?: 0)?"),
    "sspl-1": ("sspl", "sspl(?: ?v? ?1(?: 0)?)?"),
}

_FSF = " as published by the free software foundation(?: either)? version "
_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_FEE = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

#: (label, keyword, pattern): sentences from the licenses' texts and their usual notices.
TEXTS = (
    ("0bsd", "hereby", _FEE + "(?! provided)"),
    ("agpl-3", "affero", "gnu affero general public license" + _FSF + "3"),
    ("bsd-2", "redistribution", _BSD),
    ("bsd-3", "redistribution", _BSD + "(?: (?!advertising )[^ ]+){1,150}? (?:neither the name|the name of)"),
    ("bsd-4", "redistribution", _BSD + "(?: [^ ]+){1,150}? all advertising materials"),
    ("bsl-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("cc0-1", "waived", "waived all copyright and related or neighboring rights"),
    ("gpl-1", "gnu", "gnu general public license" + _FSF + "1"),
    ("gpl-2", "gnu", "gnu general public license" + _FSF + "2"),
    ("gpl-3", "gnu", "gnu general public license" + _FSF + "3"),
    ("isc", "hereby", _FEE + " provided that the above copyright notice"),
    ("lgpl-2", "gnu", "gnu (?:lesser|library) general public license" + _FSF + "2(?: 1)?"),
    ("lgpl-3", "lesser", "gnu lesser general public license" + _FSF + "3"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", "do what the fuck you want to public license"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
)

#: Before a license's name; what follows need not hold the word license.
_UNDER = "(?:licensed|released|distributed|available|published|provided|redistributed) under"

#: (priority, what stands before the name, after it, use the tag's identifier): most telling first.
SETTINGS = (
    (4, "spdx license identifier ", "", True),
    (3, _UNDER + " (?:the |an? )?(?:terms of )?(?:the |an? )?", "(?: licen[cs]e)?", False),
    (2, "(?:covered by|subject to|governed by|see) (?:the )?(?:terms of )?(?:the )?", " licen[cs]e", False),
    (1, "(?:the )?", " licen[cs]e", False),
)
#: Texts without any of these, and without ``_UNDER``, have no license statement.
GATES = ("licen", "cc by", "cc-by", "cc0", "hereby", "redistribution", "unencumbered", "waived", "warranty")

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules() -> list[dict]:
    """All rules, most telling first: base phrases, the licenses' own texts, then every name in every setting."""
    rules = [{"label": label, "priority": 9, "keyword": phrase.split()[-2], "pattern": phrase} for phrase, label in PHRASES]
    rules += [{"label": label, "priority": 5, "keyword": keyword, "pattern": pattern} for label, keyword, pattern in TEXTS]
    for priority, before, after, tag in SETTINGS:
        for label, (keyword, name, identifier) in LICENSES.items():
            rules.append({"label": label, "priority": priority, "keyword": "spdx" if tag else keyword,
                          "pattern": f"{before}(?:{identifier if tag else name}){after}"})
        if not tag:
            rules += [{"label": label, "priority": priority, "keyword": keyword, "pattern": f"{before}(?:{name}){after}"}
                      for label, (keyword, name) in SHORT_NAMES.items()]
    return rules


def _detections(words: Column, rules: list[dict]) -> Column:
    """(label, priority, start, size) of every place where a rule's words stand; ``words`` has a space around each word.

    A pattern is matched together with what stands before it, so the matches'
    lengths in words give the places.
    """
    table = F.from_json(F.lit(json.dumps(rules)), "array<struct<label string, priority int, keyword string, pattern string>>")
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    def places(rule: Column) -> Column:
        gaps = F.regexp_extract_all(words, F.concat(F.lit(r"(?s)\G(.*?) (?="), rule["pattern"], F.lit(" )")), F.lit(1))
        found = F.regexp_extract_all(words, F.concat(F.lit(" (?=("), rule["pattern"], F.lit(") )")), F.lit(1))
        starts = F.aggregate(gaps, F.array().cast("array<int>"), lambda acc, gap: F.concat(
            acc, F.array(F.when(F.size(acc) == 0, spaces(gap)).otherwise(F.element_at(acc, -1) + spaces(gap) + 1))))
        return F.transform(F.arrays_zip(starts.alias("start"), found.alias("text")), lambda x: F.struct(
            rule["label"].alias("label"), rule["priority"].alias("priority"), x["start"].cast("long").alias("start"),
            (spaces(x["text"]) + 1).cast("long").alias("size")))

    tried = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    return F.flatten(F.transform(tried, places))


def _inside(a: Column, b: Column) -> Column:
    """Whether detection ``a`` lies within ``b`` and gives way to it."""
    within = (a["start"] >= b["start"]) & (a["start"] + a["size"] <= b["start"] + b["size"])
    return within & ((b["priority"] > a["priority"]) | ((b["priority"] == a["priority"]) & (b["size"] > a["size"])))


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``licenses``, both arrays of (label, priority, start, size).

    ``phrases`` holds every place of a base phrase, ``licenses`` all detections
    left after suppression.  Places count words from 0: runs of letters and
    digits, where every character outside ASCII is a letter; A-Z count as a-z.
    A null text is empty.  The scan needs no shuffle.  Where ``docs`` has
    columns of these names, the results' names end in an underscore.
    """
    text, norm, every = F.coalesce(F.col(text_column), F.lit("")), free_name(docs, "license_words"), free_name(docs, "license_finds")
    small = F.lower(text)
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | F.contains(small, F.lit(gate))
    gated = gated | F.contains(F.regexp_replace(F.when(F.contains(small, F.lit("nc")) & F.contains(small, F.lit("cc")), small), _GAP, " "), F.lit("cc by nc"))
    gated = gated | F.when(F.contains(small, F.lit("under")), small).rlike(_UNDER.replace(" ", _GAP))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.when(F.coalesce(gated, F.lit(False)), F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, upper, upper.lower()), _GAP, " ")), F.lit(" ")))
    found = docs.withColumn(norm, words).withColumn(every, F.coalesce(_detections(F.col(norm), signature_rules()), F.array()))
    kept = F.filter(every, lambda a: ~F.exists(every, lambda b: _inside(a, b)))
    return found.select(*docs.columns, F.regexp_count(text, F.lit(_WORD)).cast("long").alias(free_name(docs, "n_words")),
                        F.filter(every, lambda a: a["priority"] == 9).alias(free_name(docs, "phrases")),
                        kept.alias(free_name(docs, "licenses")))
