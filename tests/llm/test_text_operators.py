import pytest
from pyspark.sql import functions as F

from stayline.llm.fingerprint import containment, fingerprint, union_fingerprint
from stayline.llm.html_text import main_text
from stayline.llm.language import identify_language, learn_languages
from stayline.llm.licenses import scan_licenses
from stayline.llm.personal_data import find_personal_data, personal_spans, redact
from stayline.llm.quality import _sample, fit_classifier, score_quality


def test_fingerprints_estimate_containment(spark, documents):
    long = " ".join(f"w{i}" for i in range(8000))
    part = " ".join(f"w{i}" for i in range(1000))
    rows = [(1, long), (2, part), (3, long.upper()), (4, None), (5, ""), (6, "tiny"), (7, "Tiny ")]
    prints = {r["doc_id"]: r["f"] for r in documents(rows).select("doc_id", fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[1] == prints[3] and prints[4] == prints[5] == "" and prints[6] == prints[7] != ""
    near = lambda a, b: spark.createDataFrame([(prints[a], prints[b])], "a string, b string").select(containment(F.col("a"), F.col("b"))).first()[0]
    assert near(1, 2) == 1 and near(4, 5) == 1 and near(4, 1) == 0 and near(6, 1) == 0
    both = spark.createDataFrame([(prints[1], prints[2])], "a string, b string").select(union_fingerprint(F.col("a"), F.col("b"))).first()[0]
    assert both == prints[1]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>T</h1><p>a\n b<br>c<p><b>d</article><footer>f</footer>", "T\n\na b c\n\nd"),
    ("<article><p>x</p></article><div class='user comments'><p>A much longer comment than the article</p></div>", "x"),
    ("<script>if (a<b) '</p>'</script><style>p{}</style><p>only this</p><!-- <p>no</p> -->", "only this"),
    ("<main><header><h1>Title</h1></header><div><p>First long paragraph.</p><p>Second long paragraph.</p></div></main>",
     "Title\n\nFirst long paragraph.\n\nSecond long paragraph."),
    ("<p>one<p>two</b></div>&copy", "one\n\ntwo©"),
    ("<article><p>What we did.</p><div class='related-work'><h2>Others</h2><p>They did something else before.</p></div></article>",
     "What we did.\n\nOthers\n\nThey did something else before."),
    ("<article><p>What we did.</p><div class='related-work-links'><ul><li><a href=x>A linked story</a><li><a href=y>Another</a></ul></div></article>",
     "What we did."),
    ("<article><p>What we did.</p><div class='related posts'><p>Our most read story of the whole year</p></div><div id='notice-box'>Accept it</div></article>",
     "What we did."),
    ("<nav><div class='social-policy'><p>A long line within a menu</p></div></nav><p>x</p>", "x"),
])
def test_main_text_of_made_up_pages(page, text):
    assert main_text(page) == text


def test_deep_pages_end():
    assert main_text("<div>" * 30000 + "x") == "x"


# All personal data here is made up.
@pytest.mark.parametrize("text, found", [
    ("write to a.b@c-d.org.", [("email", "a.b@c-d.org", False)]),
    ("jane [at] site [dot] org", [("email", "jane [at] site [dot] org", True)]),
    ("jane at site dot org!", [("email", "jane at site dot org", True)]),
    *[(text, [("email", text, True)]) for text in ("jane ( @ ) site.org", "jane { at } site.org", "jane{@}site.org", "jane@site [ . ] org")],
    ("meet at the site. dot", []),
    ("jane@sitе.org", [("email", "jane@sitе.org", True)]),
    ("4111 1111 1111 1111 4111", []),
    ("4111 1111 1111 1111; 4111111111111112", [("card", "4111 1111 1111 1111", False)]),
    ("10.0.0.255 10.0.0.256 1.2.3", [("ip", "10.0.0.255", False)]),
    ("+1 (415) 555-2671 and +12", [("phone", "+1 (415) 555-2671", False)]),
    ("+one four 1 555 555 26 71", [("phone", "+one four 1 555 555 26 71", True)]),
    ("", []), (None, []),
])
def test_personal_data(text, found):
    assert [(kind, text[start:end], hidden) for kind, start, end, hidden in personal_spans(text)] == found


def test_redaction(documents):
    docs = documents([(1, "é a@b.cd, 10.0.0.1 end"), (2, "none"), (3, None)]).withColumn("found", find_personal_data(F.col("text")))
    assert [r[0] for r in docs.orderBy("doc_id").select(redact(F.col("text"), F.col("found"))).collect()] == ["é [email], [ip] end", "none", None]


def test_license_labels_and_suppression(documents):
    rows = [(1, "Released under the MIT License."), (2, "SPDX-License-Identifier: GPL-3.0"), (3, "the GNU General Public License, version 3 license, CC-BY-NC"),
            (4, None), (5, "no license here"), (6, "Été cc by nc cc by nc"), (7, "Apache License, Version 2.0 " + "w " * 20000 + "under the mit license")]
    found = {r["doc_id"]: r for r in scan_licenses(documents(rows)).collect()}
    labels = {i: sorted({x["label"] for x in r["licenses"]}) for i, r in found.items()}
    assert labels == {1: ["mit"], 2: ["gpl-3"], 3: ["cc-by-nc", "gpl-3"], 4: [], 5: [], 6: ["cc-by-nc"], 7: ["apache-2", "mit"]}
    assert [x["start"] for x in found[6]["phrases"]] == [1, 4] and found[7]["n_words"] == 20009 and found[4]["n_words"] == 0


def test_license_statements_without_the_word_license(documents):
    rows = [(1, "Released under the GNU GPL version 3"), (2, "available\nunder the MIT"), (3, "Published under zlib."), (4, "the bridge under the MIT")]
    assert {r["doc_id"]: [x["label"] for x in r["licenses"]] for r in scan_licenses(documents(rows)).collect()} == {1: ["gpl-3"], 2: ["mit"], 3: ["zlib"], 4: []}


@pytest.fixture(scope="module")
def labels_of(documents):
    def run(texts):
        found = scan_licenses(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
        return [sorted({x["label"] for x in r["licenses"]}) for r in found]
    return run


def test_usual_license_notices(labels_of):
    notices = {"Licensed under Apache 2.0": "apache-2", "licensed under GPLv3.": "gpl-3", "licensed under CC BY-SA 4.0": "cc-by-sa",
               "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
               "under the Creative Commons Attribution-Share Alike 3.0 Unported License": "cc-by-sa",
               "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2",
               "the GNU Lesser General Public License as published by the Free Software Foundation, version 3": "lgpl-3", "the LGPL-2.1 license": "lgpl-2"}
    assert labels_of(notices) == [[label] for label in notices.values()]


def test_opening_sentences_of_license_texts(labels_of):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above notice. ")
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    assert labels_of([
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")",
        bsd, bsd + "2. Neither the name of the holder nor", bsd + "3. All advertising materials must say so. 4. Neither the name of the holder nor",
        fee + ".", fee + ", provided that the above copyright notice", "Permission is hereby granted to leave the room; no warranty.",
    ]) == [["mit"], ["bsd-2"], ["bsd-3"], ["bsd-4"], ["0bsd"], ["isc"], []]


def test_languages_of_held_out_texts(documents):
    words = {"xx": "bala mora tuki nalo sera", "yy": "grok strund vlekt brom"}
    rows = [(i, " ".join(words[lang].split()[(i + k) % 4] for k in range(9)), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    train = documents([r[:2] for r in rows], lang=[r[2] for r in rows])
    test = documents([(1, "tuki mora bala"), (2, "strund grok"), (3, None), (4, "12 !?"), (5, "")], score=list("abcde"))
    found = identify_language(test, learn_languages(train))
    assert found.columns == ["doc_id", "text", "score", "lang_pred", "score_"]
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    nothing = learn_languages(train.where("lang is null"))
    assert {r["lang_pred"] for r in identify_language(test, nothing).collect()} == {"und"}


def test_quality_learns_words_and_sites(documents):
    rows = [(i, f"common text number {i} " + ("spam*** again" if i % 3 == 0 else "plain reading")) for i in range(300)]
    docs = documents(rows, source=[["a", "b", None][i % 3] for i in range(300)], lang=["en"] * 300, quality=["own"] * 300)
    scored = score_quality(docs, fit_classifier(docs, (F.col("doc_id") % 3 != 0,)))
    found = {r["doc_id"]: (r["quality_"] >= 0.5, r["site_rate"]) for r in scored.collect()}
    assert len(found) == 300 and all(good == (i % 3 != 0) for i, (good, _) in found.items())
    assert found[0][1] < 0.3 < 0.7 < found[1][1]
    unlabelled = score_quality(docs, fit_classifier(docs.limit(0), (F.col("doc_id") > 0,)))
    assert {r["quality_"] >= 0.5 for r in unlabelled.collect()} == {True}


def test_copies_of_a_labelled_text_count_once(documents):
    rows = [(i, "one common notice") for i in range(400)] + [(400 + i, f"text {i} " + ("junk" if i % 2 else "fine")) for i in range(400)]
    docs = documents(rows + [(800, None), (801, "")])
    sampled = _sample(docs, (F.col("doc_id") % 2 == 0,), "text", 100)
    assert 50 < sampled.count() < 160 and sampled.select("key").distinct().count() == sampled.count()
    assert _sample(docs, (F.col("doc_id") % 2 == 0,), "text", 10_000).count() == 402
    scored = score_quality(docs.withColumns({"source": F.lit("a"), "lang": F.lit(None).cast("string")}),
                           fit_classifier(docs, (F.col("doc_id") % 2 == 0, F.lit(True))))
    found = {r["doc_id"]: r["quality"] for r in scored.collect()}
    assert len(found) == 802 and all((found[i] >= 0.5) == (i % 2 == 0) for i in range(400, 800))
