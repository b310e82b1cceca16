import re

from flowlens.llm.licences import MARKER, RULES, SENTENCES, licences

SCHEMA = "doc_id long, text string, licences string"


def test_every_known_sentence_has_a_marker():
    assert all(re.search(MARKER, text) for text in SENTENCES.values())


def test_rules_need_their_sentences_in_order(spark):
    s = SENTENCES
    rows = [
        ("Prose here.\n" + s["apache-named"] + ".", ["Apache-2.0"]),
        ("a | b |\n" + s["mit-named"] + ".\nmore", ["MIT"]),
        ("RELEASED UNDER THE MIT LICENCE!", ["MIT"]),
        (s["gpl3-named"] + ". " + s["cc-by-nc"] + ".", ["CC-BY-NC-4.0", "GPL-3.0-only"]),
        (s["mit-grant"].replace("free of", "free\n  of") + ":\n\n" + s["mit-notice"] + ".", ["MIT"]),
        (s["mit-notice"] + ". " + s["mit-grant"] + ".", []),
        (s["bsd-permit"] + ":\n1. " + s["bsd-source"] + ".\n2. " + s["bsd-binary"] + ".", ["BSD-2-Clause"]),
        (". ".join(s[k] for k in ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse")), ["BSD-3-Clause"]),
        (s["gpl-free"] + ": " + s["gpl2-terms"] + "; " + s["gpl2-later"] + ".", ["GPL-2.0-or-later"]),
        (s["gpl-free"] + ": " + s["gpl3-grant"] + ".", ["GPL-3.0-or-later"]),
        (f"{s['bsd-permit']}:\n\n 1) {s['bsd-source']}.\n\n 2) {s['bsd-binary']}.\n\n (3) " + s["bsd-endorse"].replace(
            "the copyright holder", "Example Inc.\n    and Söhne") + ".", ["BSD-3-Clause"]),
        (f"{s['bsd-permit']}: (a) {s['bsd-source']}; (b) {s['bsd-binary']}.", ["BSD-2-Clause"]),
        (f"{s['library-free']}; {s['lgpl-terms']}; {s['lgpl21-later']}.", ["LGPL-2.1-or-later"]),
        ("# SPDX-License-Identifier: (Apache-2.0 OR MIT) AND EUPL-1.2\nimport this", ["Apache-2.0", "EUPL-1.2", "MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: \n none", []),
        ("The licence was lost. See the Apache License.", []), (None, []), ("", []), ("license " * 3000, []),
    ]
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r.licences for r in licences(df).collect()}
    assert got == {i: wanted for i, (_, wanted) in enumerate(rows)}
    assert licences(df.limit(0)).count() == 0


def test_each_rule_is_recognised_alone(spark):
    df = spark.createDataFrame([(i, ". ".join(SENTENCES[k] for k in order) + ".", "x")
                                for i, (_, order) in enumerate(RULES)], SCHEMA)
    assert {r.doc_id: r.licences for r in licences(df).collect()} == {i: [name] for i, (name, _) in enumerate(RULES)}
