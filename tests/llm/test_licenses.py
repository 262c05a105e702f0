import random
import re

from faultline.llm.licenses import BASE, KEYWORDS, license_report, signatures


def brute(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    hits = [(i, label) for p, label in BASE.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
    at = [i for i, _ in hits]
    return len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_base_phrases_equal_brute_force(spark):
    rnd = random.Random(3)
    parts = ["CC", "by", "cc-by", "General Public", "License", "all rights reserved", "é", "rights", "Gnu", "x1"]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", ", ", "\n"]) for _ in range(n)) for n in [*range(12), 50, 90, 400]]
    texts += [None, "", "...", "cc by", "cc by cc by cc", "(all rights reserved)"]
    got = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in got} == {i: brute(t) for i, t in enumerate(texts)}


def test_stated_licenses(spark):
    texts = ["This work is licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: MIT", "Photo: CC BY-SA 4.0 license", "An apache flew by."]
    got = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in got} == {0: ("apache", 1.0), 1: ("mit", 1.0), 2: ("cc-by,cc-by-sa", 1.0), 3: ("", 0.0)}


def test_standard_notices(spark):
    notices = {
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "boost",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "See the Eclipse Public License for details.": "epl",
        "Apache License: released under MIT": "apache,mit",
        "The gplx license is not known.": "",
    }
    got = license_report(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == dict(enumerate(notices.values()))


def test_every_rule_has_a_keyword():
    assert not [phrase for phrase in signatures() if not any(k in phrase for k in KEYWORDS)]
