"""Find license statements in texts by signature rules with priorities.

Three sorts of rules, from weak to strong: statements made of a license's name
("licensed under the NAME"), standard notices and addresses, and sentences of
the license texts themselves. Where two rules have the same words the stronger
one labels them, and a match that lies inside another one is dropped. Only
texts with a telling keyword are searched. All of it is SQL functions over the
text's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Names of licenses, as words in lower case.
NAMES = {
    "afl": ("academic free license",),
    "agpl": ("agpl", "gnu affero general public license", "affero gpl"),
    "apache": ("apache", "apache 2 0", "apache license version 2 0", "apache software license", "apache license", "apache license 2 0", "asl 2 0"),
    "artistic": ("artistic license", "artistic 2 0"),
    "boost": ("boost software license", "boost software license version 1 0", "bsl 1 0"),
    "bsd": ("bsd", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "simplified bsd", "new bsd", "modified bsd"),
    "cc-by": ("creative commons attribution", "cc by 4 0", "cc by 3 0"),
    "cc-by-nc": ("creative commons attribution noncommercial", "cc by nc", "cc by nc 4 0"),
    "cc-by-nd": ("creative commons attribution noderivatives", "cc by nd", "cc by nd 4 0"),
    "cc-by-nc-nd": ("creative commons attribution noncommercial noderivatives", "cc by nc nd", "cc by nc nd 4 0"),
    "cc-by-nc-sa": ("creative commons attribution noncommercial sharealike", "cc by nc sa", "cc by nc sa 4 0"),
    "cc-by-sa": ("creative commons attribution sharealike", "cc by sa", "cc by sa 4 0", "cc by sa 3 0"),
    "cc0": ("cc0", "cc0 1 0", "creative commons zero"),
    "cddl": ("cddl", "common development and distribution license"),
    "epl": ("eclipse public license", "epl 2 0"),
    "eupl": ("eupl", "european union public licence"),
    "gfdl": ("gfdl", "gnu free documentation license"),
    "gpl": ("gpl", "gplv2", "gplv3", "gpl 2 0", "gpl 3 0", "gnu gpl", "gnu general public license"),
    "isc": ("isc",),
    "lgpl": ("lgpl", "lgpl 2 1", "lgpl 3 0", "gnu lgpl", "gnu lesser general public license", "gnu library general public license"),
    "mit": ("mit", "mit x11", "expat"),
    "mpl": ("mpl", "mpl 2 0", "mozilla public license", "mozilla public license v 2 0", "mozilla public license version 2 0"),
    "odbl": ("odbl", "open database license"),
    "ofl": ("sil open font license", "ofl 1 1"),
    "unlicense": ("unlicense",),
    "wtfpl": ("wtfpl",),
    "zlib": ("zlib",),
}
#: How a text states its license; NAME stands for a license's name.
FORMS = (*[f"{verb} under {article}NAME" for verb in ("licensed", "released", "distributed", "available", "published", "provided") for article in ("", "the ", "a ", "an ")],
         "under the terms of the NAME", "under the terms of a NAME", "under the terms and conditions of the NAME", "subject to the NAME",
         "spdx license identifier NAME", "NAME license", "NAME licence")
#: Standard notices and addresses of licenses.
NOTICES = {
    "agpl": ("www gnu org licenses agpl",),
    "apache": ("www apache org licenses license 2 0", "you may not use this file except in compliance with the license"),
    "artistic": ("the same terms as perl itself",),
    "boost": ("www boost org license 1 0",),
    "bsd": ("use of this source code is governed by a bsd style license", "opensource org licenses bsd"),
    "cc-by": ("creativecommons org licenses by",),
    "cc-by-nc": ("creativecommons org licenses by nc",),
    "cc-by-nc-nd": ("creativecommons org licenses by nc nd",),
    "cc-by-nc-sa": ("creativecommons org licenses by nc sa",),
    "cc-by-nd": ("creativecommons org licenses by nd",),
    "cc-by-sa": ("creativecommons org licenses by sa",),
    "cc0": ("creativecommons org publicdomain zero",),
    "gfdl": ("www gnu org licenses fdl",),
    "gpl": ("www gnu org licenses gpl",),
    "lgpl": ("www gnu org licenses lgpl",),
    "mit": ("use of this source code is governed by an mit style license", "opensource org licenses mit"),
    "mpl": ("this source code form is subject to the terms of the mozilla public license", "mozilla org mpl"),
    "odbl": ("opendatacommons org licenses odbl",),
    "ofl": ("scripts sil org ofl",),
}
#: Sentences of the license texts.
SENTENCES = {
    "agpl": ("remote network interaction use with the gnu general public license",),
    "apache": ("terms and conditions for use reproduction and distribution", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    "boost": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",),
    "bsd": ("redistribution and use in source and binary forms", "redistributions of source code must retain the above copyright notice"),
    "cc0": ("affirmer hereby overtly fully permanently irrevocably and unconditionally waives",),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
            "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    "lgpl": ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",),
    "mit": ("permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    "ofl": ("permission is hereby granted free of charge to any person obtaining a copy of the font software",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "wtfpl": ("do what the fuck you want to public license",),
    "zlib": ("the origin of this software must not be misrepresented", "altered source versions must be plainly marked as such"),
}
#: Every rule's phrase holds one of these.
KEYWORDS = ("licen", "all rights reserved", "cc by", "released", "distributed under", "available under", "published under", "provided under",
            "under the terms", "subject to the", "hereby", "redistribution", "terms and conditions", "same terms", "publicdomain", "mozilla org mpl",
            "sil org ofl", "this software must", "altered source")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signatures() -> dict[str, tuple[str, int]]:
    """Every phrase to find, with its label and priority."""
    rules = {phrase: (label, 0) for phrase, label in BASE.items()}
    for label, names in NAMES.items():
        for name in names:
            rules |= {form.replace("NAME", name): (label, 1) for form in FORMS}
            if name.endswith(("license", "licence")) or name.startswith("apache license"):
                rules[name] = (label, 1)
            if name.startswith("creative commons"):
                rules |= {f"{name} {version} {place} license": (label, 1) for version in ("2 0", "2 5", "3 0", "4 0") for place in ("international", "unported", "generic")}
    for priority, phrases in ((2, NOTICES), (3, SENTENCES)):
        rules |= {phrase: (label, priority) for label, found in phrases.items() for phrase in found}
    return rules


def _pattern(phrases: list[str]) -> str:
    """A phrase between blanks; the blank after it is left for the next one."""
    return f" ({'|'.join(phrases)})(?= )"


def _every_start(phrases: list[str]) -> str:
    """The longest phrase after each blank, also inside other phrases; shared beginnings are tried once."""
    tree: dict = {}
    for phrase in phrases:
        node = tree
        for word in phrase.split():
            node = node.setdefault(word, {})
        node[""] = {}

    def choice(node: dict) -> str:
        return "(?:" + "|".join(word + rest(after) for word, after in node.items() if word) + ")"

    def rest(node: dict) -> str:
        return "" if node.keys() == {""} else f"(?: {choice(node)}){'?' if '' in node else ''}(?= )"

    return f" (?=({choice(tree)}) )"


def _outermost(phrases: Column, between: Column) -> Column:
    """The phrases that don't lie inside an earlier one; ``between`` is the text cut at the blank before each."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("end"), F.array().cast("array<string>").alias("kept"))

    def step(s: Column, x: Column) -> Column:
        at = s.at + F.char_length(x.before) + 1
        end = at + F.char_length(x.phrase)
        return F.struct(at.alias("at"), F.greatest(s.end, end).alias("end"), F.when(end > s.end, F.array_append(s.kept, x.phrase)).otherwise(s.kept).alias("kept"))

    placed = F.zip_with(phrases, F.slice(between, F.lit(1), F.size(phrases)), lambda p, b: F.struct(p.alias("phrase"), b.alias("before")))
    return F.aggregate(placed, start, step, lambda s: s.kept)


def spaced_words(text: str) -> Column:
    """The text's words in lower case, each with a blank before and after it."""
    t = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), t, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _blanks(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _labels(phrases: Column, rules: dict[str, str]) -> Column:
    table = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule])
    return F.transform(phrases, lambda p: F.element_at(table, p))


def license_report(docs: DataFrame) -> DataFrame:
    """License labels of each document, and where the base phrases stand.

    ``score`` is 1 for a stated license, 0.5 for a base phrase alone and 0 for
    nothing. NULL and empty texts have no words and no labels.
    """
    rules = signatures()
    nothing = F.array().cast("array<string>")
    base, every = _pattern(list(BASE)), _every_start(list(rules))
    telling = F.col("w").rlike("|".join(KEYWORDS))
    words = docs.select("doc_id", spaced_words("text").alias("w"))
    found = words.select(
        "doc_id", (_blanks(F.col("w")) - 1).alias("n_words"),
        F.when(telling, F.regexp_extract_all("w", F.lit(base), F.lit(1))).otherwise(nothing).alias("base"),
        F.when(telling, _outermost(F.regexp_extract_all("w", F.lit(every), F.lit(1)), F.split("w", every))).otherwise(nothing).alias("all"),
        F.when(telling, F.split("w", base)).otherwise(nothing).alias("between"))
    hit = F.size("base") > 0
    last_size = _blanks(F.element_at("base", -1)) + 1
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    stated = F.size(F.filter("all", lambda p: ~p.isin(list(BASE)))) > 0
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.when(hit, _blanks(F.get("between", F.lit(0)))).alias("first_word"),
        F.when(hit, F.col("n_words") - (_blanks(F.element_at("between", -1)) - 1) - last_size).alias("last_word"),
        joined(_labels(F.col("base"), BASE)).alias("base_labels"),
        joined(F.concat(_labels(F.col("base"), BASE), _labels(F.col("all"), {phrase: label for phrase, (label, _) in rules.items()}))).alias("labels"),
        F.when(stated, 1.0).when(hit, 0.5).otherwise(0.0).alias("score"))
