"""Finding licence statements in text by the Dice coefficient over word pairs.

Each line, and each paragraph of several lines, is normalised to lower-case words and
compared with templates of licence statements. Two sets of word pairs of sizes a and b
have a Dice coefficient of at most 2 min(a, b) / (a + b), so only templates of a size
near that of the line are compared at all.

A statement may also stand among other words. Runs of words as long as a template are
compared with it wherever they hold one of its key pairs: so many of its pairs that a
similar run can't lack them all. Texts without the most telling word of any key pair are
passed over at once.

Licences differ in single words that hardly move the coefficient. So version numbers, words
like NC, ND or "lesser", and negations must be the same in a statement and its template, and a
negation shortly before a statement voids it.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8

#: Names of the Creative Commons licences, short and long.
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
#: Licence and the wording of a statement or notice that puts a text under it.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short, _ in CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {scope} License.")
      for short, long in CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
)
#: Licences that open alike: the first becomes the second if the text also has this clause.
CLAUSES = (("BSD-2-Clause", "BSD-3-Clause", r"neither\W+the\W+names?\W+of\W"),)
#: Besides numbers, words that make another licence or none of a statement.
DECISIVE = ("nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike", "lesser", "library", "affero",
            "not", "never", "no", "nor", "cannot", "without", "isn", "aren", "wasn", "unless")
#: Words of templates that most texts have.
EVERYDAY = ("a", "all", "an", "and", "any", "are", "at", "be", "by", "can", "file", "following", "for", "free", "from", "if", "in", "is", "it", "may", "met", "obtain", "of", "on",
            "one", "or", "other", "person", "program", "project", "provided", "purpose", "related", "rights", "source", "subject", "terms", "that", "the", "this", "to", "under",
            "use", "version", "was", "with", "without", "work", "you")
_NEGATED = r"(?i)\b(?:not|never|no|nor|cannot|without|unless|\w+n['’]t)\b[^.!?;:\r\n]*$"


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _template_pairs(text: str) -> list[str]:
    words = _template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _template_marks(text: str) -> list[str]:
    return sorted({w for x in _template_words(text) if (w := re.sub(r"^v(?=\d)", "", x)).isdigit() or w in DECISIVE})


def _marks(words: Column) -> Column:
    """Numbers and decisive words among ``words``, sorted."""
    plain = F.transform(words, lambda w: F.regexp_replace(w, "^v(?=[0-9])", ""))
    return F.array_sort(F.array_distinct(F.filter(plain, lambda w: w.rlike("^[0-9]+$") | w.isin(*DECISIVE))))


def _described(unit: Column) -> Column:
    """Struct of ``unit``: its ``text``, the distinct ``pairs`` of neighbouring words (none if it has fewer than two), and its ``marks``."""
    words = F.split(F.trim(F.regexp_replace(F.lower(unit), r"[^\p{L}\p{N}]+", " ")), " ")
    pair = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.concat_ws(" ", F.element_at(w, i), F.element_at(w, i + 1)))
    pairs = lambda w: F.when(F.size(w) > 1, F.array_distinct(pair(w))).otherwise(F.array().cast("array<string>"))
    return _let(words, lambda w: F.struct(unit.alias("text"), pairs(w).alias("pairs"), _marks(w).alias("marks")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _telling(pair: str, common: Counter) -> str:
    """The word of ``pair`` that says most about licences: not an everyday one, and one that many templates use."""
    return max(pair.split(), key=lambda w: (w not in EVERYDAY and not w.isdigit(), len(w) > 4, common[w], w))


def _templates(similarity: float, templates: tuple) -> tuple[list[dict], list[str]]:
    """The templates with what is compared, and words of which every similar text has at least one.

    The keys of a template are pairs of which no similar set can lack all.
    """
    common = Counter(w for _, wording in templates for w in set(_template_words(wording)))
    rows, telling = [], set()
    for name, wording in templates:
        if pairs := _template_pairs(wording):
            shared = math.ceil(len(pairs) * similarity / (2 - similarity) - 1e-9)
            rank = lambda p: ((t := _telling(p, common)) not in EVERYDAY and not t.isdigit(), len(t) > 4, common[t], len(p), p)
            keys = sorted(pairs, key=rank, reverse=True)[:len(pairs) - shared + 1]
            telling |= {_telling(k, common) for k in keys}
            rows.append({"licence": name, "pairs": pairs, "n": len(pairs), "keys": keys, "marks": _template_marks(wording), "long": len(_template_words(wording)) - 1})
    return rows, sorted(telling)


def _known(rows: list[dict]) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<licence:string,pairs:array<string>,n:int,keys:array<string>,marks:array<string>,long:int>>")


def _runs(text: Column, similarity: float, rows: list[dict]) -> Column:
    """Statements among other words of ``text``, the most similar first; they don't overlap."""
    known = _known(rows)
    keys = sorted({k for r in rows for k in r["keys"]})
    match = "struct<similarity:double,licence:string,start:int,end:int>"

    def best(words: Column, pairs: Column, hit: Column, t: Column) -> Column:
        def at(start: Column) -> Column:
            run = F.slice(pairs, start, t["long"])
            dice = 2 * F.size(F.array_intersect(t["pairs"], run)) / (t["n"] + F.size(F.array_distinct(run)))
            same = F.when(dice >= similarity, _marks(F.slice(words, start, t["long"] + 1)) == t["marks"]).otherwise(False)
            return F.struct(F.when(same, dice).otherwise(0.0).alias("similarity"), t["licence"].alias("licence"), start.alias("start"), (start + t["long"]).alias("end")).cast(match)
        return F.array_max(F.transform(F.sequence(F.greatest(F.lit(1), hit - t["long"] + 1), hit), at))

    def matches(words: Column, pairs: Column) -> Column:
        hits = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(F.array(*map(F.lit, keys)), F.element_at(pairs, i)))
        found = F.flatten(F.transform(hits, lambda h: F.transform(
            F.filter(known, lambda t: F.array_contains(t["keys"], F.element_at(pairs, h))), lambda t: best(words, pairs, h, t))))
        return F.sort_array(F.array_distinct(F.filter(found, lambda m: m["similarity"] >= similarity)), asc=False)

    def apart(acc: Column, m: Column) -> Column:
        return F.when(F.exists(acc, lambda o: (o["start"] <= m["end"]) & (m["start"] <= o["end"])), acc).otherwise(F.array_append(acc, m))

    def search(pieces: Column) -> Column:
        words = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, r"[^\p{L}\p{N}]+$", "")))
        pairs = _let(words, lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)))
        found = _let(words, lambda w: _let(pairs, lambda p: matches(w, p)))
        before = lambda m: F.array_join(F.slice(pieces, F.greatest(m["start"] - 4, F.lit(1)), F.least(m["start"] - 1, F.lit(4))), "")
        chosen = F.aggregate(F.filter(found, lambda m: ~before(m).rlike(_NEGATED)), F.array().cast(f"array<{match}>"), apart)
        return F.transform(chosen, lambda m: F.struct(m["similarity"].alias("similarity"), m["licence"].alias("licence"), F.rtrim(
            F.array_join(F.slice(pieces, m["start"], m["end"] - m["start"] + 1), "")).alias("statement")))

    gap = r"[^\p{L}\p{N}]+"
    held = F.lower(text).rlike(rf"(?<![a-z0-9])(?:{'|'.join(k.replace(' ', gap) for k in keys)})")
    pieces = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    return F.when(held, _let(pieces, search)).otherwise(F.array().cast("array<struct<similarity:double,licence:string,statement:string>>"))


def licence_statements(text: Column, similarity: float = SIMILARITY, templates: tuple = TEMPLATES) -> Column:
    """Statements in ``text``: an array of (similarity, licence, statement), empty for null and empty texts.

    A line or paragraph counts for its most similar template, at ``similarity`` or more;
    among equally similar ones for the last licence name. After these come the statements
    that stand among other words in the rest of the text.
    """
    rows, telling = _templates(similarity, templates)
    known = _known(rows)
    factor = (2 - similarity) / similarity
    least, most = min(r["n"] for r in rows) / factor, max(r["n"] for r in rows) * factor

    def compared(u: Column) -> Column:
        n = F.size(u["pairs"])
        near = F.filter(known, lambda t: (t["n"] <= n * factor) & (t["n"] * factor >= n) & (t["marks"] == u["marks"]))
        dice = lambda t: 2 * F.size(F.array_intersect(t["pairs"], u["pairs"])) / (t["n"] + n)
        return F.array_max(F.transform(near, lambda t: F.struct(dice(t).alias("similarity"), t["licence"].alias("licence"), u["text"].alias("statement"))))

    t = F.coalesce(text, F.lit(""))
    lines = F.split(t, r"\R")
    paragraphs = F.filter(F.split(t, r"\R\s*\R"), lambda p: p.rlike(r"\S\s*\R\s*\S"))
    # Every word has a character and a gap, and a repeated pair needs a repeated word: long lines may still have few pairs.
    units = F.filter(F.concat(lines, paragraphs), lambda u: F.length(u) > 2 * least)
    sized = F.filter(F.transform(units, _described), lambda u: F.size(u["pairs"]).between(least, most))
    whole = F.filter(F.transform(sized, compared), lambda m: m["similarity"] >= similarity)
    # Paragraphs come last and are taken out first, as they may hold lines that are found too.
    rest = lambda found: F.aggregate(F.reverse(found), t, lambda acc, m: F.replace(acc, m["statement"], F.lit("\n\n")))
    found = _let(whole, lambda found: F.concat(found, _let(rest(found), lambda r: _runs(r, similarity, rows))))

    def named(m: Column) -> Column:
        licence = m["licence"]
        for first, second, clause in CLAUSES:
            licence = F.when((m["licence"] == first) & t.rlike(f"(?i){clause}"), second).otherwise(licence)
        return m.withField("licence", licence)

    short = "|".join(w for w in telling if len(w) <= 4)
    told = lambda lower: reduce(Column.__or__, [F.contains(lower, F.lit(w)) for w in telling if len(w) > 4] + ([lower.rlike(rf"\b(?:{short})\b")] if short else []))
    return F.when(_let(F.lower(t), told), F.transform(found, named)).otherwise(
        F.array().cast("array<struct<similarity:double,licence:string,statement:string>>"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Licence statements of every row of ``docs``: ``doc_id``, their number, the distinct licences, and the statements.

    Null, empty and unlicensed texts have none; repeated rows and null ids are scanned like others.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), licence_statements(F.col(text_col), similarity).alias("statements"))
    return found.select("doc_id", F.size("statements").alias("n_statements"),
                        F.array_sort(F.array_distinct("statements.licence")).alias("licences"), "statements")
