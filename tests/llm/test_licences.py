"""Licence statements against a plain search in Python; the texts are made up for the test."""

from __future__ import annotations

import random
import re

from tillsight.llm import licences

APART = {  # texts and the licences they declare
    "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "Photo by Ann. Licensed under CC BY 3.0. All else is ours.": ["CC-BY-3.0"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": ["CC-BY-NC-ND-4.0"],
    "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
    "This work is licensed under the GNU General Public License, version 1.": [],
    "This work is licensed under the GNU General Public License, v3.": ["GPL-3.0"],
    "This software is not licensed under the terms of the MIT license.": [],
    "It isn't released under the MIT License.": [],
    "It does not matter. Released under the MIT License.": ["MIT"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n1. Keep this.": ["BSD-2-Clause"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
    "3. Neither the name of the author nor the names of others may be used.": ["BSD-3-Clause"],
    "Released under the MIT License, 2024.": ["MIT"],
}


def test_versions_restrictions_and_negations_count(spark):
    found = licences.scan(spark.createDataFrame(list(enumerate(APART)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert {text: r.licences for text, r in zip(APART, found)} == APART


def _plain(text: str) -> set[str]:
    """Licences of the templates that some run of words as long as theirs, or the whole text, is like."""
    words, found = re.findall(r"[^\W_]+", text.lower()), set()
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    for name, wording in licences.TEMPLATES:
        template, long = set(licences._template_pairs(wording)), len(re.findall(r"[^\W_]+", wording))
        for start, end in [(0, len(words)), *((i, i + long) for i in range(len(words)))]:
            run = set(pairs[start:end - 1])
            alike = run and 2 * len(run & template) / (len(run) + len(template)) >= licences.SIMILARITY
            if alike and licences._template_marks(" ".join(words[start:end])) == licences._template_marks(wording):
                found.add(name)
    return found


def test_every_similar_wording_is_found(spark):
    r = random.Random(3)
    texts = []
    for _, wording in licences.TEMPLATES * 4:
        words = wording.split()
        for _ in range(r.choice([0, 1, 1, 2, len(words) // 6])):
            i = r.randrange(len(words))
            words[i:i + 1] = r.choice([[], ["other"], [words[i], "words"]])
        texts.append(" ".join(["lorem"] * r.choice([0, 0, 3]) + words + ["ipsum"] * r.choice([0, 0, 9])))
    rows = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        want = {"BSD-3-Clause" if n == "BSD-2-Clause" and "neither the name" in texts[row.doc_id] else n for n in _plain(texts[row.doc_id])}
        assert bool(row.licences) == bool(want) and set(row.licences) <= want, texts[row.doc_id]
