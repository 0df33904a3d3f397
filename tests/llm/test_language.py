"""Language of texts: the parse against one in plain Python, and accuracy on texts kept from learning."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import jobs, language

SAMPLES = {"xx": b"the cat sat on the mat and the dog ", "yy": b"le chat est sur le tapis et le chien ", "zz": b"aaaa"}


def _phrases(text: str, sample: bytes) -> int:
    """Longest matches one after another; a byte that the sample lacks is a phrase."""
    data, n = language.spelled([text])[0].tobytes(), 0
    for start in range(0, len(data), language._PARSED_AT_ONCE):
        part = data[start:start + language._PARSED_AT_ONCE]
        while part:
            size = 1
            while size < len(part) and part[:size + 1] in sample:
                size += 1
            part, n = part[size:], n + 1
    return n


@pytest.mark.parametrize("at_once", [7, 1024])
def test_phrases_are_longest_matches(monkeypatch, at_once):
    monkeypatch.setattr(language, "_PARSED_AT_ONCE", at_once)
    model = language.Model.of(SAMPLES)
    texts = ["The cat!", None, "", "le chat et the dog", "aaaaaaaaa", "qqq the q", "7 * 8", "chien " * 400, "Éé日本", "the", "tapis"]
    want = [[_phrases(t or "", s) for s in SAMPLES.values()] for t in texts]
    assert model.phrases(texts).tolist() == want
    assert model.phrases([]).shape == (0, 3)


def test_automaton_walks_exactly_the_pieces_of_its_text():
    data = b"abcbcabcab"
    pieces = {data[i:j] for i in range(len(data)) for j in range(i + 1, len(data) + 1)}
    steps = language.suffix_automaton(data)
    walked, ways = set(), [(0, b"")]
    while ways:
        state, piece = ways.pop()
        for c, to in steps[state].items():
            walked.add(piece + bytes([c]))
            ways.append((to, piece + bytes([c])))
    assert walked == pieces


def test_odd_rows_and_empty_tables(spark):
    schema = "text string, lang string, score double, chance double"
    rows = [("the cat sat on the mat", "xx", .0, .0), ("le chat est sur le tapis", "yy", .0, .0), (None, "xx", .0, .0), ("lost", None, .0, .0)]
    docs = spark.createDataFrame(rows * 3, schema)
    model = language.fit(docs, F.lit(True))
    assert model.languages == ["xx", "yy"]
    asked = spark.createDataFrame([(t, "", .5, .5) for t in ("The mat", "le tapis", None, "", "12 !?", "²", "le tapis")], schema)
    found = language.predict(asked, model).collect()
    assert [r.language.lang for r in found] == ["xx", "yy", "und", "und", "und", "und", "yy"]
    assert all(0 <= r.language.score <= 1 and r.score == .5 for r in found)
    blank = language.fit(docs.limit(0), F.lit(True))
    assert {tuple(r.language) for r in language.predict(asked, blank).collect()} == {("und", 0.0)}
    assert language.predict(asked.limit(0), model).isEmpty()


def test_accuracy_on_documents_kept_from_learning(spark, sf_mid):
    found = jobs.document_languages(spark, sf_mid)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    known = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).where("lang IS NOT NULL").select("doc_id", "lang")
    right = [r.lang_pred == r.lang for r in found.where("held_out").join(known, "doc_id").collect()]
    assert len(right) > 100 and np.mean(right) > 0.97
