"""Random tokens among ordinary ones; all keys and names are made up for the test."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from tillsight.llm import secrets

WORDS = ("abstract factory order service client request handler default config manager user name list item value string builder context session data "
         "source table column index reader writer stream buffer thread event message queue token parser error code file path image view model").split()


def _name(r: random.Random, length: int) -> str:
    name = ""
    while len(name) < length - 2:
        name += r.choice(WORDS).capitalize()
    return name[:length - 2] + str(r.randrange(10, 100))


@pytest.mark.parametrize("length", [20, 24, 32])
def test_few_reported_tokens_are_ordinary_names(spark, length):
    r = random.Random(length)
    keys = {"".join(r.choices(string.ascii_letters + string.digits, k=length)) for _ in range(800)}
    names = {_name(r, length) for _ in range(3000)}
    texts = [(i, f"see {t}, then go on") for i, t in enumerate(sorted(keys | names))]
    found = secrets.scan(spark.createDataFrame(texts, "doc_id int, text string")).where(F.col("n_random") > 0).select("doc_id", "spans").collect()
    reported = {texts[f.doc_id][1][4:4 + length] for f in found}
    assert all(f.spans == f"random:4:{4 + length}" for f in found)
    assert len(reported & names) <= 0.05 * len(reported)
    assert len(reported & keys) >= 0.7 * len(keys)


def test_few_tokens_must_look_very_random(spark):
    r = random.Random(1)
    texts = spark.createDataFrame([("".join(r.choices(string.ascii_letters + string.digits, k=32)),) for _ in range(3)], "text string")
    assert secrets.report_levels(texts)[2] == secrets.TOP
    assert secrets.redact(texts).count() == 3
