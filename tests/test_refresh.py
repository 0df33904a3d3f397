"""The staged refresh: outputs written whole, counted, and the first failure named."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillsight import jobs


def test_later_stages_read_the_joined_lines_that_the_first_has_written(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="refresh-test-")
    outputs = {name: build for _, stage in jobs.refresh_stages(spark, sf_small, folder) for name, build in stage}
    outputs["order_line_enrichment"]().write.parquet(f"{folder}/order_line_enrichment")
    fact = outputs["fact_item"]()
    assert "Join" not in fact._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(fact.collect()) == sorted(jobs.fact_item(spark, sf_small).collect())
