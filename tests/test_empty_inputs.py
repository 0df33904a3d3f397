"""Every result set on input tables without a single order: typed and without an error."""

from __future__ import annotations

import tempfile

import pytest

from tillsight import jobs
from tillsight.sources.raw import RAW_SCHEMAS, read_table

RESULTS = [job for _, stage in jobs.refresh_jobs() for job in stage]


@pytest.fixture(scope="module")
def without_orders(spark, sf_small) -> str:
    folder = tempfile.mkdtemp(prefix="no-orders-")
    for name in ("menu", "spice_levels", "event_calendar", "raw_customers"):
        read_table(spark, sf_small, name).write.parquet(f"{folder}/{name}.parquet")
    for name in ("raw_orders", "raw_order_items"):
        spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[name])).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_no_orders_give_typed_results(spark, without_orders, sf_small, job):
    found = job(spark, without_orders)
    found.collect()
    assert found.dtypes == job(spark, sf_small).dtypes
