"""Every job runs on the odd sample and keeps the schema it has on regular data.

The odd sample holds NULLs, repeated rows and repeated keys in every table. The
tests also check the laws that tie the clean tables together on the mid-size
sample: discounts spread over lines add back up, line and order profit agree,
keys are unique and line numbers have no gaps.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import jobs

HELPERS = {"clean_tables", "pos_tables", "pos_clean_tables", "forget", "stored_kpis"}  # the last needs a refresh first


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in HELPERS or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if ([p.name for p in params[:2]] == ["spark", "base"] and optional
                and sig.return_annotation in ("DataFrame", DataFrame)):
            names.append(name)
    return sorted(names)


JOBS = _job_names()


def test_jobs_are_found():
    assert len(JOBS) >= 89


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows_with_a_stable_schema(spark: SparkSession, sf_small, odd, name):
    fn = getattr(jobs, name)
    regular: DataFrame = fn(spark, sf_small)
    regular_rows = regular.count()
    unusual: DataFrame = fn(spark, odd)
    unusual.count()
    assert [(f.name, f.dataType.simpleString()) for f in unusual.schema.fields] == \
           [(f.name, f.dataType.simpleString()) for f in regular.schema.fields]
    assert regular_rows >= 0


def test_clean_table_laws(spark, sf_mid):
    items = jobs.clean_order_items(spark, sf_mid)
    orders = jobs.clean_orders(spark, sf_mid)
    n = items.count()
    ids = items.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi"),
                    F.countDistinct("line_id").alias("k")).first()
    assert (ids["lo"], ids["hi"], ids["k"]) == (1, n, n)
    assert orders.count() == orders.select("order_id").distinct().count()
    spread = (items.groupBy("order_id").agg(F.sum("line_discount").alias("d"), F.count(F.lit(1)).alias("k"))
              .join(orders.select("order_id", "discount_amount"), "order_id")
              .filter(F.abs(F.col("d") - F.col("discount_amount")) > F.col("k") * F.lit(0.0001)))
    assert spread.count() == 0
    line_profit = items.agg(F.sum("line_profit")).first()[0]
    order_profit = orders.agg(F.sum("gross_profit")).first()[0]
    assert abs(float(line_profit) - float(order_profit)) <= 2.0
    assert items.filter(F.col("quantity") <= 0).count() == 0
    known = items.join(orders.select("order_id"), "order_id", "left_anti").count()
    assert known == 0
