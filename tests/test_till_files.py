"""Overlapping till exports imported one after another; the export rows are made up for the test."""

from __future__ import annotations

import tempfile

from tillsight.operators.till_files import TillFiles

COLUMNS = "order_id string, line_no string, order_datetime string, channel string, item_name string, quantity string, unit_price string"


def test_orders_that_come_again_are_replaced_whole(spark):
    row = lambda order, line, day: (order, line, day and f"{day} 12:00:00", "store", f"item {order}{line}", "1", "2.00")
    january = [row("a", "1", "2025-01-05"), row("a", "2", "2025-01-05"), row("a", "2", "2025-01-05"), row("b", "1", "2025-02-01"), row("c", "1", None), row("d", "9", "2025-01-31")]
    february = [row("b", "1", "2025-02-01"), row("b", "2", "2025-02-01"), row("c", "1", "2025-02-02"), row("d", "1", "2025-02-01"), row("e", "1", "2025-02-03"), row("e", "2", None)]
    file = lambda rows: spark.createDataFrame(rows, COLUMNS)
    store = TillFiles(spark, tempfile.mkdtemp(prefix="till-files-"))
    assert store.add("2025-01", file(january)) == {"lines": 6, "new_orders": 3, "replaced_orders": 0, "stored_orders": 3}
    assert store.add("2025-02", file(february)) == {"lines": 6, "new_orders": 2, "replaced_orders": 2, "stored_orders": 5}
    kept = sorted((r.order_id, r.line_no) for r in store.export().collect())
    assert kept == [("a", "1"), ("a", "2"), ("a", "2"), ("b", "1"), ("b", "2"), ("c", "1"), ("d", "1"), ("e", "1")]
    assert store.add("2025-02", file(february)) == {"lines": 6, "new_orders": 2, "replaced_orders": 2, "stored_orders": 5}
    assert sorted((r.order_id, r.line_no) for r in store.export().collect()) == kept
