"""Loading tables from CSV files that the tests write, with rows made up for them."""

from __future__ import annotations

import pytest

from tillsight.sources import csv_files
from tillsight.sources.csv_files import load_csv_tables, profile, read_csv

CUSTOMERS = ('note,customer_id,first_order_date,zip_code,loyalty_member\n'
             'x,C1,2025-01-02,00501,true\n'
             'y," C,""2""\r\nb ",2025-01-02,"",\n'
             'y,C3,2025-01-02\n'
             'y,C4,yesterday,1,false\n'
             ',C1,2025-01-02,00501,true\n')


def test_values_come_back_as_written_and_broken_lines_are_kept(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "raw_customers.csv").write_bytes(CUSTOMERS.encode())
    report = load_csv_tables(spark, str(tmp_path / "in"), ["raw_customers"], str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out" / "raw_customers.parquet")).collect()
    assert sorted((r["customer_id"], r["zip_code"], r["loyalty_member"]) for r in rows) == [
        (' C,"2"\r\nb ', "", None), ("C1", "00501", True), ("C1", "00501", True)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).collect()
    assert sorted((r["table_name"], r["line"].strip()) for r in rejected) == [
        ("raw_customers", "y,C3,2025-01-02"), ("raw_customers", "y,C4,yesterday,1,false")]
    found = {r["column_name"]: tuple(r)[2:] for r in report.collect()}
    assert found == {"customer_id": ("string", 3, 2, 3, 2), "first_order_date": ("date", 3, 2, 3, 1),
                     "zip_code": ("string", 3, 2, 3, 2), "loyalty_member": ("boolean", 3, 2, 2, 1)}


def test_a_missing_column_fails(spark, tmp_path):
    (tmp_path / "menu.csv").write_text("item_id,item_name\n1,Wings\n")
    with pytest.raises(ValueError, match="base_price"):
        read_csv(spark, str(tmp_path / "menu.csv"), "menu")


def test_lines_may_end_in_carriage_returns(spark, tmp_path):
    (tmp_path / "item_costs.csv").write_bytes(b'item_name,unit_food_cost\r\n"Hot, ""crisp""\r\nwings",1.20\r\nFries,\r\n')
    rows = read_csv(spark, str(tmp_path / "item_costs.csv"), "item_costs").collect()
    assert [(r["item_name"], r["unit_food_cost"] and str(r["unit_food_cost"]), r["_broken_line"]) for r in rows] == [
        ('Hot, "crisp"\nwings', "1.20", None), ("Fries", None, None)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_files_give_the_same_rows(spark, tmp_path, monkeypatch, end):
    lines = ["customer_id,first_order_date,zip_code,loyalty_member", 'C1,2025-01-02,"0""1",true', " C2 ,2025-01-02,,", 'C3,2025-01-02,"",false', "C4,bad,1,true", "C5", "", "C6,2025-01-02,a b,false"]
    (tmp_path / "raw_customers.csv").write_bytes(end.join([*lines, ""]).encode())
    path = str(tmp_path / "raw_customers.csv")
    assert not csv_files._breaks_within_fields(spark, path)
    split = [tuple(r)[:4] + (r[4] and r[4].strip(),) for r in read_csv(spark, path, "raw_customers").collect()]
    monkeypatch.setattr(csv_files, "_breaks_within_fields", lambda *_: True)
    assert split == [tuple(r)[:4] + (r[4] and r[4].strip(),) for r in read_csv(spark, path, "raw_customers").collect()]
    assert len(split) == 6 and [r[4] for r in split if r[4]] == ["C4,bad,1,true", "C5"]


def test_columns_are_profiled_one_by_one(spark):
    table = spark.createDataFrame([("a", 1.5), ("a", None), (None, 2.5), ("", 1.5)], "name string, amount double")
    found = profile(table, "made_up")
    assert {tuple(r) for r in found.collect()} == {("made_up", "name", "string", 4, 3, 2), ("made_up", "amount", "double", 4, 3, 2)}
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()  # no row per cell
