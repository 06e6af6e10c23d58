"""The lasting sales table after each made-up delivery, against all deliveries read at once."""

import datetime as dt
import json
import os
from tabulon.plans.sales_table import SalesTable


def delivery(spark, *files):
    rows = [(name, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), content if isinstance(content, str) else json.dumps(
        [{"month": month, "region": "r", "amount": amount, "category": None} for month, amount in content])) for name, day, content in files]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, content string")


def stored_files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder + "/records") for name in names if name.endswith(".parquet")}


def test_an_update_cut_short_is_done_again(spark, scratch):
    table = SalesTable(spark, scratch + "/table")
    table.apply(delivery(spark, ("a", 1, [("m", 1)])))
    table._written(delivery(spark, ("b", 2, [])).select("file_name", "received_at"), "deliveries", 1)
    table.apply(delivery(spark, ("b", 2, [("m", 2)])))
    assert sorted(r.amount for r in table.records(table.generation()).collect()) == [1, 2]
