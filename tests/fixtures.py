"""Small hand-made tables with known answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

D = dt.date

EDGE_TABLES = {
    "product_types": (
        [("t_a", "Alpha", "Veg", "Tomatoes, Green Olives"),
         ("t_b", "Beta", "Meat", "Ham, Cheese"),
         ("t_c", "Gamma", "Veg", "black olives")],
        [("type_id", pa.string()), ("name", pa.string()), ("category", pa.string()), ("ingredients", pa.string())]),
    "products": (
        [("a_s", "t_a", "S", 10.0), ("a_l", "t_a", "L", 20.0), ("b_m", "t_b", "M", 12.5), ("c_s", "t_c", "S", 8.0)],
        [("product_id", pa.string()), ("type_id", pa.string()), ("size", pa.string()), ("price", pa.float64())]),
    "sales_orders": (
        [(1, D(2015, 1, 4), "9:59:59"), (2, D(2015, 1, 4), "10:00:00"), (3, D(2015, 1, 5), "14:59:59"),
         (4, D(2015, 3, 1), "23:00:00"), (5, D(2015, 12, 1), "23:00:01"), (6, None, None),
         (7, D(2015, 6, 1), "18:00:00")],
        [("order_id", pa.int64()), ("order_date", pa.date32()), ("order_time", pa.string())]),
    "sales_lines": (
        [(1, 1, "a_s", 1), (2, 2, "a_l", 2), (3, 2, "b_m", 3), (4, 3, "c_s", 1), (5, 4, "b_m", 4),
         (6, 5, "a_s", 1), (7, 6, "b_m", 1), (8, 3, "ghost", 2), (9, 99, "a_s", 5)],
        [("line_id", pa.int64()), ("order_id", pa.int64()), ("product_id", pa.string()), ("quantity", pa.int32())]),
    "order_requests": ([], [("request_id", pa.int64()), ("product_id", pa.string()), ("quantity", pa.int32()),
                            ("requested_at", pa.timestamp("us"))]),
    "incoming_lines": ([], [("line_id", pa.int64()), ("order_id", pa.int64()), ("product_id", pa.string()),
                            ("quantity", pa.int32()), ("requested_at", pa.timestamp("us"))]),
}


def write_tables(tables: dict, folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="salesmart-fixture-")
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        columns = list(zip(*rows)) if rows else [[] for _ in fields]
        table = pa.table({f[0]: pa.array(list(c), type=f[1]) for f, c in zip(fields, columns)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
