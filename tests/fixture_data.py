"""A small hand-made bank with one case per edge of the analyses.

Customer 1 repeats a node, 3 never moves, 4 changes region across a leap day
and 5 sits in a region missing from the regions table. The ledger has
duplicate rows, an exactly 5% change, a late starter, an unknown type, rows
outside the study months and a customer active only outside them.
"""

from __future__ import annotations

import datetime as dt
import os

from bankflow import schemas

D = dt.date

REGIONS = [(1, "North"), (2, "South"), (3, "Empty")]

OPEN = D(9999, 12, 31)

CUSTOMER_NODES = [
    (1, 1, 1, D(2020, 1, 1), D(2020, 1, 10)),
    (1, 1, 1, D(2020, 1, 11), D(2020, 1, 15)),
    (1, 1, 2, D(2020, 1, 16), D(2020, 1, 31)),
    (1, 1, 3, D(2020, 2, 1), OPEN),
    (2, 1, 2, D(2020, 1, 5), D(2020, 1, 7)),
    (2, 1, 1, D(2020, 1, 8), OPEN),
    (3, 2, 1, D(2020, 1, 2), OPEN),
    (4, 2, 2, D(2020, 2, 20), D(2020, 2, 29)),
    (4, 1, 1, D(2020, 3, 1), OPEN),
    (5, 9, 1, D(2020, 1, 1), OPEN),
]

CUSTOMER_TRANSACTIONS = [
    (1, D(2020, 1, 2), "deposit", 100),
    (1, D(2020, 1, 2), "deposit", 100),
    (1, D(2020, 1, 31), "purchase", 100),
    (1, D(2020, 2, 1), "deposit", 5),
    (1, D(2020, 4, 30), "withdrawal", 200),
    (2, D(2020, 1, 15), "deposit", 200),
    (2, D(2020, 2, 29), "purchase", 300),
    (3, D(2020, 1, 20), "withdrawal", 50),
    (4, D(2020, 2, 10), "deposit", 40),
    (4, D(2020, 2, 11), "deposit", 40),
    (5, D(2020, 1, 3), "deposit", 10),
    (5, D(2020, 1, 4), "purchase", 10),
    (5, D(2020, 3, 5), "fee", 7),
    (5, D(2021, 1, 9), "deposit", 30),
    (6, D(2019, 12, 31), "deposit", 1000),
    (6, D(2020, 1, 10), "deposit", 100),
    (6, D(2020, 2, 10), "deposit", 6),
    (7, D(2020, 5, 1), "purchase", 25),
    (8, D(2020, 1, 10), "deposit", 100),
    (8, D(2020, 2, 10), "withdrawal", 5),
    (9, D(2020, 1, 10), "deposit", 100),
    (9, D(2020, 2, 10), "purchase", 6),
    (10, D(2020, 1, 10), "deposit", 100),
    (10, D(2020, 2, 10), "withdrawal", 100),
    (11, D(2020, 1, 10), "deposit", 10),
    (11, D(2020, 2, 10), "deposit", 10),
]


def write_fixture(spark, folder: str) -> str:
    """Write the three tables as Parquet into `folder`; return it."""
    for name, rows, schema in (
        ("regions", REGIONS, schemas.REGIONS),
        ("customer_nodes", CUSTOMER_NODES, schemas.CUSTOMER_NODES),
        ("customer_transactions", CUSTOMER_TRANSACTIONS, schemas.CUSTOMER_TRANSACTIONS),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
