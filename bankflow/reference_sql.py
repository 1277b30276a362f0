"""Reference SQL of the analyses, for checking them with an independent engine.

Each query with a statable result has a `<name>.sql` file beside the module
that implements it. The SQL reads the tables as views named after them
(regions, customer_nodes, customer_transactions, txn_feed, node_changes) and
is written in the DuckDB dialect.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("sources", "operators", "plans", "streaming")


def all_reference_sql() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for entry in resources.files(f"bankflow.{folder}").iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out


def reference_sql(name: str) -> str | None:
    """The reference statement of query `name`, or None when it has none."""
    return all_reference_sql().get(name)
