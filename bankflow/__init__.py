"""bankflow: retail-banking analytics as Spark DataFrame jobs.

Operators are lazy `DataFrame -> DataFrame` functions over three tables
(regions, customer_nodes, customer_transactions) and two change feeds
(txn_feed, node_changes). `bankflow.plans.jobs` runs each analysis over a data
folder; `bankflow.plans.run_all` runs them all and writes the results.
"""

__version__ = "0.1.0"
