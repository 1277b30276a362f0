"""Long-run node shares from observed reallocations (a Markov chain per region).

Spark does the heavy part: every move within a region is counted as a
transition (region, from_node, to_node) with a partially aggregated
`groupBy`, so the result has at most nodes-squared rows per region however
long the history is. Each region's small count matrix is then solved for its
stationary distribution in `applyInPandas`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators.sequence import walk_stays

STEADY_STATE_SCHEMA = "region_id int, node_id int, share double"

def node_transitions(nodes: DataFrame) -> DataFrame:
    """Counts of moves from one node to another within the same region."""
    steps = walk_stays(nodes, ["node_id", "region_id"], next="_to").select(
        "region_id",
        "node_id",
        F.col("_to.node_id").alias("to_node"),
        F.col("_to.region_id").alias("to_region"),
    )
    return (
        steps.where(
            (F.col("to_node") != F.col("node_id")) & (F.col("to_region") == F.col("region_id"))
        )
        .groupBy("region_id", F.col("node_id").alias("from_node"), "to_node")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def closed_class(steps: np.ndarray) -> np.ndarray | None:
    """Nodes of the only closed class of a chain; None when it has several.

    Decided from which nodes can reach which, so links of any rarity count.
    """
    reach = (steps > 0) | np.eye(len(steps), dtype=bool)
    for via in range(len(steps)):
        reach |= np.outer(reach[:, via], reach[via])
    stays = [i for i in range(len(steps)) if reach[reach[i], i].all()]
    return np.array(stays) if reach[np.ix_(stays, stays)].all() else None


def equilibrium(steps: np.ndarray) -> np.ndarray:
    """Stationary distribution of a chain whose nodes all reach each other.

    Removes one node at a time and hands its transitions to the others. No
    step subtracts, so very rare transitions keep their full precision.
    """
    steps = steps.copy()
    for last in range(len(steps) - 1, 0, -1):
        steps[:last, last] /= steps[last, :last].sum()
        steps[:last, :last] += np.outer(steps[:last, last], steps[last, :last])
    shares = np.ones(len(steps))
    for node in range(1, len(steps)):
        shares[node] = shares[:node] @ steps[:node, node]
    return shares / shares.sum()


def stationary_shares(counts: pd.DataFrame) -> pd.DataFrame:
    """Stationary distribution of one region's transition counts.

    P(a, b) = transitions a->b / transitions from a; a node without outgoing
    transitions moves to every node of the region with equal probability.
    Returns no rows when the distribution is not unique (the chain has more
    than one closed class).
    """
    nodes = sorted(set(counts["from_node"]).union(counts["to_node"]))
    index = {n: i for i, n in enumerate(nodes)}
    steps = np.zeros((len(nodes), len(nodes)))
    for a, b, n in zip(counts["from_node"], counts["to_node"], counts["transitions"]):
        steps[index[a], index[b]] += float(n)
    steps[steps.sum(axis=1) == 0] = 1.0
    steps /= steps.sum(axis=1, keepdims=True)
    closed = closed_class(steps)
    shares = np.zeros(len(nodes))
    if closed is None:
        nodes, shares = [], shares[:0]
    else:
        shares[closed] = equilibrium(steps[np.ix_(closed, closed)])
    region = np.full(len(nodes), counts["region_id"].iloc[0], dtype="int32")
    return pd.DataFrame({"region_id": region, "node_id": np.array(nodes, dtype="int32"), "share": shares})


def node_move_steady_state(nodes: DataFrame) -> DataFrame:
    """Per region and node: long-run share of customers implied by the moves."""
    return node_transitions(nodes).groupBy("region_id").applyInPandas(stationary_shares, STEADY_STATE_SCHEMA)
