"""The reallocation plan keeps its promises for every region."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from bankflow.operators.allocations import current_allocation
from bankflow.operators.reallocation import plan_reallocation
from bankflow.sources import tables
from tests.conftest import data_dir

STAYS = "customer_id bigint, region_id int, node_id int, start_date date, end_date date"


def spread(counts):
    return max(counts) - min(counts)


def assert_even_plan(nodes):
    region_nodes = defaultdict(set)
    for r in nodes.where("node_id is not null").select("region_id", "node_id").distinct().collect():
        region_nodes[r.region_id].add(r.node_id)
    held = {r.customer_id: (r.region_id, r.node_id) for r in current_allocation(nodes).collect()}
    plan = plan_reallocation(nodes).collect()
    assert {r.customer_id: (r.region_id, r.node_id) for r in plan} == {
        c: place for c, place in held.items() if len(region_nodes[place[0]]) > 1
    }
    assert len({r.customer_id for r in plan}) == len(plan)
    moves = defaultdict(list)
    for r in plan:
        assert r.new_node_id in region_nodes[r.region_id] - {r.node_id}
        moves[r.region_id].append((r.node_id, r.new_node_id))
    for region, pairs in moves.items():
        every, leaving = region_nodes[region], Counter(a for a, _ in pairs)
        receiving = Counter(b for _, b in pairs)
        if spread([receiving[n] for n in every]) > 1:
            full, n = leaving.most_common(1)[0]
            # no even plan exists: the other customers are too few for an even share of this node
            assert len(pairs) - n < len(pairs) // len(every)
            assert receiving[full] == len(pairs) - n
            assert spread([receiving[n] for n in every - {full}]) <= 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_plan_of_the_bank_tables(spark, folder):
    assert_even_plan(tables.customer_nodes(spark, data_dir(folder)))


def test_plan_of_regions_filled_in_every_way(spark):
    rng, rows = random.Random(5), []
    for region in [None, *range(150)]:
        n_nodes = rng.randrange(1, 6)
        weights = [rng.choice([0, 1, 1, 3, 20]) for _ in range(n_nodes)]
        ended = dt.date(2020, 1, 2)
        rows += [(-1, region, node, dt.date(2020, 1, 1), ended) for node in range(n_nodes)]
        for _ in range(rng.randrange(12) if any(weights) else 0):
            node = rng.choices(range(n_nodes), weights)[0]
            rows.append((len(rows), region, node, dt.date(2020, 1, 1), None))
    nodes = spark.createDataFrame(rows, STAYS)
    assert_even_plan(nodes)
    assert plan_reallocation(nodes.limit(0)).count() == 0
