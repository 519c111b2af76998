"""Tests comparing graph jobs with pure Python reference results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from ledgermart.operators.graphs import connected_components
from ledgermart.reports.jobs import trade_credit_rank
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows
from tests.rows import make_ledger_entry, make_profile_snapshot


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(1).sample(range(400), 400)
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    edges = [*pairwise(chain_nodes), *star_edges, *star_edges, (2000, 2000)]
    expected = [set(chain_nodes), set(range(1000, 1300)), {2000}, {2001}]

    nodes_df = spark.createDataFrame(
        [(node,) for group in expected for node in group], "node int"
    )
    edges_df = spark.createDataFrame(edges, "source int, target int")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(nodes_df, edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_credit_rank_matches_pagerank_power_iteration(spark, tmp_path):
    shops = "abcde"
    weights = {
        ("a", "b"): 30,
        ("a", "c"): 10,
        ("b", "c"): 5,
        ("c", "a"): 1,
        ("c", "d"): 2.5,
    }
    included_entries = [
        make_ledger_entry(1, "a", amount=20, customer_id="b"),
        make_ledger_entry(2, "a", amount="10", customer_id="b"),
        *[make_ledger_entry(3, "a", amount=10, customer_id="c")] * 2,
        make_ledger_entry(4, "b", amount=500, customer_id="c"),
        make_ledger_entry(
            5, "b", amount=5, customer_id="c", operation="UPDATE", of="d4"
        ),
        make_ledger_entry(6, "c", amount=1, customer_id="a"),
        make_ledger_entry(7, "c", amount=2.5, customer_id="d", at=None),
    ]
    excluded_entries = [
        make_ledger_entry(10, "d", "debit", customer_id="a"),
        make_ledger_entry(11, "d", customer_id="d"),
        make_ledger_entry(12, "d", customer_id="no shop"),
        make_ledger_entry(13, "no shop", customer_id="a"),
        make_ledger_entry(14, "d", amount=0.004, customer_id="a"),
        make_ledger_entry(15, "d", customer_id="e"),
        make_ledger_entry(16, "d", operation="DELETE", of="d15"),
    ]
    profiles = [
        make_profile_snapshot(i, shop) for i, shop in enumerate([*shops, "a", None])
    ]
    data_dir = write_tables(
        tmp_path,
        raw_transactions=included_entries + excluded_entries,
        raw_users=profiles,
    )

    scores = dict.fromkeys(shops, 1 / len(shops))
    for _ in range(20):
        contributions = Counter()
        for shop, score in scores.items():
            out_weights = {
                dst: weight for (src, dst), weight in weights.items() if src == shop
            }
            out_weights = out_weights or dict.fromkeys(shops, 1)
            for target, weight in out_weights.items():
                contributions[target] += score * weight / sum(out_weights.values())
        scores = {
            shop: 0.15 / len(shops) + 0.85 * contributions[shop] for shop in shops
        }

    creditor_counts = Counter(target for _, target in weights)
    expected = [(shop, scores[shop], creditor_counts[shop]) for shop in shops]
    assert_same_rows(trade_credit_rank(spark, data_dir), expected)
