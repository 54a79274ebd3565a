"""Test the distributed algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tests.building import NOW, TODAY
from tests.comparing import create_dataframe, collect_sorted_rows
from tests.one_by_one import price_rejection_reason
from tierwise.operators import joins
from tierwise.operators.chains import resolve_chains
from tierwise.operators.components import connected_components
from tierwise.operators.cooccurrence import frequent_pairs
from tierwise.operators.pagerank import pagerank
from tierwise.operators.partners import top_cooccurring_items
from tierwise.operators.price_history import replay_prices
from tierwise.operators.ranking import number_rows, with_preceding_sums
from tierwise.operators.sessions import SESSION_GAP, sessionize
from tierwise.operators.spans import disjoint_spans, overlap_periods


def test_preceding_sums_carry_across_range_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(0 if step % 2 else step % 97, step, step % 11 - 3) for step in range(3000)]
    df = create_dataframe(spark, rows, "day int, step int, amount int").repartition(5)
    sums_df = with_preceding_sums(
        df, ["day"], ["step"], total=col("amount"), place=lit(1)
    )
    expected = []
    totals = Counter()
    row_counts = Counter()
    for day, step, amount in sorted(rows):
        expected.append((day, step, amount, totals[day], row_counts[day]))
        totals[day] += amount
        row_counts[day] += 1
    assert collect_sorted_rows(sums_df) == expected


@pytest.mark.parametrize("input_partitions", [1, 13])
def test_row_numbers_are_gapless_across_partitions_with_skewed_key(
    spark, configure, input_partitions
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(0 if i % 2 else i % 97, i * 2**33) for i in range(3000)]
    df = create_dataframe(spark, rows, "day int, id long").repartition(input_partitions)
    numbered_df = number_rows(df, ["day", desc("id")], "number", after=2**40)
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "number", "day", "id") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 2**40 + 1)
    ]


@pytest.mark.parametrize("longest_chain", [1, 3, 4, 70])
def test_resolve_chains_matches_sequential_traversal(spark, longest_chain):
    parents = {node: node + 1 for node in range(longest_chain)}
    parents |= {leaf: 1 + leaf % longest_chain for leaf in range(100, 300)}
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 501, 505: 504}
    expected_roots, descendant_counts = [], Counter()
    for node in parents:
        path = [node]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if path[-1] in parents:
            expected_roots.append((node, None, None))
        else:
            expected_roots.append((node, path[-1], len(path) - 1))
            descendant_counts.update(path[1:])

    chains = resolve_chains(
        create_dataframe(spark, parents.items(), "node long, parent long")
    )
    assert collect_sorted_rows(chains.ends) == sorted(expected_roots)
    assert (
        dict(collect_sorted_rows(chains.descendants().where("node < 500")))
        == descendant_counts
    )


def test_connected_components_on_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_dataframe(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


@pytest.mark.parametrize("iterations", [1, 6])
def test_pagerank_matches_dense_power_iteration(spark, iterations):
    rng = random.Random(5)
    num_nodes = 40
    damping = 0.7
    edges = {(rng.randrange(30), rng.randrange(22, 34)) for _ in range(80)}
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.ones(num_nodes)
    for _ in range(iterations):
        expected = (
            1 - damping + damping * (expected / adjacency.sum(axis=1)) @ adjacency
        )

    edges_df = create_dataframe(spark, edges, "source long, target long")
    ranks_df, default_rank = pagerank(edges_df, num_nodes, iterations, damping)
    ranks = dict(collect_sorted_rows(ranks_df, "node", "value"))
    assert [
        ranks.get(node, default_rank) for node in range(num_nodes)
    ] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("widths", [[70], [70, 69, 40, 30], [50, *range(5, 30)]])
def test_cooccurrence_is_exact_when_groups_are_masked_or_split_into_blocks(
    spark, widths
):
    rng = random.Random(len(widths))
    groups = [
        sorted(rng.sample(range(80), width)) for width in [*widths, *[1, 2, 3, 4] * 8]
    ]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    neighbors = defaultdict(list)
    for (a, b), count in pair_counts.items():
        neighbors[a].append((-count, b))
        neighbors[b].append((-count, a))

    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    memberships_df = create_dataframe(spark, rows, "group long, item long")
    assert collect_sorted_rows(
        top_cooccurring_items(memberships_df, k=3, block_size=4)
    ) == sorted(
        (item, neighbor, -negated_count, rank)
        for item, candidates in neighbors.items()
        for rank, (negated_count, neighbor) in enumerate(sorted(candidates)[:3], 1)
    )
    assert collect_sorted_rows(
        frequent_pairs(memberships_df, at_least=2, block_size=4)
    ) == sorted((*pair, count) for pair, count in pair_counts.items() if count >= 2)


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(joins.MAX_FILTER_WORDS, 900), (2, 5000)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    splits = joins.split_by_keys(spark.range(5000), spark.range(0, 5000, 10), ["id"])
    candidate_ids, unmatched_ids = (
        [key for (key,) in collect_sorted_rows(df)] for df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_let_through
    )


@pytest.mark.parametrize("run_length", [1000, 40, 8])
def test_chunked_price_replay_matches_sequential_replay(spark, run_length):
    rng = random.Random(run_length)
    initial_prices = {1: Decimal(10), 2: Decimal(0), 3: Decimal(-1), 4: Decimal("0.01")}
    prices = dict(initial_prices)
    requests = []
    expected = []
    for request_id in range(600):
        tier_id = rng.choice([1, 1, 1, 1, 2, 3, 4])
        proposed_price = Decimal(round(1.3 ** rng.randrange(1, 25)))
        new_price = (
            proposed_price
            if rng.random() < 0.95
            else rng.choice([None, Decimal(-1), Decimal(0)])
        )
        requests.append((request_id, tier_id, initial_prices[tier_id], new_price))
        expected.append((request_id, tier_id, prices[tier_id], new_price))
        if not price_rejection_reason(prices[tier_id], new_price):
            prices[tier_id] = new_price

    rng.shuffle(requests)
    schema = (
        "request_id long, tier_id long, price decimal(10,2), new_price decimal(10,2)"
    )
    assert (
        collect_sorted_rows(
            replay_prices(create_dataframe(spark, requests, schema), run_length)
        )
        == expected
    )


@pytest.mark.parametrize("max_sorted_rows", [1000, 10])
def test_sorted_and_time_bucketed_sessionization_match_reference(
    spark, max_sorted_rows
):
    rng = random.Random(9)
    timestamps = [NOW + timedelta(minutes=10 * step) for step in range(200)]
    events = [
        (rng.randrange(3), rng.choice(timestamps), rng.randrange(4), n % 3)
        for n in range(300)
    ]
    events += events[:100]
    sessions = []
    for event in sorted(set(events)):
        previous = sessions[-1][-1] if sessions else None
        if (
            not previous
            or previous[0] != event[0]
            or event[1] - previous[1] > SESSION_GAP
        ):
            sessions.append([])
        sessions[-1].append(event)
    expected = [
        (
            users[0],
            times[0],
            times[-1],
            sum(map(bool, event_types)),
            event_types.count(0),
            len(set(posts)),
        )
        for users, times, posts, event_types in (zip(*session) for session in sessions)
    ]

    events_df = create_dataframe(
        spark, events, "user_id long, interacted_at timestamp_ntz, post_id long, n int"
    )
    interactions_df = events_df.withColumn("is_comment", col("n") == 0)
    assert collect_sorted_rows(sessionize(interactions_df, max_sorted_rows)) == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(0, 12)),
        max_size=15,
    )
)
def test_overlap_periods_match_daily_distinct_counts(spark, spans):
    def count_active_people(offset):
        return len({person for person, start, end in spans if start <= offset <= end})

    def to_dates(*offsets):
        return (TODAY + timedelta(days=offset) for offset in offsets)

    runs = [
        (count, list(days))
        for count, days in groupby(range(13), count_active_people)
        if count
    ]
    rows = [(1, person, *to_dates(start, end)) for person, start, end in spans]
    df = create_dataframe(
        spark, rows, "place int, person int, start_date date, end_date date"
    )
    periods_df = overlap_periods(
        disjoint_spans(df, ["place", "person"]), ["place"], "people"
    )
    assert collect_sorted_rows(periods_df) == [
        (1, *to_dates(days[0], days[-1]), count) for count, days in runs
    ]
