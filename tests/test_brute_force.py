"""Compare optimized operators with brute-force implementations on small random inputs."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spendmatch.operators.audit import audit_sample
from spendmatch.operators.billing import compute_current_bill
from spendmatch.operators.buys import allocate_package_fees
from spendmatch.operators.linking import connected_components, linked_groups
from spendmatch.operators.name_matching import find_candidate_matches, suggest_matches
from tests.rows import collect_multiset, make_df, make_rows


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so that groups span partitions even on small inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((2500, node) for node in range(2400, 2600))]
    edges += [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(160)]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_multiset(components) == collect_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_missing_package_does_not_link_placements(spark):
    columns = "placement_key package_id adserver_placement_id"
    plan_rows = make_rows(
        columns, (1, 99, None), (2, 99, 50), (3, 4, 50), (4, 3, 51), (5, 5, None)
    )
    groups = linked_groups(make_df(spark, "plan_source", *plan_rows))
    assert collect_multiset(groups) == collect_multiset(
        [(1, 1, 1, 0), (2, 2, 3, 2), (3, 2, 3, 2), (4, 2, 3, 2), (5, 5, 1, 0)]
    )


@pytest.mark.parametrize(
    ("set_cost", "tile_names"),
    [(0, 1000), (1000, 5)],
    ids=["by sets", "in small tiles"],
)
@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_suggestions_equal_best_brute_force_jaccard_matches(
    spark, threshold, set_cost, tile_names
):
    rng = random.Random(2)
    vocabulary = [f"w{number}" for number in range(40)] + ["café", "特集"]

    def sample_tokens() -> set[str]:
        size = rng.choice([0, 1, 2, 3, 4, 5, 6, 8, 12, 25])
        start = rng.randrange(250)
        rare_tokens = {
            f"r{index}" for index in range(start, start + rng.choice([0, 0, 2, 20]))
        }
        return set(rng.sample(vocabulary[-max(2 * size, 9) :], size)) | rare_tokens

    placements = [
        (rng.randrange(150), rng.choice("AB"), sample_tokens()) for _ in range(200)
    ]
    plan_lines = [
        (f"P{number}", rng.choice("AB"), sample_tokens()) for number in range(120)
    ]
    candidates = defaultdict(list)
    for placement_id, campaign, tokens in placements:
        for number, plan_campaign, plan_tokens in plan_lines:
            similarity = len(tokens & plan_tokens) / max(len(tokens | plan_tokens), 1)
            if campaign == plan_campaign and similarity >= threshold:
                candidates[placement_id].append((-similarity, number))

    delivery_rows = make_rows(
        "placement_id campaign placement",
        *((p, c, "_".join(t).upper()) for p, c, t in placements),
    )
    columns = "placement_number campaign placement adserver_placement_id"
    plan_rows = make_rows(
        columns, *((n, f"{c.lower()} ", " | ".join(t), None) for n, c, t in plan_lines)
    )
    tables = make_df(spark, "delivery", *delivery_rows), make_df(
        spark, "plan_snapshots", *plan_rows
    )
    suggestions = suggest_matches(*tables, threshold, set_cost, tile_names)
    expected = [
        (placement_id, min(pairs)[1], -min(pairs)[0])
        for placement_id, pairs in candidates.items()
    ]
    assert expected and collect_multiset(
        suggestions.drop("month_label")
    ) == collect_multiset(expected)


def make_single_campaign_df(
    spark, delivery_names: list[list[str]], plan_names: list[list[str]]
):
    rows = [
        *((tokens, None) for tokens in delivery_names),
        *((tokens, str(number)) for number, tokens in enumerate(plan_names)),
    ]
    df = spark.createDataFrame(rows, "words array<string>, placement_number string")
    return df.withColumns(
        {"campaign": F.lit("brand"), "month_label": F.lit("Feb-2020")}
    )


def test_long_names_from_small_vocabulary_yield_no_duplicate_or_false_candidates(spark):
    rng = random.Random(4)
    delivery_names, plan_names = (
        [
            sorted(f"field{field}x{rng.randrange(4)}" for field in range(14))
            for _ in range(400)
        ]
        for _ in range(2)
    )
    expected = [
        (" ".join(a), str(n))
        for a in delivery_names
        for n, b in enumerate(plan_names)
        if len({*a} & {*b}) >= 10
    ]
    candidates = find_candidate_matches(
        make_single_campaign_df(spark, delivery_names, plan_names), 0.5, tile_names=16
    )
    assert expected and collect_multiset(
        candidates.select(F.array_join("words", " "), "placement_number")
    ) == collect_multiset(expected)


def test_candidates_for_skewed_token_are_spread_across_partitions(spark):
    delivery_names, plan_names = (
        [["banner", f"{side}{number}"] for number in range(100)]
        for side in ("served", "line")
    )
    candidates = find_candidate_matches(
        make_single_campaign_df(spark, delivery_names, plan_names), 0.3, tile_names=10
    )
    partition_sizes = collect_multiset(candidates.select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == 100 * 100
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


def test_token_is_not_split_when_lowercasing_adds_combining_mark(spark):
    plan_row = {"placement": "İstanbul Video", "adserver_placement_id": None}
    tables = make_df(spark, "delivery", {"placement": "İSTANBUL"}), make_df(
        spark, "plan_snapshots", plan_row
    )
    assert collect_multiset(suggest_matches(*tables), "similarity") == collect_multiset(
        [(0.5,)]
    )


def test_fee_allocation_uses_largest_remainder_method(spark, many_ranges):
    rng = random.Random(3)
    impressions = {
        placement_id: rng.choice([0, -5, 7, 7, rng.randrange(10**15)])
        for placement_id in range(60)
    }
    packages = {
        1: (Decimal("123456789.125"), range(60)),
        2: (Decimal("0.05"), range(100, 140)),
    }
    expected = []
    for package_id, (fee, members) in packages.items():
        cents, weights = int(fee * 100 + Decimal("0.5")), {
            p: max(impressions.get(p, 0), 0) for p in members
        }
        weights = weights if any(weights.values()) else dict.fromkeys(members, 1)
        quotas = {
            p: Fraction(cents * weight, sum(weights.values()))
            for p, weight in weights.items()
        }
        rounded_up_ids = sorted(members, key=lambda p: (-(quotas[p] % 1), p))[
            : cents - sum(map(int, quotas.values()))
        ]
        expected += [
            (package_id, p, Decimal(int(quotas[p]) + (p in rounded_up_ids)) / 100)
            for p in members
        ]

    plan_lines = [
        (package_id, p, fee)
        for package_id, (fee, members) in packages.items()
        for p in [*members, None]
    ]
    allocations = allocate_package_fees(
        make_df(
            spark,
            "delivery",
            *make_rows("placement_id impressions", *impressions.items()),
        ),
        make_df(
            spark,
            "plan_snapshots",
            *make_rows("package_id adserver_placement_id planned_cost", *plan_lines),
        ),
    )
    assert collect_multiset(
        allocations, "package_id", "placement_id", "allocated"
    ) == collect_multiset(expected)


def test_sample_point_on_boundary_selects_earlier_row(spark, many_ranges):
    charges = [1] * 30 + [50] + [1] * 20
    plan_rows = make_rows(
        "adserver_placement_id planned_cost",
        *((p, 29 * charge) for p, charge in enumerate(charges)),
    )
    delivery = make_df(
        spark, "delivery", *({"placement_id": p} for p in range(len(charges)))
    )
    sample = audit_sample(
        compute_current_bill(delivery, make_df(spark, "plan_snapshots", *plan_rows)),
        points=10,
    )
    assert collect_multiset(sample, "running_total", "hits") == collect_multiset(
        [(5, 1), (15, 1), (25, 1), (80, 5), (85, 1), (95, 1)]
    )
