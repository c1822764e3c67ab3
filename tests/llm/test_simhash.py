import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from spendmatch.llm import queries
from spendmatch.llm.simhash import (
    covering_masks,
    find_fingerprint_edges,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    utf8,
)


def reference_fingerprint(text):
    words = utf8(text).lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force(documents):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, other in rows
                    if other in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_distance(distance):
    masks = covering_masks(distance).tolist()
    assert len(masks) == 2 ** (distance + 1) - 1
    assert all((mask % 2**64).bit_count() >= 32 for mask in masks)
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize("distance, bucket_size", [(2, 512), (2, 16), (3, 512)])
def test_connected_components_match_brute_force_even_with_oversized_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(600)
    )
    fingerprints = [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_fingerprint_edges(fingerprints_df, distance, bucket_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_edge_case_documents_match_brute_force(spark):
    documents = [
        *make_edge_case_documents(),
        (20, generate_text(20, 3000)),
        (21, generate_text(20, 3000).upper() + " and more"),
    ]
    rows = find_near_duplicate_groups(make_documents_df(spark, documents)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == brute_force(documents)
    assert {row.component_id for row in rows if row.doc_id == 21} == {20}


def test_keeps_one_row_per_near_duplicate_group(spark):
    expected = [
        (1, None),
        (2, generate_text(0, 50)),
        (4, generate_text(1, 50)),
        (4, generate_text(2, 50)),
        (None, generate_text(3, 50)),
    ]
    docs = make_documents_df(
        spark,
        [
            (None, generate_text(0, 50)),
            (3, generate_text(0, 50).upper()),
            (9, ""),
            *expected,
            *expected,
        ],
    )
    assert collect_multiset(remove_near_duplicates(docs)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force(read_sample_rows(small_data)).elements()
    assert collect_multiset(queries.near_duplicates(spark, small_data)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
