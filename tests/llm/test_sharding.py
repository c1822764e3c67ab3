import zlib
from collections import Counter, defaultdict

import pytest

from spendmatch.llm import queries, sharding
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
    utf8,
)


def make_records(spark, extra_documents=()):
    return sharding.to_document_records(
        make_documents_df(
            spark,
            [
                *((n, generate_text(n, 5 + n % 40)) for n in range(3000)),
                *extra_documents,
            ],
        )
    )


def collect_shard_assignments(records, slot_map):
    return {
        row.member: (row.shard, row.size)
        for row in sharding.assign_shards(records, slot_map).collect()
    }


def compute_skew_ratio(assignments):
    bytes_by_shard = Counter()
    for shard, size in assignments:
        bytes_by_shard[shard] += size
    return max(bytes_by_shard.values()) / min(bytes_by_shard.values())


def test_rebalance_limits_data_movement_and_preserves_old_slot_map_versions(
    spark, tmp_path
):
    records = make_records(spark)
    map_dir = str(tmp_path)
    initial_map = sharding.plan_shards(records, 8)
    scaled_up_map = sharding.rebalance(records, initial_map, 9)
    scaled_down_map = sharding.rebalance(records, scaled_up_map, 7)
    initial, scaled_up, scaled_down = (
        collect_shard_assignments(records, slot_map)
        for slot_map in (initial_map, scaled_up_map, scaled_down_map)
    )
    assert all(
        compute_skew_ratio(assignments.values()) < 1.02
        for assignments in (initial, scaled_up, scaled_down)
    )
    assert {scaled_up[n][0] for n in initial if initial[n] != scaled_up[n]} == {8}
    assert {scaled_up[n][0] for n in scaled_up if scaled_up[n] != scaled_down[n]} == {
        7,
        8,
    }
    assert sharding.rebalance(records, scaled_up_map).owners == scaled_up_map.owners
    moves = collect_multiset(
        sharding.find_moved_records(records, initial_map, scaled_up_map).select(
            "member", "old_shard", "shard"
        )
    )
    assert moves == Counter(
        (n, initial[n][0], 8) for n in initial if initial[n] != scaled_up[n]
    )

    initial_map.save(spark, map_dir)
    scaled_up_map.save(spark, map_dir)
    assert (
        sharding.SlotMap.load(spark, map_dir, 1),
        sharding.SlotMap.load(spark, map_dir),
    ) == (initial_map, scaled_up_map)
    with pytest.raises(FileExistsError):
        scaled_up_map.save(spark, map_dir)


def test_duplicate_texts_are_colocated_unless_group_exceeds_shard_size(spark):
    small_group = range(5000, 5020)
    large_group = range(6000, 7500)
    records = make_records(
        spark,
        [
            *((n, "a few") for n in small_group),
            *((n, generate_text(9999, 25)) for n in large_group),
        ],
    )
    assignments = collect_shard_assignments(records, sharding.plan_shards(records, 8))
    assert [
        len({assignments[n][0] for n in group}) for group in (small_group, large_group)
    ] == [1, 8]
    assert compute_skew_ratio(assignments.values()) < 1.02


def test_rebalance_splits_group_that_grows_beyond_shard_size(spark):
    initial_records = make_records(spark)
    skewed_records = make_records(
        spark, ((n, generate_text(9999, 25)) for n in range(6000, 7500))
    )
    rebalanced_map = sharding.rebalance(
        skewed_records, sharding.plan_shards(initial_records, 8)
    )
    assert (
        compute_skew_ratio(
            collect_shard_assignments(skewed_records, rebalanced_map).values()
        )
        < 1.02
    )
    assert (
        sharding.rebalance(initial_records, rebalanced_map).split_groups
        == rebalanced_map.split_groups
    )


@pytest.mark.parametrize("documents", [make_edge_case_documents(), []])
def test_edge_case_and_empty_inputs_get_contiguous_positions_and_round_trip(
    spark, tmp_path, documents
):
    docs = make_documents_df(spark, documents)
    path = str(tmp_path / "shards")
    records = sharding.to_document_records(docs)
    slot_map = sharding.plan_shards(records, 3)
    assigned = sharding.assign_shards(records, slot_map)
    positions = collect_multiset(
        sharding.add_shard_positions(assigned).select("shard", "position")
    )
    assert len(positions) == len(documents) and all(
        not pos or (shard, pos - 1) in positions for shard, pos in positions
    )
    sharding.write_shards(records, slot_map, path)
    written = spark.read.schema(f"{docs.schema.toDDL()}, shard_ int").parquet(path)
    assert collect_multiset(written) == collect_multiset(
        assigned.select("row.*", "shard")
    ) and collect_multiset(written.drop("shard_")) == collect_multiset(docs)


def test_query_balances_shard_sizes_and_assigns_contiguous_slots(spark, medium_data):
    texts = dict(read_sample_rows(medium_data))
    slots_by_shard = defaultdict(list)
    rows = queries.document_shards(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = utf8(texts[row.doc_id])
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 8,
            zlib.crc32(text),
            "bytes",
            None,
        )
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(24)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert compute_skew_ratio((row.shard, row.size) for row in rows) < 1.02
