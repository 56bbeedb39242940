"""Test min-cost flow against brute-force assignment and resharded files against the input rows."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.min_cost_flow import solve_min_cost_flow
from playledger.llm.resharding import Shards, assign_blocks, reshard, text_size
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)


def get_shard_sizes(shards):
    return dict(
        collect_sorted_rows(
            shards.read()
            .select("shard", text_size().alias("size"))
            .groupBy("shard")
            .sum("size")
        )
    )


def assert_slots_have_no_gaps(df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 6)
    sinks = rng.integers(0, 4, 6)
    costs = rng.integers(0, 6, (4, 4))
    supplies = np.bincount(sources, minlength=4)
    demands = np.bincount(sinks, minlength=4)

    flow = solve_min_cost_flow(supplies, demands, costs)

    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) == demands).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, assignment].sum() for assignment in permutations(sinks)
    )


def test_trailing_blocks_move_to_nearest_shard():
    def distance(source, target):
        return 1 if source + target == 3 else 10

    targets = assign_blocks(
        np.repeat([0, 1], 4), np.full(8, 100), [1, 1, 1, 1], distance
    )
    assert targets.tolist() == [0, 0, 3, 3, 1, 1, 2, 2]


def test_query_balances_all_documents_across_shards(spark, small_dir):
    sharded_df = queries.balanced_shards(spark, small_dir)

    docs = read_sample_table(small_dir, "documents", "doc_id", "text")
    expected = sort_rows(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = dict(collect_sorted_rows(sharded_df.groupBy("shard").sum("size")))
    assert list(sizes) == list(range(16)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
    assert_slots_have_no_gaps(sharded_df)


def test_adding_and_removing_shards_minimizes_data_movement(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 5 + doc_id % 40)) for doc_id in range(4000)]
    documents(spark, rows, partitions=4).write.parquet(f"{tmp_path}/old table")
    old_shards = Shards.of_table(spark, f"{tmp_path}/old table")
    total_bytes = sum(get_shard_sizes(old_shards).values())

    scaled_out = reshard(old_shards, [1] * 5, f"{tmp_path}/grown", blocks_per_shard=200)
    assert {target for _, target in scaled_out.moved_bytes} == {4}
    assert sum(scaled_out.moved_bytes.values()) == pytest.approx(
        total_bytes / 5, rel=0.02
    )

    scaled_in = reshard(
        Shards.open(spark, f"{tmp_path}/grown"),
        [2, 1.5, 0, 1.5, 1.5],
        f"{tmp_path}/shrunk",
    )
    assert scaled_in.superseded == [
        entry.file for entry in scaled_out.shards.files if entry.shard == 2
    ]
    assert {entry for entry in scaled_out.shards.files if entry.shard != 2} < set(
        scaled_in.shards.files
    )
    actual_weights = {
        shard: size / total_bytes * 6.5
        for shard, size in get_shard_sizes(scaled_in.shards).items()
    }
    assert actual_weights == pytest.approx({0: 2, 1: 1.5, 3: 1.5, 4: 1.5}, rel=0.01)
    assert (
        collect_sorted_rows(scaled_in.shards.read(), "doc_id", "text")
        == rows
        == collect_sorted_rows(old_shards.read(), "doc_id", "text")
    )
    assert_slots_have_no_gaps(scaled_in.shards.read())


def test_preserves_edge_case_rows_and_spreads_duplicates_across_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(0, 100_000)),
        *[(None, prose(1, 1000))] * 300,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "pool", "shard"
    )
    docs_df.write.parquet(f"{tmp_path}/old")

    new_shards = reshard(
        Shards.of_table(spark, f"{tmp_path}/old"), [1] * 4, f"{tmp_path}/new"
    ).shards

    assert Counter(
        collect_sorted_rows(new_shards.read().drop("shard", "slot"))
    ) == Counter(collect_sorted_rows(docs_df.drop("shard")))
    assert max(get_shard_sizes(new_shards).values()) < 1.05 * min(
        get_shard_sizes(new_shards).values()
    )


def test_empty_table_produces_empty_shards(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/old")
    reshard(Shards.of_table(spark, f"{tmp_path}/old"), [1, 1], f"{tmp_path}/new")
    sharded_df = Shards.open(spark, f"{tmp_path}/new").read()
    assert (
        sharded_df.columns == ["doc_id", "text", "shard", "slot"]
        and sharded_df.isEmpty()
    )
