"""Test resharding round trips and check the min-cost flow solver against brute force."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from feedmill.llm.queries import rebalance_shards
from feedmill.llm.shards import read_shards, reshard, write_shards
from feedmill.llm.transport import solve_min_cost_flow
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)


def layout(spark, path, docs_df):
    """Assert the shards hold `docs_df` in contiguous slots, and return the rows and shard sizes."""
    rows = read_shards(spark, path).collect()
    shard_sizes = Counter()
    assert to_sorted_tuples(r.doc for r in rows) == to_sorted_tuples(docs_df.collect())
    for shard, count in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))
    for r in rows:
        assert r.size == len((r.doc.text or "").encode()) + 1
        shard_sizes[r.shard] += r.size
    return rows, shard_sizes


def test_adding_shard_moves_only_surplus_and_preserves_other_files(spark, tmp_path):
    rows = [
        row(n, generate_text(n % 1500 if n % 3 else "hot", 20)) for n in range(3000)
    ]
    docs_df = make_documents_df(spark, rows)
    path = str(tmp_path)
    write_shards(docs_df, path, shards=3, blocks_per_shard=256)
    old_rows, old_sizes = layout(spark, path, docs_df)
    old_files = set(read_shards(spark, path).inputFiles())

    moves = reshard(spark, path, 4).collect()
    new_rows, new_sizes = layout(spark, path, docs_df)
    target_size = old_sizes.total() / 4
    assert all(
        new_sizes[shard] == pytest.approx(target_size, rel=0.02) for shard in range(4)
    )
    old_shard_by_id = {r.doc.doc_id: r.shard for r in old_rows}
    assert (
        sum(r.size for r in new_rows if r.shard != old_shard_by_id[r.doc.doc_id])
        == new_sizes[3]
    )
    assert sum(move.bytes for move in moves) == new_sizes[3]
    assert (
        len(old_files & set(read_shards(spark, path).inputFiles()))
        >= len(old_files) / 2
    )
    shards_per_text = Counter(
        text for text, _ in {(r.doc.text, r.shard) for r in new_rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        generate_text("hot", 20)
    ]
    assert {r.shard for r in read_shards(spark, path, [3]).collect()} == {3}

    reshard(spark, path, [0, int(3 * target_size), int(target_size) + 2])
    _, uneven_sizes = layout(spark, path, docs_df)
    assert uneven_sizes.keys() == {1, 2} and uneven_sizes[2] == pytest.approx(
        target_size, rel=0.02
    )


def test_multi_file_duplicate_group_stays_in_one_shard_if_it_fits(spark, tmp_path):
    texts = [generate_text(n, 30)[:100] for n in range(1300)]
    texts += (
        [generate_text("tenth", 30)[:100]] * 200
        + [generate_text("sixth", 30)[:100]] * 300
        + ["y" * 100] * 200
    )
    docs_df = make_documents_df(
        spark, [row(*id_and_text) for id_and_text in enumerate(texts)]
    )
    path = str(tmp_path)
    write_shards(docs_df, path, shards=6, blocks_per_shard=128, file_bytes=9000)
    for num_shards, expected_split_texts in (6, []), (8, [texts[1500]]), (3, []):
        assignments = rebalance_shards(spark, path, num_shards).collect()
        assert sorted(r[:3] for r in assignments) == [
            (n, 101, zlib.crc32(text.encode())) for n, text in enumerate(texts)
        ]
        shards_per_text = Counter(
            text for text, _ in {(texts[r.doc_id], r.shard) for r in assignments}
        )
        assert [
            text for text in shards_per_text if shards_per_text[text] > 1
        ] == expected_split_texts
        slots_by_shard = [
            sorted(r.slot for r in assignments if r.shard == shard)
            for shard in range(num_shards)
        ]
        assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
        assert all(
            len(slots) == pytest.approx(2000 / num_shards, rel=0.03)
            for slots in slots_by_shard
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_reshard_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    docs_df = make_documents_df(spark, rows)
    write_shards(docs_df, str(tmp_path), shards=3)
    reshard(spark, str(tmp_path), 2)
    assert layout(spark, str(tmp_path), docs_df)[1].keys() <= {0, 1}


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    supply = rng.integers(0, 3, 3)
    capacity = rng.integers(2, 4, 3)
    cost = rng.integers(0, 6, (3, 3))
    flow = solve_min_cost_flow(supply, capacity, cost)
    unit_sources = np.repeat(range(3), supply)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assert (flow * cost).sum() == min(
        sum(cost[edge] for edge in zip(unit_sources, sinks))
        for sinks in itertools.product(range(3), repeat=len(unit_sources))
        if all(sinks.count(sink) <= capacity[sink] for sink in range(3))
    )


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        solve_min_cost_flow(np.array([5]), np.array([4]), np.zeros((1, 1)))
