"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from feedmill.llm import jaccard
from feedmill.llm import buckets, corpus, jaccard
from feedmill.llm.components import connected_components
from feedmill.llm.segments import SizeBands, Sets
from feedmill.llm.vectors import lengths_to_bounds
from tests.llm.samples import (
    replace_random_words,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force(rows, width, threshold):
    sets, clusters = [shingles(r[1], width) for r in rows], list(range(len(rows)))
    degrees = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees.update((a, b))
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    cluster_doc_ids = [
        (cluster, r[0]) for cluster, r in zip(clusters, rows) if r[0] is not None
    ]
    min_doc_ids = dict(sorted(cluster_doc_ids, reverse=True))
    return [
        (r[0], len(sets[n]), min_doc_ids.get(clusters[n]), degrees[n])
        for n, r in enumerate(rows)
    ]


def make_near_duplicate_rows():
    """Generate borderline near-duplicates, an edit chain, and texts sharing a long passage."""
    texts = [replace_random_words(generate_text(1, 200), n, n % 5) for n in range(90)]
    texts += itertools.accumulate(
        range(25),
        lambda text, n: replace_random_words(text, n, 3),
        initial=generate_text(2, 300),
    )
    texts += [
        f"{generate_text(3, 80)} {generate_text(n, 1 + n % 14)}" for n in range(90)
    ]
    texts += [
        " ".join(generate_text(4, 120).split()[:num_words])
        for num_words in range(1, 120, 3)
    ]
    texts += ["A b", "a \n B", "b a", "É", "é"]
    random.Random(0).shuffle(texts)
    return [row(n, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "_TILE_TOKENS", 24 * jaccard._SET_TOKENS)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    actual = jaccard.cluster_near_duplicates(
        make_documents_df(spark, rows), width, threshold, count_links=True
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force(rows, width, threshold)
    )


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        row(2, text),
        row(1, replace_random_words(text, 0, 1)),
        row(3, None),
        row(4, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            row(5, generate_text(2, 9)),
            row(5, generate_text(2, 9)),
            row(None, "alone"),
        ],
    )
    deduplicated_df = jaccard.deduplicate_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "key").collect()) == [
        (doc_id, "extra") for doc_id in (1, 3, 4, 5, None)
    ]


def test_handles_empty_input(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_any_allocation_finds_candidate_pair_at_threshold(threshold):
    rng = np.random.default_rng(0)
    bands = SizeBands(threshold)
    level_two_count = 0
    for size in range(1, 250):
        tokens = rng.integers(0, 2**64, size, np.uint64)
        max_difference = size - -(-size * bands.common // bands.union)
        num_dropped = rng.integers(0, max_difference // 2 + 1)
        large = tokens[num_dropped:]
        small = tokens[: size - (max_difference - num_dropped)]
        indexed = next(bands.cuts(Sets(small, lengths_to_bounds([len(small)]))))
        index_keys = {*indexed.subsets, *~indexed.deletions()}
        probe_keys = set()
        for segmentation in bands.cuts(Sets(large, lengths_to_bounds([len(large)]))):
            levels = segmentation.allocate(
                lambda keys: 1000 * np.isin(keys, indexed.subsets)
            )
            probe_keys |= {
                *segmentation.subsets[levels > 0],
                *~segmentation.subsets[levels > 1],
            }
            probe_keys |= {*segmentation.deletions()[levels[segmentation.segments] > 1]}
            level_two_count += (levels > 1).sum()
        assert index_keys & probe_keys
    assert level_two_count or threshold == 1


def test_connected_components_on_shuffled_chain(spark, monkeypatch):
    monkeypatch.setattr(buckets, "RECORDS", 2)
    nodes = random.Random(0).sample(range(12), 12)
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(nodes), (50, 51), (60, 60)], "a LONG, b LONG"
    )
    with corpus.scratch(spark) as materialize:
        actual = dict(connected_components(edges_df, materialize).collect())
    assert actual == dict.fromkeys(range(1, 12), 0) | {51: 50}


def test_link_counting_scales_linearly_on_chain(spark, monkeypatch):
    original_tiles = jaccard._tiles
    tile_row_counts = []

    def spy_on_tiles(members_df, sets_df, *extra_columns):
        tiles_df = original_tiles(members_df, sets_df, *extra_columns)
        tile_row_counts.append(tiles_df.count() if "copies" in extra_columns else 0)
        return tiles_df

    monkeypatch.setattr(jaccard, "_TILE_TOKENS", 1 << 13)
    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    rows = [
        row(n, " ".join(f"w{i}" for i in range(4 * n, 4 * n + 100))) for n in range(600)
    ]
    actual = jaccard.cluster_near_duplicates(
        make_documents_df(spark, rows), 3, 0.9, count_links=True
    ).collect()
    assert sorted(r[::3] for r in actual) == [
        (n, 2 - (n in (0, 599))) for n in range(600)
    ]
    # An all-pairs comparison of the chain would replicate each set across 166 tiles.
    assert sum(tile_row_counts) < 40 * len(rows)
