"""Cluster near-duplicate documents by Jaccard similarity of word shingles, with no false negatives.

1. Identical texts are deduplicated into one set. A set with more unshared segments than its allowed
   number of differences cannot match any other and is pruned, which removes most of a corpus.
2. The remaining sets are indexed by their segment subsets and one-deletion neighbourhoods, and each
   probes the index with the keys selected by its allocation (see `segments`).
3. In each posting list, one pivot is compared with the sets that probed the list. This connects a
   near-duplicate cluster of any size in linear time.
4. Posting lists that still span several components are verified exhaustively, skipping pairs within
   their largest component.

Sets are compared in tiles, and each tile emits only a spanning forest, so candidate pairs are never
materialized as rows. Shingles are compared by their 64-bit hashes.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm import buckets, corpus
from feedmill.llm.buckets import Batches
from feedmill.llm.components import connected_components, local_components
from feedmill.llm.segments import SizeBands, SegmentedSets, Sets
from feedmill.llm.texts import blocks
from feedmill.llm.vectors import (
    lengths_to_bounds,
    find,
    factorize,
    bounds_to_segment_ids,
    iter_batch_slices,
    ranges,
    stable_argsort,
    segment_sums,
)
from feedmill.operators.skew import prepare_lookup_join

_FINGERPRINT_DTYPE = np.dtype([("print", "<u4"), ("owner", "<i8")])
_POSTINGS_SCHEMA = "list BIGINT, node BIGINT, size BIGINT, centrality BIGINT, probe BOOLEAN, indexed BOOLEAN"

# Number of longest posting lists whose lengths the allocation uses. All others are assumed short.
_MAX_TRACKED_LISTS = 100_000

# Approximate token budget for one side of a tile, and the fixed overhead added for each set.
_TILE_TOKENS = 1 << 18
_SET_TOKENS = 1024


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster).

    Text is split on ASCII whitespace and A to Z are lower-cased. A document's set contains its
    distinct shingles of `width` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if the Jaccard similarity of their sets is at least `threshold`, and
    clusters are the connected components. `count_links` adds `n_links`, the number of other rows
    directly linked to each row. This requires comparing every candidate pair in a cluster, rather
    than just enough pairs to connect it.

    A null or blank text has an empty set and no links. Duplicate rows get the same result, and
    different texts with the same id are evaluated separately. Null ids sort last. Columns other
    than `doc_id` and `text` are ignored. Empty input returns no rows. Each text is held as a single
    set regardless of length, using 8 bytes per shingle.
    """
    return _assign_clusters(docs, width, threshold, count_links).select(
        F.nullif("id", F.lit(corpus.NULL_ID_SENTINEL)).alias("doc_id"),
        "n_shingles",
        F.nullif("leader.id", F.lit(corpus.NULL_ID_SENTINEL)).alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def deduplicate_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one full row for the first document of each `cluster_near_duplicates` cluster."""
    representatives = _assign_clusters(docs, width, threshold).filter(
        "id = leader.id AND key = leader.key"
    )
    representatives = representatives.groupBy("id", "key").count()
    deduplicated = corpus.join_to_documents(docs, representatives, "inner")
    if representatives.filter("count > 1").count():
        deduplicated = deduplicated.dropDuplicates(["id", "key"])
    return deduplicated.select("doc.*")


def _assign_clusters(
    docs: DataFrame, width: int, threshold: float, count_links: bool = False
) -> DataFrame:
    """Return each row's `id`, `key`, `n_shingles` and `leader` (its representative's id and key)."""
    bands = SizeBands(threshold)
    with corpus.scratch(docs.sparkSession) as materialize:
        fingerprints = materialize(corpus.fingerprint_documents(docs))
        sets = materialize(_build_shingle_sets(docs, fingerprints, width, bands))
        candidates = sets.filter("text IS NOT NULL").select("node", "text")
        labels, postings = _compute_component_labels(candidates, bands, materialize)

        texts = _join_labels(
            sets.select("node", "digest", "id", "key", "n_shingles"), labels
        )
        representatives = texts.groupBy("component").agg(
            F.min(F.struct("id", "key")).alias("first")
        )
        texts = texts.join(prepare_lookup_join(representatives), "component").drop(
            "id", "key"
        )
        if count_links:
            texts = materialize(
                texts.join(
                    fingerprints.groupBy("digest").agg(F.count("*").alias("copies")),
                    "digest",
                )
            )
            match_counts = _count_similar_rows(
                texts, postings, candidates, bands, materialize
            )
            texts = texts.join(match_counts, "node", "left").selectExpr(
                "*", "if(n_shingles > 0, coalesce(reached, copies) - 1, 0) AS n_links"
            )
        representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
            F.struct("id", "key")
        )
        joined = fingerprints.join(texts, "digest")
        extra_cols = ["n_links"] if count_links else []
        return corpus.materialize(
            joined.select(
                "id", "key", "n_shingles", representative.alias("leader"), *extra_cols
            )
        )


def _build_shingle_sets(
    docs: DataFrame, known: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Assign a `node` id to each distinct text, with shingle hashes in `text` unless it is pruned."""

    def segment_fingerprints(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        for batch, block in blocks(batches):
            for segmented in bands.cuts(Sets.of_shingles(block, width)):
                keys = np.repeat(
                    batch["key"].to_numpy()[segmented.rows], np.diff(segmented.bounds)
                )
                yield segmented.subsets[segmented.sizes > 0], keys[segmented.sizes > 0]

    def count_shared_segments(batches: Batches) -> Batches:
        for _, records in buckets.unpack(batches, _FINGERPRINT_DTYPE):
            yield pa.record_batch(
                list(np.unique_counts(records["owner"])), ["key", "shared"]
            )

    def serialize_candidates(batches: Batches) -> Batches:
        for batch, block in blocks(batches):
            sets, candidate_mask = Sets.of_shingles(block, width), np.zeros(
                len(block), bool
            )
            for segmented in bands.cuts(sets):
                n_nonempty = segment_sums(segmented.sizes > 0, segmented.bounds)
                candidate_mask[segmented.rows] |= (
                    n_nonempty - batch["shared"].to_numpy()[segmented.rows]
                    <= segmented.differences
                )
            rows = zip(candidate_mask, sets.bounds, sets.bounds[1:])
            tokens = [
                sets.tokens[start:end].tobytes() if is_candidate else None
                for is_candidate, start, end in rows
            ]
            batch = batch.select(["digest", "id", "key"]).append_column(
                "n_shingles", sets.sizes
            )
            yield batch.append_column("text", pa.array(tokens, pa.binary()))

    estimated_words = (known.agg(F.sum("n_bytes")).first()[0] or 0) / 5
    keyed_texts = corpus.ensure_parallelism(docs).select(
        corpus.text_hash().alias("key"), "text"
    )
    estimated_segments = 2 * estimated_words * bands.segments[-1] / bands.tops[-1]
    shared = buckets.filter_shared_fingerprints(
        keyed_texts, segment_fingerprints, _FINGERPRINT_DTYPE, estimated_segments
    )
    unique_docs = known.groupBy("digest", "key").agg(F.min("id").alias("id"))
    unique_docs = unique_docs.join(
        shared.mapInArrow(count_shared_segments, "key BIGINT, shared BIGINT"),
        "key",
        "left",
    )
    texts = corpus.join_to_documents(
        docs.select("doc_id", "text"), unique_docs.fillna({"shared": 0}), "inner"
    )
    sets = texts.select("digest", "id", "key", "shared", "doc.text").mapInArrow(
        serialize_candidates,
        "digest BINARY, id BIGINT, key BIGINT, n_shingles BIGINT, text BINARY",
    )
    return sets.dropDuplicates(["digest"]).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _compute_component_labels(
    sets: DataFrame, bands: SizeBands, materialize: corpus.Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the `component` of each non-root `node`, and the posting lists with candidate pairs."""
    postings = _build_postings(sets, bands, materialize)
    posting_lists = postings.groupBy("list").agg(
        F.max_by(
            "node", F.when(F.col("indexed"), _rank_with_tiebreak("centrality", "node"))
        ).alias("pivot"),
        (F.max("probe") & (F.min("node") < F.max("node"))).alias("meeting"),
    )
    posting_lists = posting_lists.filter("meeting AND pivot IS NOT NULL").select(
        "list", "pivot"
    )
    postings = candidate_postings = materialize(
        postings.join(prepare_lookup_join(posting_lists), "list").drop("centrality")
    )

    pivot_members = postings.filter("probe OR node = pivot").selectExpr(
        "pivot AS hub",
        "0 AS part",
        "node = pivot AS left",
        "node",
        "node AS component",
        "size",
    )
    labels = connected_components(
        _find_similar_links(pivot_members, sets, bands), materialize
    )

    weights = labels.groupBy("component").agg(F.count("*").alias("weight"))
    roots = weights.withColumn("node", F.col("component"))
    weighted_labels = materialize(
        labels.join(prepare_lookup_join(weights), "component").unionByName(roots)
    )
    postings = _join_labels(postings, weighted_labels).fillna({"weight": 0})
    posting_lists = postings.groupBy("list").agg(
        F.max_by("component", _rank_with_tiebreak("weight", "component")).alias("hub"),
        (F.min("component") < F.max("component")).alias("open"),
    )
    posting_lists = materialize(posting_lists.filter("open").select("list", "hub"))
    if posting_lists.isEmpty():
        return labels, candidate_postings
    # Compare probes outside a list's largest component with all indexed entries, and probes inside
    # it only with entries from other components.
    roles_expr = """stack(4,
        0, true, probe AND component != hub,    0, false, indexed,
        1, true, indexed AND component != hub,  1, false, probe AND component = hub
    ) AS (part, left, plays)"""
    unresolved = postings.join(posting_lists, "list").selectExpr(
        "hub", roles_expr, "node", "component", "size"
    )
    links = _find_similar_links(unresolved.filter("plays").drop("plays"), sets, bands)
    return connected_components(links.union(labels), materialize), candidate_postings


def _join_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    component = F.coalesce("component", "node")
    return nodes.join(labels, "node", "left").withColumn("component", component)


def _rank_with_tiebreak(score_col: str, name: str) -> Column:
    """Build a sort key on `score_col` that breaks ties deterministically by hashing column `name`."""
    tiebreaker = F.shiftrightunsigned(F.xxhash64(name), 32)
    return F.shiftleft(F.least(score_col, F.lit(2**31 - 1)), 32) + tiebreaker


def _iter_set_partitions(
    batches: Batches, bands: SizeBands
) -> Iterator[tuple[np.ndarray, np.ndarray, SegmentedSets]]:
    """Partition serialized sets, yielding each segment's node id and set size with the segments."""
    for batch, block in blocks(batches, 1 << 21):
        sets = Sets.of_bytes(block)
        for segmented in bands.cuts(sets):
            rows = segmented.rows[bounds_to_segment_ids(segmented.bounds)]
            yield batch["node"].to_numpy()[rows], sets.sizes[rows], segmented


def _longest_posting_lists(
    sets: DataFrame, bands: SizeBands
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest posting lists' sorted keys and their lengths, estimated by local counts."""

    def count_frequent_keys(batches: Batches) -> Batches:
        for _, _, segmented in _iter_set_partitions(batches, bands):
            if segmented.own_band:
                keys, counts = np.unique_counts(
                    np.append(segmented.subsets, ~segmented.deletions())
                )
                columns = [keys[counts > 2].view(np.int64), counts[counts > 2]]
                yield pa.record_batch(columns, ["list", "entries"])

    key_counts = sets.mapInArrow(
        count_frequent_keys, "list BIGINT, entries BIGINT"
    ).groupBy("list")
    key_counts = key_counts.agg(F.sum("entries").alias("entries")).orderBy(
        F.desc("entries"), "list"
    )
    longest = key_counts.limit(_MAX_TRACKED_LISTS).toArrow().sort_by("list")
    return longest["list"].to_numpy(), longest["entries"].to_numpy()


def _build_postings(
    sets: DataFrame, bands: SizeBands, materialize: corpus.Materializer
) -> DataFrame:
    """Build the inverted index entries and probes as rows keyed by posting list."""
    sc = sets.sparkSession.sparkContext
    longest_lists_bc = sc.broadcast(_longest_posting_lists(sets, bands))

    def get_list_lengths(keys: np.ndarray) -> np.ndarray:
        tracked_keys, lengths = longest_lists_bc.value
        return np.append(lengths, 0)[find(tracked_keys, keys.view(np.int64))]

    def build_batch(keys, nodes, sizes, centrality, probe, indexed) -> pa.RecordBatch:
        columns = np.broadcast_arrays(
            keys.view(np.int64), nodes, sizes, centrality, probe, indexed
        )
        names = [field.split()[0] for field in _POSTINGS_SCHEMA.split(",")]
        return pa.record_batch(
            [column[columns[-2] | columns[-1]] for column in columns], names
        )

    def emit_subsets_and_probes(batches: Batches) -> Batches:
        for nodes, sizes, segmented in _iter_set_partitions(batches, bands):
            levels = segmented.allocate(get_list_lengths)
            n_segments = np.diff(segmented.bounds)
            segment_ids = segmented.segments
            # The set that overlaps most with other sets is the best pivot.
            centrality = (
                16
                * segment_sums(get_list_lengths(segmented.subsets), segmented.bounds)
                // n_segments
            )
            yield build_batch(
                segmented.subsets,
                nodes,
                sizes,
                np.repeat(centrality, n_segments),
                levels > 0,
                segmented.own_band,
            )
            yield build_batch(
                segmented.deletions(),
                nodes[segment_ids],
                sizes[segment_ids],
                0,
                levels[segment_ids] > 1,
                False,
            )
            yield build_batch(~segmented.subsets, nodes, sizes, 0, levels > 1, False)
            # A marker row (size 0) requests indexing of a segment's one-deletion neighbourhood.
            yield build_batch(
                np.unique(segmented.places[levels > 1]), 0, 0, 0, True, False
            )

    postings = materialize(sets.mapInArrow(emit_subsets_and_probes, _POSTINGS_SCHEMA))
    # Collects at most one row per segment per band: a few times the longest text's word count.
    segment_keys = (
        postings.filter("size = 0")
        .select("list")
        .distinct()
        .toArrow()["list"]
        .to_numpy()
    )
    requested_bc = sc.broadcast(np.sort(segment_keys))

    def index_deletions(batches: Batches) -> Batches:
        for nodes, sizes, segmented in _iter_set_partitions(batches, bands):
            if segmented.own_band:
                is_requested = (
                    find(requested_bc.value, segmented.places.view(np.int64)) >= 0
                )
                segment_ids = segmented.segments
                yield build_batch(
                    ~segmented.deletions(),
                    nodes[segment_ids],
                    sizes[segment_ids],
                    0,
                    False,
                    is_requested[segment_ids],
                )

    return postings.filter("size > 0").union(
        materialize(sets.mapInArrow(index_deletions, _POSTINGS_SCHEMA))
    )


def _find_similar_links(
    members: DataFrame, sets: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return edges connecting the components of similar `members`, as paired by `_tiles`."""

    def emit_edges(batches: Batches) -> Batches:
        forests = (
            local_components(
                *(
                    side_labels[indices]
                    for side_labels, indices in zip(labels, np.nonzero(is_similar))
                )
            )
            for is_similar, labels in _compare_tiles(batches, bands, "component")
        )
        for endpoints in buckets.coalesce_chunks(forests):
            yield pa.record_batch(list(endpoints), ["a", "b"])

    return _tiles(members, sets, "component").mapInArrow(
        emit_edges, "a BIGINT, b BIGINT"
    )


def _count_similar_rows(
    texts: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    bands: SizeBands,
    materialize: corpus.Materializer,
) -> DataFrame:
    """Count the rows similar to each `node`, including its own.

    Each node's count comes from one comparison group (`hub`), which contains each of its candidates
    once. A component that fits in a tile is a single group. In larger components, nodes are grouped
    by the pivot of their longest posting list. Each group is compared only with nodes that share a
    posting list with it, so a long chain takes linear time.
    """

    def count_matches(batches: Batches) -> Batches:
        for is_similar, (nodes, _), (_, copies) in _compare_tiles(
            batches, bands, "node", "copies"
        ):
            yield pa.record_batch([nodes, is_similar @ copies], ["node", "reached"])

    token_cost = F.sum(F.col("n_shingles") + _SET_TOKENS).alias("load")
    large_components = (
        texts.groupBy("component").agg(token_cost).filter(F.col("load") > _TILE_TOKENS)
    )
    entries = materialize(
        postings.join(
            texts.join(prepare_lookup_join(large_components), "component"), "node"
        ).selectExpr(
            "node",
            "probe",
            "indexed",
            *(f"xxhash64(component, {c}) AS {c}" for c in ("list", "pivot")),
        )
    )
    list_lengths = entries.join(
        prepare_lookup_join(entries.groupBy("list").count()), "list"
    )
    node_groups = materialize(
        list_lengths.groupBy("node").agg(
            F.max_by("pivot", _rank_with_tiebreak("count", "list")).alias("hub")
        )
    )
    roles = entries.join(node_groups, "node").groupBy("list", "hub")
    roles = roles.agg(F.max("probe").alias("probes"), F.max("indexed").alias("holds"))
    candidates = entries.join(prepare_lookup_join(roles), "list").filter(
        "probes AND indexed OR holds AND probe"
    )

    group_members = texts.join(node_groups, "node", "left").selectExpr(
        "coalesce(hub, component) AS hub", "node", "explode(array(true, false)) AS left"
    )
    members = group_members.union(
        candidates.selectExpr("hub", "node", "false").distinct()
    ).join(
        texts.selectExpr("node", "0 AS part", "copies", "n_shingles AS size"), "node"
    )
    counts = _tiles(members, sets, "node", "copies").mapInArrow(
        count_matches, "node BIGINT, reached BIGINT"
    )
    return counts.groupBy("node").agg(F.sum("reached").alias("reached"))


def _tiles(members: DataFrame, sets: DataFrame, *kept: str) -> DataFrame:
    """Assign sets to tiles so that each left/right pair within a `hub` and `part` occurs once."""
    members = members.distinct()
    is_left = F.col("left")

    def count_chunks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, F.col("size") + _SET_TOKENS)) / _TILE_TOKENS)

    grids = members.groupBy("hub", "part").agg(
        count_chunks(is_left).alias("high"), count_chunks(~is_left).alias("wide")
    )
    tiled = members.join(prepare_lookup_join(grids.dropna()), ["hub", "part"]).join(
        sets, "node"
    )
    tiled = tiled.selectExpr(
        "*",
        "pmod(xxhash64(node), if(left, high, wide)) AS own",
        "explode(sequence(0, if(left, wide, high) - 1)) AS other",
    )
    tile_expr = "if(left, own * wide + other, other * wide + own) * 2 + part AS tile"
    tiled = tiled.selectExpr("hub", tile_expr, "left", "text", *kept)
    return tiled.repartition("hub", "tile").sortWithinPartitions("hub", "tile")


def _compare_tiles(batches: Batches, bands: SizeBands, *kept: str) -> Iterator[tuple]:
    """Yield each tile's boolean match matrix, followed by the `kept` columns of both sides."""
    rows = (row for batch, _ in blocks(batches) for row in batch.to_pylist())
    for _, group in itertools.groupby(rows, lambda row: (row["hub"], row["tile"])):
        sides = [], []
        for row in group:
            sides[row["left"]].append(row)
        if all(sides):
            tokens = [
                [np.frombuffer(row["text"], np.uint64) for row in side]
                for side in sides
            ]
            size_sums = np.add.outer(
                *([len(token_set) for token_set in side] for side in tokens)
            )
            columns = (
                [np.array([row[name] for row in side]) for side in sides]
                for name in kept
            )
            yield bands.similar(_intersection_sizes(*tokens), size_sums), *columns


def _intersection_sizes(
    row_sets: list[np.ndarray], column_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between `row_sets` and `column_sets`.

    Frequent tokens are counted with a matrix product, and the rest by enumerating pairs.
    """
    height, width = len(row_sets), len(column_sets)
    rows, columns = (
        bounds_to_segment_ids(lengths_to_bounds([len(token_set) for token_set in side]))
        for side in (row_sets, column_sets)
    )
    first_indices, token_ids = factorize(np.concatenate(row_sets + column_sets))
    row_tokens = token_ids[: len(rows)]
    column_tokens = token_ids[len(rows) :]
    column_freqs = np.bincount(column_tokens, minlength=len(first_indices))
    pair_counts = np.bincount(row_tokens, minlength=len(first_indices)) * column_freqs
    is_frequent = pair_counts > max(height, width, height * width // 256)

    def incidence_matrix(
        n_sets: int, sets: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_sets, is_frequent.sum()), np.float32)
        mask = is_frequent[tokens]
        matrix[sets[mask], np.cumsum(is_frequent)[tokens[mask]] - 1] = 1
        return matrix

    overlaps = np.zeros(height * width, np.int64)
    if is_frequent.any():
        product = (
            incidence_matrix(height, rows, row_tokens)
            @ incidence_matrix(width, columns, column_tokens).T
        )
        overlaps += product.ravel().astype(np.int64)
    columns = columns[stable_argsort(column_tokens)]
    starts = lengths_to_bounds(column_freqs)[row_tokens]
    match_counts = np.where(is_frequent, 0, column_freqs)[row_tokens]
    for chunk in iter_batch_slices(lengths_to_bounds(match_counts), buckets.RECORDS):
        matched_columns = columns[ranges(starts[chunk], match_counts[chunk])]
        np.add.at(
            overlaps,
            np.repeat(rows[chunk], match_counts[chunk]) * width + matched_columns,
            1,
        )
    return overlaps.reshape(height, width)
