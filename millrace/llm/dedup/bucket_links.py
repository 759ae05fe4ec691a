"""Cluster similar nodes within LSH buckets without enumerating every candidate pair.

Each pass selects probe nodes in every bucket (flagged by the `challenges` column) and compares them
with all bucket members in other connected components. Early passes use a single leader as the
probe, which resolves a near-duplicate cluster of any size in linear time. The final pass uses every
node outside the bucket's largest component, so no edge is missed. Comparisons run in tiles of
bounded size; a tile receives each set once and returns only the components it merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common.arrays import flatten_to_bytes, counts_to_offsets, ragged_range
from millrace.llm.common.frames import hash_bucket, store
from millrace.llm.dedup.weighted_sampling import MEMBER_DTYPE
from millrace.operators.components import least_node_components, relabel
from millrace.operators.joins import join_on_keys

# Shingle weights are at least 1, so these limit a block to 24 MB of sets and 2,000 documents.
_BLOCK_LOAD = 2_000_000
_DOCUMENT_LOAD = 1_000
# Up to this many remaining pairs per member, comparing all is cheaper than another leader pass.
_FEW_PAIRS = 50
# Broadcast up to 16 MB of join keys to avoid shuffling the large sets; above that, shuffle them.
_MAX_BROADCAST_NODES = 2_000_000


def cluster_similar_nodes(
    nodes_df: DataFrame, sets_df: DataFrame, least: float
) -> DataFrame:
    """Label each `node` with its `component`: the lowest node ID reachable via verified edges.

    `nodes_df` holds each node's `buckets`, `total` weight and `shared` weight, and `sets_df` holds
    its shared `members`. Two nodes in the same bucket have an edge if similarity >= `least`.
    """
    labels_df = nodes_df.select("node", F.col("node").alias("component"))
    entries_df = nodes_df.withColumns(
        {"bucket": F.explode("buckets"), "component": F.col("node")}
    )
    entries_df = _get_unresolved_buckets(entries_df)
    candidate_nodes_df = entries_df.select("node").distinct()
    if entries_df.count() <= _MAX_BROADCAST_NODES:
        candidate_nodes_df = F.broadcast(candidate_nodes_df)
    sets_df = store(sets_df.join(candidate_nodes_df, "node", "left_semi"))

    prev_num_pairs = math.inf
    is_outside_largest = F.col("component") != F.col("largest")
    is_leader = F.col("node") == F.col("leader")
    while True:
        num_entries, num_pairs = entries_df.agg(
            F.count("*"), F.sum(F.when(is_outside_largest, F.col("size")))
        ).first()
        if not num_entries:
            return labels_df
        # Continue with leader passes as long as each one at least halves the remaining pairs.
        is_final_pass = (
            num_pairs <= _FEW_PAIRS * num_entries or num_pairs > prev_num_pairs / 2
        )
        group_col, is_probe = (
            ("largest", is_outside_largest) if is_final_pass else ("leader", is_leader)
        )
        edges_df = _compare_in_tiles(entries_df, group_col, is_probe, sets_df, least)
        merged_df = store(least_node_components(edges_df, "component", "joined"))
        labels_df = relabel(labels_df, "component", merged_df)
        if is_final_pass:
            return labels_df
        entries_df = _get_unresolved_buckets(
            relabel(entries_df.filter(~is_leader), "component", merged_df)
        )
        prev_num_pairs = num_pairs


def _get_unresolved_buckets(entries_df: DataFrame) -> DataFrame:
    """Return the entries of buckets that still span multiple components, with bucket statistics.

    The `leader` has the highest fraction of shared weight, making it the most central member.
    """
    centrality = F.struct(F.col("shared") / F.col("total"), "node")
    bucket_stats_df = (
        entries_df.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.max(centrality).alias("leader"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.sum("size").alias("size"),
            F.max("leader")["node"].alias("leader"),
            F.max(F.struct("size", "component"))["component"].alias("largest"),
        )
        .filter(F.col("components") > 1)
    )
    members_df = entries_df.select("bucket", "node", "total", "shared", "component")
    return store(join_on_keys(members_df, bucket_stats_df, ["bucket"], "inner"))


def _compare_in_tiles(
    entries_df: DataFrame,
    group_col: str,
    probe_condition: Column,
    sets_df: DataFrame,
    least: float,
) -> DataFrame:
    """Compare probe nodes with the other members of their buckets.

    Buckets with the same `group_col` value share tiles. Within a group, probes go in the leading
    blocks and other nodes in the rest. A tile is a pair of blocks, at least one of them with probes.
    """

    def compare_tile(tile_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _merge_components(table, least, is_one_block=tile_key[1] == tile_key[2])

    def count_blocks(condition: Column) -> Column:
        load = (
            F.when(condition, F.col("shared") + _DOCUMENT_LOAD)
            .otherwise(0)
            .cast("bigint")
        )
        return F.ceil(F.sum(load) / _BLOCK_LOAD).cast("int")

    node_cols = [
        "node",
        "total",
        "shared",
        "component",
        probe_condition.alias("challenges"),
    ]
    members_df = entries_df.groupBy(group_col, *node_cols).agg(
        F.collect_list("bucket").alias("buckets")
    )
    is_probe = F.col("challenges")
    probe_blocks = F.col("front")
    other_blocks = F.col("back")
    block_counts_df = members_df.groupBy(group_col).agg(
        count_blocks(is_probe).alias("front"), count_blocks(~is_probe).alias("back")
    )
    block_id = F.when(is_probe, hash_bucket(probe_blocks, "node")).otherwise(
        probe_blocks + hash_bucket(other_blocks, "node")
    )
    paired_ids = F.sequence(
        F.lit(0),
        F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
    )
    return (
        join_on_keys(members_df, block_counts_df, [group_col], "inner")
        .join(sets_df, "node")
        .withColumns({"block": block_id, "partner": F.explode(paired_ids)})
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy(group_col, "low", "high")
        .applyInArrow(compare_tile, "component bigint, joined bigint")
    )


def _merge_components(table: pa.Table, least: float, *, is_one_block: bool) -> pa.Table:
    totals, shared, blocks, components, is_probe = (
        table[name].to_numpy()
        for name in ("total", "shared", "block", "component", "challenges")
    )
    bucket_lists = table["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(bucket_lists).to_numpy()
    sets = _WeightedSets(table["members"].combine_chunks())

    labels = components.copy()
    is_pending = np.ones(len(table), bool)
    for probe in np.flatnonzero(is_probe):
        is_pending[probe] = False
        is_candidate = np.zeros(len(table), bool)
        is_candidate[row_indices[np.isin(buckets, buckets[row_indices == probe])]] = (
            True
        )
        is_candidate &= (
            is_pending
            & (labels != labels[probe])
            & (is_one_block | (blocks != blocks[probe]))
        )
        # Weighted Jaccard similarity is overlap / (sum of both totals - overlap).
        min_overlap = (totals + totals[probe]) * least / (1 + least)
        candidates = np.flatnonzero(
            is_candidate & (np.minimum(shared, shared[probe]) >= min_overlap)
        )
        matches = candidates[
            sets.overlaps(probe, candidates) >= min_overlap[candidates]
        ]
        labels[np.isin(labels, labels[matches])] = labels[probe]
    changed = labels != components
    return pa.table({"component": components[changed], "joined": labels[changed]})


class _WeightedSets:
    """Non-empty weighted sets with dictionary-encoded members for one-to-many comparisons."""

    def __init__(self, blobs: pa.Array):
        data, offsets = flatten_to_bytes(blobs)
        members = data.view(MEMBER_DTYPE)
        unique_hashes, self._numbers = np.unique(members["hash"], return_inverse=True)
        self._weights = members["weight"].copy()
        self._bounds = offsets // MEMBER_DTYPE.itemsize
        self._laid_out = np.zeros(len(unique_hashes), np.float32)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's weighted intersection (sum of minimum weights) with `probe`."""
        probe_slice = slice(self._bounds[probe], self._bounds[probe + 1])
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        member_indices = ragged_range(self._bounds[candidates], sizes)
        self._laid_out[self._numbers[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._laid_out[self._numbers[member_indices]], self._weights[member_indices]
        )
        self._laid_out[self._numbers[probe_slice]] = 0
        return np.add.reduceat(
            min_weights, counts_to_offsets(sizes)[:-1], dtype=np.float64
        )
