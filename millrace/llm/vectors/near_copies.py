"""Near-duplicate detection for embeddings by cosine similarity search on a proximity graph.

1. Deduplicate identical vectors and assign each distinct vector to its nearest clusters (shards).
2. Build a pruned graph per shard. Route each edge to every shard containing both endpoints, which
   merges the adjacency lists wherever a search can traverse them.
3. Query each vector in each of its shards and verify the candidates with exact cosine similarity.
4. Audit recall against a brute-force search of a sample. If recall is too low, compare all pairs
   within each connected component. If it is still too low, retry with more overlap and a wider
   beam until the audit passes or every pair in the table has been compared.

The audit sample grows until it has enough links to estimate recall. If near duplicates are still
too rare, it is supplemented with probes: synthetic vectors just within the threshold of real ones.
Probes go through the same search but have zero copies, so they affect neither link counts nor
components. If an overlap separates too many audited vectors from their only neighbour, it is
doubled without running the search.

A shard too large for one task is split into blocks, each with its own graph, and every pair of
blocks is searched. Tasks emit only a link count and one connecting edge per vector, so even a huge
group of near duplicates is never materialized as one row per pair. Large tables are processed in
waves of shards, so shuffle files hold about one copy of the vectors regardless of the overlap.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm.common.arrays import (
    compress_records,
    decompress_records,
    mix64,
    slices_by_count,
)
from millrace.llm.common.frames import hash_bucket, store, materialize_result
from millrace.llm.vectors.clusters import ResidualQuantizer
from millrace.llm.vectors.pruned_graph import ProximityGraph, build_edges
from millrace.llm.vectors.tables import Points, pack_floats, filter_valid_vectors
from millrace.operators.components import least_node_components, relabel
from millrace.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

# The search runs in single precision, so relax the threshold slightly to allow for rounding error.
_SEARCH_MARGIN = 1e-4
# Angle between a probe and its source vector, as a fraction of the maximum angle for a link.
_PROBE_ANGLE = 0.99
_ROWS_AT_ONCE = 128
_WORK_UNIT_KEYS = ("shard", "home", "visiting")
_LINK_SCHEMA = "id bigint, links bigint, root bigint"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "block": pa.int32(), "edges": pa.binary()}
)
_MESSAGE_SCHEMA = "shard bigint, block int, edges binary"

# Left row indices, right row indices, and a boolean matrix marking the candidate pairs.
_Tile = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    One cluster is fitted per `cluster_rows` vectors, using at most `sample_rows` samples, and each
    vector is assigned to `overlap` clusters. A task holds at most two blocks of about `block_rows`.
    `audit_rows` vectors are searched by brute force, and the search widens until it reaches
    `target_recall` on them. The first `attempts` searches use graphs; later ones compare all pairs
    within each shard. If fewer than `linked_audit_rows` audited vectors have a link, the sample
    grows up to `sample_rows`; if that is still too few, `2 * linked_audit_rows` probes are added.
    Shards are shuffled in waves of `wave_rows` rows or the total vector count, whichever is larger.
    """

    cluster_rows: int = 640
    sample_rows: int = 16_384
    overlap: int = 3
    block_rows: int = 4096
    degree: int = 24
    beam: int = 16
    audit_rows: int = 512
    target_recall: float = 0.98
    attempts: int = 3
    linked_audit_rows: int = 256
    wave_rows: int = 500_000


@dataclass(frozen=True)
class _GroundTruth:
    """Brute-force link counts (`true_links`) for the `linked` sampled vectors that have any link.

    `lone_pairs` holds the unit vectors of those with exactly one link, and of their neighbours.
    """

    true_links: DataFrame
    linked: int
    lone_pairs: tuple[np.ndarray, np.ndarray] | None

    def best_recall(self, quantizer: ResidualQuantizer, overlap: int) -> float:
        """Return an upper bound on recall, given that pairs with no common shard are missed."""
        if self.lone_pairs is None:
            return 1.0
        left_shards, right_shards = (
            quantizer.nearest(side, overlap) for side in self.lone_pairs
        )
        return (
            1
            - (left_shards[:, :, None] != right_shards[:, None]).all(axis=(1, 2)).sum()
            / self.linked
        )


def link_similar_vectors(
    df: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link vectors found to have a double-precision cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`; `n_links`, the number of other directly linked vectors;
    `component_id`, the smallest integer key in its connected component; `kept`, whether that key is
    its own; and `audited_recall`, the lowest of the micro- and macro-averaged recall on the sample
    and on any probes. Recall is never below the configured target. If no links were measured, it is
    1 only when every pair was compared.

    Rows rejected by `filter_valid_vectors` have no links. Rows with the same key are treated as
    one, and one of their vectors is chosen deterministically. Other columns are ignored. Empty
    input produces empty output.
    """
    # Match exact duplicates by a 128-bit hash, so only one of them needs to carry the vector.
    digest = F.struct(*[F.xxhash64(F.lit(seed), "vector") for seed in (0, 1)])
    valid_df = filter_valid_vectors(df, key, vector).withColumn("digest", digest)
    digests_df = store(valid_df.groupBy("id").agg(F.min("digest").alias("digest")))
    copies_df = digests_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    copies_df = store(copies_df)
    join_keys = ["id", "digest"]
    distinct_df = copies_df.join(valid_df.dropDuplicates(join_keys), join_keys).drop(
        "digest"
    )
    links_df, recall = _search_with_recall_audit(
        distinct_df, copies_df.count(), threshold, settings
    )

    counts_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    with_counts_df = copies_df.join(counts_df, "id", "left")
    summary_df = with_counts_df.select(
        "digest",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.col("id").alias("component_id"),
    )
    summary_df = relabel(
        summary_df, "component_id", least_node_components(links_df, "id", "root")
    )
    component_id = F.coalesce("component_id", "id")
    return (
        df.select(F.col(key).cast("bigint").alias("id"))
        .join(digests_df.join(summary_df, "digest"), "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
    )


def _search_with_recall_audit(
    distinct_df: DataFrame, num_rows: int, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    """Return partial `links` counts per vector, each with a connected `root`, and the recall."""
    if not num_rows:
        return (
            distinct_df.selectExpr("id", "copies AS links", "id AS root").limit(0),
            1.0,
        )
    training_sample = Points.sampled(
        distinct_df, num_rows, settings.sample_rows
    ).directions()
    quantizer = ResidualQuantizer.fitted(
        training_sample, -(-num_rows // settings.cluster_rows)
    )
    assigned_df = _assign_to_clusters(distinct_df, quantizer, settings.overlap)
    distinct_df = assigned_df.drop("shards")
    audit_sample, ground_truth = _sample_ground_truth(
        distinct_df, num_rows, threshold, settings
    )

    is_full_audit = len(audit_sample) == num_rows
    probes_df = None
    ground_truths = [ground_truth] if ground_truth.linked else []
    if not is_full_audit and ground_truth.linked < settings.linked_audit_rows:
        probes_df = store(
            _generate_probes(
                distinct_df, audit_sample, threshold, 2 * settings.linked_audit_rows
            )
        )
        assigned_df = assigned_df.unionByName(
            _assign_to_clusters(probes_df, quantizer, settings.overlap)
        )
        ground_truths.append(
            _compute_ground_truth(
                distinct_df, Points.of(probes_df.toArrow()), threshold
            )
        )

    for links_df in _iter_widening_searches(
        assigned_df, num_rows, quantizer, ground_truths, threshold, settings
    ):
        recall = min(
            (_recall(links_df, truth.true_links) for truth in ground_truths),
            default=float(is_full_audit),
        )
        if recall >= settings.target_recall:
            return (
                links_df
                if probes_df is None
                else links_df.join(probes_df, "id", "left_anti")
            ), recall
        _log.warning("the search goes on, as its audited recall is %s", recall)
    _log.warning("comparing all pairs of %d vectors", num_rows)
    return (
        _compare_all_pairs(
            _assign_single_shard(distinct_df, F.lit(0)), threshold, settings
        ),
        1.0,
    )


def _iter_widening_searches(
    assigned_df: DataFrame,
    num_rows: int,
    quantizer: ResidualQuantizer,
    ground_truths: list[_GroundTruth],
    threshold: float,
    settings: GraphSettings,
) -> Iterator[DataFrame]:
    """Ever more thorough results, until comparing all pairs is cheaper than the next."""

    def exceeds_brute_force_cost(overlap: int) -> bool:
        return overlap**2 * settings.cluster_rows >= num_rows

    def cannot_reach_target_recall(overlap: int) -> bool:
        return any(
            truth.best_recall(quantizer, overlap) < settings.target_recall
            for truth in ground_truths
        )

    def run_search(
        search_fn: Callable[..., DataFrame], overlap: int, beam: int
    ) -> DataFrame:
        vectors_df = (
            assigned_df
            if overlap == settings.overlap
            else _assign_to_clusters(assigned_df, quantizer, overlap)
        )
        members = vectors_df.withColumn("shard", F.explode("shards"))
        waves = min(overlap, -(-num_rows * overlap // settings.wave_rows))
        return search_fn(members, threshold, replace(settings, beam=beam), waves)

    overlap, beam = settings.overlap, settings.beam
    for attempt in count():
        if attempt >= settings.attempts and exceeds_brute_force_cost(overlap):
            return
        while not exceeds_brute_force_cost(2 * overlap) and cannot_reach_target_recall(
            overlap
        ):
            _log.info("an overlap of %d parts too many near copies", overlap)
            overlap *= 2
        search_fn = _search if attempt < settings.attempts else _compare_all_pairs
        links_df = materialize_result(partial(run_search, search_fn, overlap, beam))
        yield links_df
        # A dense component stays connected across more shards than any overlap could cover.
        yield _compare_all_pairs(
            _component_members(assigned_df, links_df), threshold, settings
        )
        overlap, beam = 2 * overlap, 4 * beam


def _sample_ground_truth(
    distinct_df: DataFrame, num_rows: int, threshold: float, settings: GraphSettings
) -> tuple[Points, _GroundTruth]:
    """Return a sample with enough linked vectors (or of the maximum size) and its ground truth."""
    sample_size = settings.audit_rows
    min_linked = settings.linked_audit_rows
    while True:
        audit_sample = Points.sampled(distinct_df, num_rows, sample_size, seed=1)
        ground_truth = _compute_ground_truth(distinct_df, audit_sample, threshold)
        if ground_truth.linked >= min_linked or sample_size >= min(
            num_rows, settings.sample_rows
        ):
            return audit_sample, ground_truth
        sample_size = min(
            math.ceil(1.5 * sample_size * min_linked / max(ground_truth.linked, 1)),
            settings.sample_rows,
        )


def _generate_probes(
    distinct_df: DataFrame, audit_sample: Points, threshold: float, num_probes: int
) -> DataFrame:
    """Generate probes just within `threshold` of sampled vectors, with unused ids and 0 `copies`."""
    rng = np.random.default_rng(0)
    ids = rng.integers(1 << 62, size=num_probes)
    origins = audit_sample.directions()[np.arange(num_probes) % len(audit_sample)]
    orthogonal = rng.normal(size=origins.shape)
    orthogonal -= (orthogonal * origins).sum(axis=1, keepdims=True) * origins
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    angle = _PROBE_ANGLE * np.arccos(np.clip(threshold, -1, 1))
    vectors = (np.cos(angle) * origins + np.sin(angle) * orthogonal).astype(np.float32)
    rows = pa.table({"id": ids, "copies": np.zeros_like(ids), "vector": list(vectors)})
    probes_df = distinct_df.sparkSession.createDataFrame(rows).join(
        distinct_df, "id", "left_anti"
    )
    is_packed = dict(distinct_df.dtypes)["vector"] == "binary"
    return (
        probes_df
        if is_packed
        else probes_df.withColumn("vector", probes_df.vector.cast("array<double>"))
    )


def _recall(links_df: DataFrame, true_links_df: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged recall, or 0 if there are no true links."""
    counts = true_links_df.join(links_df, "id", "left").groupBy("id", "true_links")
    counts = counts.agg(F.zeroifnull(F.sum("links")).alias("links"))
    actual = F.col("links")
    expected = F.col("true_links")
    recall = F.least(F.avg(actual / expected), F.sum(actual) / F.sum(expected))
    return counts.agg(F.coalesce(recall, F.lit(0.0))).first()[0]


def _compute_ground_truth(
    distinct_df: DataFrame, audit_sample: Points, threshold: float
) -> _GroundTruth:
    true_links_df = store(_links_by_brute_force(distinct_df, audit_sample, threshold))
    single_link_df = true_links_df.filter(F.col("true_links") == 1).selectExpr(
        "place", "partner AS id"
    )
    neighbours = distinct_df.join(F.broadcast(single_link_df), "id").toArrow()
    pairs = None
    if len(neighbours):
        pairs = (
            audit_sample.directions()[neighbours["place"].to_numpy()],
            Points.of(neighbours).directions(),
        )
    return _GroundTruth(true_links_df, true_links_df.count(), pairs)


def _links_by_brute_force(
    distinct_df: DataFrame, audit_sample: Points, threshold: float
) -> DataFrame:
    """Return `true_links`, sample index (`place`) and one `partner` per linked sampled vector."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts, neighbour_ids = np.zeros((2, len(audit_sample)), np.int64)
        sample_indices = np.arange(len(audit_sample))
        sample_matrix = audit_sample.directions().T.copy()
        for batch in batches:
            points = Points.of(batch)
            copies = batch["copies"].to_numpy()
            row_indices = np.arange(len(points))
            unit_vectors = points.directions()
            for chunk in slices_by_count(len(points), _ROWS_AT_ONCE):
                is_candidate = (
                    unit_vectors[chunk] @ sample_matrix >= threshold - _SEARCH_MARGIN
                )
                left, right, is_link = _trim_tile(
                    row_indices[chunk], sample_indices, is_candidate
                )
                is_link &= points.ids[left, None] != audit_sample.ids[right]
                is_link &= points.are_near(left, audit_sample, right, threshold)
                left, right, is_link = _trim_tile(left, right, is_link)
                if is_link.size:
                    link_counts[right] += copies[left] @ is_link
                    neighbour_ids[right] = points.ids[left[is_link.argmax(axis=0)]]
        columns = {
            "id": audit_sample.ids,
            "place": sample_indices,
            "links": link_counts,
            "partner": neighbour_ids,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)

    counts_df = distinct_df.mapInArrow(
        count_links, "id long, place long, links long, partner long"
    )
    aggregations = F.sum("links").alias("true_links"), F.min("partner").alias("partner")
    return counts_df.groupBy("id", "place").agg(*aggregations)


def _assign_to_clusters(
    vectors_df: DataFrame, quantizer: ResidualQuantizer, overlap: int
) -> DataFrame:
    """Materialize vectors with their nearest clusters (`shards`) and a block hash (`lot`)."""
    projected_df = vectors_df.select("id", "copies", "vector")
    vector_type = dict(projected_df.dtypes)["vector"]
    should_pack = vector_type == "array<float>"

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = Points.of(batch)
            nearest = quantizer.nearest(points.directions(), overlap)
            offsets = np.arange(len(batch) + 1) * nearest.shape[1]
            if should_pack:
                batch = batch.set_column(2, "vector", pack_floats(batch["vector"]))
            batch = batch.append_column("lot", pa.array(_hash_ids(points.ids)))
            yield batch.append_column(
                "shards", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    base_schema = (
        f"id bigint, copies bigint, vector {'binary' if should_pack else vector_type}"
    )
    return store(
        projected_df.mapInArrow(
            assign_shards, f"{base_schema}, lot bigint, shards array<bigint>"
        )
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids.view(np.uint64)).view(np.int64)


def _component_members(vectors_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the linked vectors, each with its connected component as its only shard."""
    endpoints_df = links_df.select(
        F.explode(F.array("id", "root")).alias("id")
    ).distinct()
    linked_df = vectors_df.join(endpoints_df, "id", "left_semi").withColumn(
        "shard", F.col("id")
    )
    labelled_df = relabel(
        linked_df, "shard", least_node_components(links_df, "id", "root")
    )
    return _assign_single_shard(labelled_df, F.col("shard"))


def _assign_single_shard(vectors_df: DataFrame, shard: Column) -> DataFrame:
    return vectors_df.withColumn("shard", shard.cast("bigint")).withColumn(
        "shards", F.array("shard")
    )


def _find_oversized_shards(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the number of `blocks` for each shard that needs more than one."""
    num_blocks = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    return store(members.groupBy("shard").agg(num_blocks).filter(F.col("blocks") > 1))


def _assign_blocks(members: DataFrame, oversized_df: DataFrame) -> DataFrame:
    with_blocks_df = members.join(oversized_df, "shard", "left").fillna(1, ["blocks"])
    return with_blocks_df.withColumn("block", F.pmod("lot", "blocks").cast("int")).drop(
        "lot"
    )


def _assign_work_units(members: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Replicate rows into one work unit per block and one per pair of blocks in a shard."""
    return (
        _assign_blocks(members, oversized_df)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("home", F.least("block", "partner"))
        .withColumn("visiting", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )


def _route_edges_to_work_units(
    messages_df: DataFrame, oversized_df: DataFrame
) -> DataFrame:
    """Route each edge to every work unit whose `home` block contains both endpoints."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for message in batch.to_pylist():
                edges = _deserialize_edges([message["edges"]])
                blocks = _hash_ids(edges) % message["blocks"]
                is_same_block = blocks[0] == blocks[1]
                payloads = _serialize_edges(
                    blocks[0, is_same_block], edges[:, is_same_block]
                )
                rows = [
                    message | {"block": block, "edges": payload}
                    for block, payload in payloads
                ]
                yield pa.RecordBatch.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)

    split_df = (
        messages_df.join(oversized_df, "shard")
        .mapInArrow(split_by_block, _MESSAGE_SCHEMA)
        .join(oversized_df, "shard")
    )
    unsplit_df = messages_df.join(oversized_df, "shard", "left_anti").withColumn(
        "blocks", F.lit(1)
    )
    query_block = F.explode(F.sequence("block", F.col("blocks") - 1)).alias("visiting")
    return unsplit_df.unionByName(split_df).select(
        "shard", F.col("block").alias("home"), query_block, "edges"
    )


def _run_in_waves(step: Callable[[Column], DataFrame], waves: int) -> DataFrame:
    """Materialize `step` for each hash bucket of shards, passed as a filter; union the results."""
    wave_dfs = [
        store(step(hash_bucket(waves, "shard") == wave)) for wave in range(waves)
    ]
    return reduce(DataFrame.unionByName, wave_dfs)


def _tasks_per_wave(df: DataFrame, waves: int) -> int:
    """Divide the shuffle partitions among waves, keeping enough per wave to use all cores."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return min(
        num_partitions,
        max(
            num_partitions // waves, 2 * df.sparkSession.sparkContext.defaultParallelism
        ),
    )


def _repartition_and_group(wave_df: DataFrame, waves: int, *keys: str) -> GroupedData:
    return wave_df.repartition(_tasks_per_wave(wave_df, waves), *keys).groupBy(*keys)


def _compare_all_pairs(
    members: DataFrame, threshold: float, settings: GraphSettings, waves: int = 1
) -> DataFrame:
    """Compare all pairs within each shard, as an exhaustive alternative to `_search`."""

    def compare_blocks(unit_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, index_block, query_block = (part.as_py() for part in unit_key)
        blocks = rows["block"].to_numpy()
        nodes, queries = (
            np.flatnonzero(blocks == block) for block in (index_block, query_block)
        )
        unit_vectors = Points.of(rows).directions()

        def iter_candidate_tiles() -> Iterator[_Tile]:
            node_matrix = unit_vectors[nodes].T
            for chunk in slices_by_count(len(queries), _ROWS_AT_ONCE):
                is_candidate = (
                    unit_vectors[queries[chunk]] @ node_matrix
                    >= threshold - _SEARCH_MARGIN
                )
                if index_block == query_block:
                    is_candidate &= queries[chunk, None] > nodes
                yield queries[chunk], nodes, is_candidate

        return _verify_links(rows, shard, iter_candidate_tiles(), threshold)

    def compare_wave(in_wave: Column) -> DataFrame:
        grouped_rows = _repartition_and_group(
            _assign_work_units(members.filter(in_wave), oversized_df),
            waves,
            *_WORK_UNIT_KEYS,
        )
        return grouped_rows.applyInArrow(compare_blocks, _LINK_SCHEMA)

    oversized_df = _find_oversized_shards(members, settings.block_rows)
    return _run_in_waves(compare_wave, waves)


def _search(
    members: DataFrame, threshold: float, settings: GraphSettings, waves: int
) -> DataFrame:
    """Build a graph per block, then query each work unit's `home` graph with its `visiting` block."""

    def build_graph(rows: pa.Table) -> pa.Table:
        return _edges_by_shard(rows.sort_by("id"), settings.degree)

    def search_graph(
        unit_key: tuple[pa.Scalar, ...], rows: pa.Table, edge_lists: pa.Table
    ) -> pa.Table:
        shard, index_block, query_block = (part.as_py() for part in unit_key)
        rows = rows.sort_by([("block", "ascending"), ("id", "ascending")])
        num_nodes = int((rows["block"].to_numpy() == index_block).sum())
        query_start = 0 if index_block == query_block else num_nodes
        tiles = _find_candidate_pairs(
            rows, num_nodes, edge_lists, query_start, threshold, settings.beam
        )
        return _verify_links(rows, shard, tiles, threshold)

    def build_wave(in_wave: Column) -> DataFrame:
        blocks = _repartition_and_group(
            _assign_blocks(members.filter(in_wave), oversized_df),
            waves,
            "shard",
            "block",
        )
        return blocks.applyInArrow(build_graph, _MESSAGE_SCHEMA)

    def search_wave(in_wave: Column) -> DataFrame:
        grouped_rows = _repartition_and_group(
            _assign_work_units(members.filter(in_wave), oversized_df),
            waves,
            *_WORK_UNIT_KEYS,
        )
        grouped_edges = _repartition_and_group(
            _route_edges_to_work_units(edges_df.filter(in_wave), oversized_df),
            waves,
            *_WORK_UNIT_KEYS,
        )
        return grouped_rows.cogroup(grouped_edges).applyInArrow(
            search_graph, _LINK_SCHEMA
        )

    oversized_df = _find_oversized_shards(members, settings.block_rows)
    edges_df = _run_in_waves(build_wave, waves)
    return _run_in_waves(search_wave, waves)


def _get_shard_ids(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["shards"]).to_numpy().reshape(len(rows), -1)


def _edges_by_shard(rows: pa.Table, degree: int) -> pa.Table:
    """Build one block's graph and return, per `shard`, the `edges` with both endpoints in it."""
    points = Points.of(rows)
    shards = _get_shard_ids(rows).T
    endpoints = np.stack(build_edges(points.directions(), degree))
    source_shards, target_shards = (
        shards.take(endpoint, axis=1) for endpoint in endpoints
    )
    shared = np.flatnonzero(
        [(target_shards == shard).any(axis=0) for shard in source_shards]
    )
    edges = points.ids[endpoints].take(shared, axis=1, mode="wrap")
    payloads = _serialize_edges(source_shards.take(shared), edges)
    messages = [
        {"shard": shard, "block": 0, "edges": payload} for shard, payload in payloads
    ]
    return pa.Table.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def _serialize_edges(
    routing_keys: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield each routing key with its compressed edges. `edges` has a source and a target row."""
    order = routing_keys.argsort(kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(routing_keys[order])) + 1):
        if len(group):
            yield int(routing_keys[group[0]]), compress_records(
                edges.take(group, axis=1).ravel()
            )


def _deserialize_edges(payloads: list[bytes]) -> np.ndarray:
    edge_arrays = [
        decompress_records(payload, np.int64).reshape(2, -1) for payload in payloads
    ]
    return np.hstack([np.empty((2, 0), np.int64), *edge_arrays])


def _find_candidate_pairs(
    rows: pa.Table,
    num_nodes: int,
    edge_lists: pa.Table,
    query_start: int,
    threshold: float,
    beam: int,
) -> Iterator[_Tile]:
    """Query the graph over the first `num_nodes` rows with the rows from `query_start` onwards."""
    if not num_nodes or query_start == len(rows):
        return
    unit_vectors = Points.of(rows).directions()
    endpoints = _deserialize_edges(edge_lists["edges"].to_pylist()).ravel()
    sources, targets = (
        pc.index_in(endpoints, rows["id"][:num_nodes]).to_numpy().reshape(2, -1)
    )
    graph = ProximityGraph(unit_vectors[:num_nodes], sources, targets)

    min_similarity = threshold - _SEARCH_MARGIN
    if query_start:
        # Queries from another block have no node of their own to expand from, so widen the beam.
        is_candidate = graph.range_search(
            unit_vectors[query_start:], min_similarity, 4 * beam
        )
        queries = np.arange(query_start, len(rows))
        neighbours = np.arange(num_nodes)
    else:
        # Search from the medoid only once per vector, in its nearest shard.
        is_nearest_shard = _get_shard_ids(rows)[:, 0] == rows["shard"].to_numpy()
        is_candidate = graph.range_search(None, min_similarity, beam, is_nearest_shard)
        np.fill_diagonal(is_candidate, False)
        queries = neighbours = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )
        is_candidate = is_candidate[queries].take(neighbours, axis=1)
        is_candidate = np.tril(is_candidate | is_candidate.T)
    for chunk in slices_by_count(len(is_candidate), _ROWS_AT_ONCE):
        yield queries[chunk], neighbours, is_candidate[chunk]


def _trim_tile(left: np.ndarray, right: np.ndarray, is_pair: np.ndarray) -> _Tile:
    """Drop the empty rows and columns from a tile."""
    rows, columns = (np.flatnonzero(is_pair.any(axis=axis)) for axis in (1, 0))
    return left[rows], right[columns], is_pair[rows].take(columns, axis=1)


def _deduplicate_across_shards(shard: int, shards: np.ndarray, tile: _Tile) -> _Tile:
    """Drop the pairs that also share a lower-numbered shard."""
    left, right, is_pair = _trim_tile(*tile)
    left_shards = shards[left]
    right_shards = shards.T.take(right, axis=1)
    for lower_shard in np.unique(left_shards[left_shards < shard]):
        is_pair[(left_shards == lower_shard).any(axis=1)] &= (
            right_shards != lower_shard
        ).all(axis=0)
    return _trim_tile(left, right, is_pair)


def _verify_links(
    rows: pa.Table, shard: int, tiles: Iterator[_Tile], threshold: float
) -> pa.Table:
    """Verify, count and union candidate pairs, skipping those that share a lower-numbered shard."""
    points = Points.of(rows)
    copies = rows["copies"].to_numpy()
    shards, is_real = _get_shard_ids(rows), copies > 0
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    anchors = np.arange(len(rows))
    for tile in tiles:
        left, right, is_link = _deduplicate_across_shards(shard, shards, tile)
        if not is_link.size:
            continue
        is_link &= points.are_near(left, points, right, threshold)
        for sources, targets, adjacency in (left, right, is_link), (
            right,
            left,
            is_link.T,
        ):
            counts = np.einsum("ij,j->i", adjacency, copies[targets])
            link_counts[sources] += counts
            # A probe takes the root of one real neighbour and never merges components.
            is_linked_probe = ~is_real[sources] & (counts > 0)
            anchors[sources[is_linked_probe]] = targets[
                (adjacency[is_linked_probe] & is_real[targets]).argmax(axis=1)
            ]
        is_link &= is_real[left, None] & is_real[right]
        roots = _union_tile(roots, left, right, is_link)
    has_links = link_counts > 0
    columns = [
        points.ids[has_links],
        link_counts[has_links],
        points.ids[roots[anchors[has_links]]],
    ]
    return pa.table(columns, ["id", "links", "root"])


def _union_tile(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Apply `_union_pairs` to one link per row and column until all linked pairs share a root."""
    while (needs_union := is_link & (roots[left, None] != roots[right])).any():
        left, right, is_link = _trim_tile(left, right, needs_union)
        row_edges = np.stack([left, right[is_link.argmax(axis=1)]])
        column_edges = np.stack([left[is_link.argmax(axis=0)], right])
        roots = _union_pairs(roots, np.hstack([row_edges, column_edges]))
    return roots


def _union_pairs(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find over `edges` and return the smallest row index in each row's component."""
    while (edges := (edges := roots[edges])[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
