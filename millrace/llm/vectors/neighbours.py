"""Batch approximate nearest neighbour search over a binary-quantized inverted file (IVF) index.

The index partitions vectors into cells by nearest centroid. Each query probes its nearest cells,
and the number of cells (nprobe) is calibrated by a brute-force search on a sample of the queries.
Within a cell, cosine similarities are estimated from the codes, and only vectors whose error bound
could put them in the top k are scored exactly. Cells are cogrouped with their queries in tiles of
bounded size, so neither side is broadcast and a skewed cell only produces more tiles.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millrace.llm.common.arrays import counts_to_offsets, slices_by_count
from millrace.llm.common.frames import hash_bucket, store
from millrace.llm.vectors.bit_codes import CODE_SCHEMA, CodeBlock, Rotation
from millrace.llm.vectors.clusters import k_means, nearest_centre, squared_distances
from millrace.llm.vectors.tables import Points, filter_valid_vectors

_log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, audited_recall double"
)
_SAMPLE_ROWS_PER_CELL = 16
_QUERY_BATCH_SIZE = 128
# Allowance for single-precision rounding error in an estimate.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QuantizedIndex:
    """Materialized `rows` (`id`, `vector`, `cell`, code) and the small model that encoded them."""

    rows: DataFrame
    centres: np.ndarray
    cell_sizes: np.ndarray
    rotation: Rotation


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade off recall against search cost.

    A vector is scored exactly if its estimate is within `confidence` standard errors of the current
    top-k cutoff. Queries probe enough cells to cover `cell_recall` of the true neighbours of
    `audit_queries` sampled queries. If the audited recall is below `min_recall`, the search is
    retried over all cells with twice the confidence. A task holds about `tile_rows` vectors and as
    many queries.
    """

    confidence: float = 3.0
    cell_recall: float = 0.99
    min_recall: float = 0.95
    audit_queries: int = 256
    tile_rows: int = 8192


def build_index(
    df: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 256,
    cell_rows: int = 4096,
    sample_rows: int = 32_768,
) -> QuantizedIndex | None:
    """Index the vectors accepted by `filter_valid_vectors`, or return None if there are none.

    Creates one cell per `cell_rows` vectors, capped at the number of centroids that `sample_rows`
    training rows can support. Each code has one bit per dimension, and at least `min_bits`.
    """
    vectors_df = filter_valid_vectors(df, key, vector)
    if not (num_rows := vectors_df.count()):
        return None
    training_sample = Points.sampled(vectors_df, num_rows, sample_rows).directions()
    num_cells = min(
        -(-num_rows // cell_rows), -(-len(training_sample) // _SAMPLE_ROWS_PER_CELL)
    )
    centroids = k_means(training_sample, num_cells)
    rotation = Rotation.drawn(training_sample.shape[1], min_bits)

    def encode_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = Points.of(batch).directions()
            cell_ids = nearest_centre(unit_vectors, centroids)
            base_columns = {
                "id": batch["id"],
                "vector": batch["vector"],
                "cell": cell_ids.astype(np.int32),
            }
            yield pa.record_batch(
                base_columns | rotation.encode(unit_vectors, centroids[cell_ids])
            )

    schema = f"{vectors_df.schema.toDDL()}, cell int, {CODE_SCHEMA}"
    encoded_df = store(vectors_df.mapInArrow(encode_vectors, schema))
    return QuantizedIndex(
        encoded_df,
        centroids,
        _count_rows_per_cell(encoded_df, len(centroids)),
        rotation,
    )


def nearest_neighbours(
    index: QuantizedIndex | None,
    queries_df: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top `k` vectors by cosine similarity, or all if fewer exist.

    Returns one row per neighbour: `query_id`, 1-based `rank`, `vec_id`, `score` (computed in double
    precision on the original vectors) and `audited_recall` (measured on a sample of the queries).
    Ties are broken by the smaller key. Vectors with the same key as the query are excluded.

    Queries rejected by `filter_valid_vectors` produce no rows. Rows with the same key are
    deduplicated, keeping the highest score. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"cannot look for {k} neighbours")
    if index is not None:
        queries_df = store(
            filter_valid_vectors(queries_df, key, vector, index.centres.shape[1])
        )
    if index is None or not (num_queries := queries_df.count()):
        return queries_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    audit_sample = Points.sampled(queries_df, num_queries, settings.audit_queries)
    ground_truth_df = store(_brute_force_search(index, audit_sample, k))
    attempts = [
        (
            _estimate_nprobe(
                index, audit_sample, ground_truth_df, settings.cell_recall
            ),
            settings.confidence,
        ),
        (len(index.centres), 2 * settings.confidence),
    ]
    for nprobe, confidence in attempts:
        query_cells_df = store(_assign_probe_cells(index, queries_df, nprobe, k))
        matches_df = store(
            _top_k_matches(
                _search_tiles(index, query_cells_df, k, confidence, settings.tile_rows),
                k,
            )
        )
        if (recall := _recall(matches_df, ground_truth_df)) >= settings.min_recall:
            break
        _log.warning(
            "visiting %d cells found only %.3f of the neighbours", nprobe, recall
        )
    return matches_df.withColumn("audited_recall", F.lit(recall))


def _count_rows_per_cell(df: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)])


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches_df.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _score_top_k(
    queries: Points, points: Points, is_candidate: np.ndarray, k: int
) -> pa.RecordBatch:
    """Score the candidate query-point pairs exactly and keep the top `k` per query."""
    query_idx, point_idx = (
        is_candidate & (queries.ids[:, None] != points.ids)
    ).nonzero()
    scores = queries.cosines(query_idx, points, point_idx)
    ids = points.ids[point_idx]
    order = np.lexsort((ids, -scores, query_idx))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = (np.diff(ids[order]) == 0) & (np.diff(query_idx[order]) == 0)
    order = order[~is_duplicate]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    columns = [queries.ids[query_idx[top_k]], ids[top_k], scores[top_k]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _top_k_candidates(
    scores: np.ndarray, queries: Points, points: Points, k: int
) -> np.ndarray | None:
    """Return each query's top `k` distinct non-self points, or None if there are too few keys."""
    _, unique_idx = np.unique(points.ids, return_index=True)
    if len(unique_idx) <= k:
        return None
    masked_scores = np.where(
        queries.ids[:, None] == points.ids[unique_idx], -np.inf, scores[:, unique_idx]
    )
    return unique_idx[masked_scores.argpartition(-k, axis=1)[:, -k:]]


def _rerank(
    queries: Points,
    points: Points,
    estimates: np.ndarray,
    margins: np.ndarray | float,
    k: int,
) -> pa.RecordBatch:
    """Score the top estimates exactly, then every point that could reach their `k`-th best score."""
    cutoff = np.full((len(queries), 1), -np.inf)
    if (candidates := _top_k_candidates(estimates, queries, points, 2 * k)) is not None:
        query_idx = np.arange(len(queries)).repeat(2 * k)
        scores = queries.cosines(query_idx, points, candidates.ravel()).reshape(
            candidates.shape
        )
        cutoff = np.sort(scores, axis=1)[:, [-k]]
    return _score_top_k(queries, points, estimates + margins >= cutoff - _TOLERANCE, k)


def _brute_force_search(
    index: QuantizedIndex, audit_sample: Points, k: int
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = Points.of(batch)
            yield _rerank(
                audit_sample, points, audit_sample.all_cosines(points), 0.0, k
            )

    return _top_k_matches(
        index.rows.select("id", "vector").mapInArrow(score_batches, _MATCH_SCHEMA), k
    )


def _estimate_nprobe(
    index: QuantizedIndex,
    audit_sample: Points,
    ground_truth_df: DataFrame,
    cell_recall: float,
) -> int:
    """Estimate how many cells to probe to cover `cell_recall` of the sample's true neighbours."""
    vector_cells_df = index.rows.groupBy(F.col("id").alias("vec_id")).agg(
        F.min("cell").alias("cell")
    )
    distances = squared_distances(audit_sample.directions(), index.centres)
    cell_ranks = dict(
        zip(audit_sample.ids.tolist(), distances.argsort(axis=1).argsort(axis=1))
    )
    pairs = (
        ground_truth_df.join(vector_cells_df, "vec_id")
        .select("query_id", "cell")
        .collect()
    )
    required_nprobes = [cell_ranks[query_id][cell] + 1 for query_id, cell in pairs]
    return int(np.quantile(required_nprobes or [1], cell_recall, method="higher"))


def _recall(matches_df: DataFrame, ground_truth_df: DataFrame) -> float:
    hits_df = matches_df.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined_df = ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _assign_probe_cells(
    index: QuantizedIndex, queries_df: DataFrame, nprobe: int, k: int
) -> DataFrame:
    """Add each query's `nprobe` nearest `cells`, extended until they hold more than `k` vectors."""
    centroids = index.centres
    cell_sizes = index.cell_sizes

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_count(len(batch), 8 * _QUERY_BATCH_SIZE):
                unit_vectors = Points.of(batch[chunk]).directions()
                order = (
                    squared_distances(unit_vectors, centroids)
                    .argsort(axis=1)
                    .astype(np.int32)
                )
                preceding_rows = cell_sizes[order].cumsum(axis=1) - cell_sizes[order]
                is_probed = (np.arange(len(centroids)) < nprobe) | (preceding_rows <= k)
                probe_cells = pa.ListArray.from_arrays(
                    counts_to_offsets(is_probed.sum(axis=1)), order[is_probed]
                )
                yield batch[chunk].append_column("cells", probe_cells)

    return queries_df.mapInArrow(
        assign_cells, f"{queries_df.schema.toDDL()}, cells array<int>"
    )


def _search_tiles(
    index: QuantizedIndex,
    query_cells_df: DataFrame,
    k: int,
    confidence: float,
    tile_rows: int,
) -> DataFrame:
    centroids = index.centres
    rotation = index.rotation

    def search_tile(
        tile_key: tuple[pa.Scalar, ...], index_rows: pa.Table, query_rows: pa.Table
    ) -> pa.Table:
        matches = []
        if len(index_rows):
            points = Points.of(index_rows)
            codes = CodeBlock(index_rows, rotation, centroids[tile_key[0].as_py()])
            for chunk in slices_by_count(len(query_rows), _QUERY_BATCH_SIZE):
                queries = Points.of(query_rows[chunk])
                estimates, errors = codes.estimate(queries.directions())
                matches.append(
                    _rerank(queries, points, estimates, confidence * errors, k)
                )
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_batches(matches, schema)

    def count_buckets(cell_sizes: np.ndarray) -> Column:
        return F.get(
            F.lit(np.maximum(-(-cell_sizes // tile_rows), 1).astype(np.int32)), "cell"
        )

    def group_by_tile(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        """Hash rows into buckets within a cell and replicate them across the other side's buckets."""
        other_buckets = F.explode(
            F.sequence(F.lit(0), bucket_counts[other_bucket_col] - 1)
        )
        salted_df = df.withColumn(
            bucket_col, hash_bucket(bucket_counts[bucket_col], "id")
        ).withColumn(other_bucket_col, other_buckets)
        return salted_df.groupBy("cell", *bucket_counts)

    exploded_df = query_cells_df.select(
        "id", "vector", F.explode("cells").alias("cell")
    )
    bucket_counts = {
        "row_part": count_buckets(index.cell_sizes),
        "query_part": count_buckets(_count_rows_per_cell(exploded_df, len(centroids))),
    }
    grouped_rows = group_by_tile(index.rows, *bucket_counts)
    grouped_queries = group_by_tile(exploded_df, *reversed(bucket_counts))
    return grouped_rows.cogroup(grouped_queries).applyInArrow(
        search_tile, _MATCH_SCHEMA
    )
