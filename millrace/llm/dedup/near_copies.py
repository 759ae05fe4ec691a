"""Cluster near-duplicate documents by their TF-IDF-weighted word shingles.

Two documents share an edge if the weighted Jaccard similarity of their shingles meets a threshold,
and each connected component is a cluster. Weighted MinHash with LSH banding puts candidate pairs in
the same bucket; every edge is then verified against the full sets. Three optimizations keep large
clusters cheap without missing an edge:

- Shingles unique to a document cannot contribute to any intersection. This gives an upper bound on
  its similarity to any other document, which prunes most documents before sampling.
- Documents with identical sets are collapsed to a single representative.
- Bucket members are compared with one leader first, and then only with members that are still in
  a different connected component (see `bucket_links`).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millrace.functions.columns import all_not_null
from millrace.llm.common.arrays import counts_to_offsets
from millrace.llm.common.frames import store, materialize_result, unique_column_name
from millrace.llm.common.relays import FAN_OUT
from millrace.llm.dedup.bucket_links import cluster_similar_nodes
from millrace.llm.dedup.shingles import ShingleBlock, map_with_doc_frequencies
from millrace.llm.dedup.weighted_sampling import MEMBER_DTYPE, WeightedSampler
from millrace.operators.components import relabel

# `total` is the document's total weight. `members` holds the shingles that also occur in other
# documents, and `shared` is their combined weight.
_SKETCH_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "members": pa.binary(),
    }
)
_SKETCH_SCHEMA = (
    "doc_id bigint, digest binary, total double, shared double, buckets array<bigint>,"
    " members binary"
)
# Weights are float32, so allow for rounding error in pairs exactly at the threshold.
_TOLERANCE = 1e-6


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    band_size: int = 5,
    block_bytes: int = 8 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id` (its cluster's lowest key) and `kept`.

    Text is lowercased and split on whitespace. A shingle's weight is `1 + ln(count)` times the
    square root of `1 + ln((1 + documents) / (1 + document frequency))`. Both factors are damped;
    otherwise one repeated line could dominate a document, and one changed word could dominate a
    frequently duplicated one. With the default bands, a pair with similarity 0.8 becomes a
    candidate with probability 0.9996. `block_bytes` is the amount of text per task and `fan_out` is
    the maximum number of batches a task sends; neither affects the result.

    A text with fewer than `shingle_words` words is a single shingle, so all empty texts form one
    cluster. Rows with a null text or key never match and are kept. Rows with the same integer `key`
    are treated as one document, but each appears in the output. Other columns are ignored.
    """
    texts_df = docs.select(
        F.col(key).cast("bigint").alias("doc_id"), F.make_valid_utf8(text).alias("text")
    )
    min_similarity = threshold - _TOLERANCE
    sketch_fn = partial(
        _sketch_block, least=min_similarity, bands=bands, band_size=band_size
    )
    valid_df = texts_df.filter(all_not_null("doc_id", "text"))
    sketches_df = map_with_doc_frequencies(
        valid_df,
        sketch_fn,
        _SKETCH_SCHEMA,
        size=shingle_words,
        block_bytes=block_bytes,
        fan_out=fan_out,
    )
    labels_df = materialize_result(
        lambda: _cluster_sketches(store(sketches_df), min_similarity)
    )
    clusters_df = relabel(
        texts_df.select("doc_id", F.col("doc_id").alias("class_id")),
        "class_id",
        labels_df,
    )
    return clusters_df.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicate_docs(
    docs: DataFrame, *, key: str = "doc_id", **options: object
) -> DataFrame:
    """Keep one document per cluster, unmodified. Passes `options` to `cluster_near_duplicates`."""
    duplicate_id_col = unique_column_name(docs, "dropped")
    clusters_df = cluster_near_duplicates(docs, key=key, **options)
    duplicates_df = clusters_df.filter(~F.col("kept")).select(
        F.col("doc_id").alias(duplicate_id_col)
    )
    return docs.join(duplicates_df, F.col(key) == F.col(duplicate_id_col), "left_anti")


def _sketch_block(
    doc_ids: np.ndarray,
    shingles: ShingleBlock,
    holders: np.ndarray,
    documents: int,
    *,
    least: float,
    bands: int,
    band_size: int,
) -> pa.Table:
    """Build sketches for documents with enough shared weight to reach the threshold `least`.

    `holders` is each shingle's document frequency, and `documents` is the corpus document count.
    """
    idf = np.sqrt(1 + np.log((1 + documents) / (1 + holders)))
    members = np.empty(len(shingles.shingle), MEMBER_DTYPE)
    members["hash"] = shingles.distinct[shingles.shingle]
    members["weight"] = (1 + np.log(shingles.count)) * idf[shingles.shingle]
    is_shared = (holders > 1)[shingles.shingle]
    totals = np.bincount(shingles.text, members["weight"])
    shared = np.bincount(shingles.text, members["weight"] * is_shared)
    offsets = counts_to_offsets(np.bincount(shingles.text))

    sampler = WeightedSampler(bands, band_size)
    buckets, rows = {}, []
    for i in np.flatnonzero(shared >= least * totals):
        doc_slice = slice(offsets[i], offsets[i + 1])
        digest = xxh3_128_digest(members[doc_slice].tobytes())
        if digest not in buckets:
            buckets[digest] = sampler.band_keys(members[doc_slice])
        shared_members = members[doc_slice][is_shared[doc_slice]].tobytes()
        rows.append(
            (doc_ids[i], digest, totals[i], shared[i], buckets[digest], shared_members)
        )
    return pa.Table.from_pylist(
        [dict(zip(_SKETCH_ARROW_SCHEMA.names, row)) for row in rows],
        _SKETCH_ARROW_SCHEMA,
    )


def _cluster_sketches(sketches_df: DataFrame, least: float) -> DataFrame:
    """Map each sketched document (`node`) to its cluster ID (`component`)."""
    agg_exprs = [F.first(name).alias(name) for name in ("total", "shared", "buckets")]
    distinct_df = store(
        sketches_df.groupBy("digest").agg(F.min("doc_id").alias("node"), *agg_exprs)
    )
    sets_df = sketches_df.select(F.col("doc_id").alias("node"), "members")
    doc_to_node_df = sketches_df.join(distinct_df, "digest").select("doc_id", "node")
    clusters_df = cluster_similar_nodes(distinct_df, sets_df, least)
    return relabel(doc_to_node_df.toDF("node", "component"), "component", clusters_df)
