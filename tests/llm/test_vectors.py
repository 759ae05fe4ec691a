import math

import numpy as np
import pytest

from millrace.llm.queries import embedding_near_copies, embedding_neighbours, read_table
from millrace.llm.vectors.clusters import ResidualQuantizer
from millrace.llm.vectors.near_copies import GraphSettings, link_similar_vectors
from millrace.llm.vectors.neighbours import (
    SearchSettings,
    build_index,
    nearest_neighbours,
)
from millrace.llm.vectors.pruned_graph import ProximityGraph, build_edges
from millrace.llm.vectors.tables import Points, filter_valid_vectors
from tests.comparing import create_dataframe, collect_sorted_rows
from tests.llm.corpora import collect_by_key, create_embeddings_df, connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def l2_normalize(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors():
    """Generate shuffled vectors with a variety of similarity structures.

    Includes random vectors, pairs on both sides of the 0.95 cosine threshold, a chain,
    duplicates, and a dense cluster holding a third of the vectors.
    """
    rng = np.random.default_rng(0)
    base = rng.normal(size=(700, 32))
    perturbed = base[:150] + rng.normal(size=(150, 32)) * rng.uniform(
        0.1, 0.5, (150, 1)
    )
    chain = base[200] + rng.normal(scale=0.25, size=(40, 32)).cumsum(axis=0)
    dense_cluster = base[201] + rng.normal(scale=0.15, size=(480, 32))
    duplicates = np.vstack([base[[0] * 50], dense_cluster[:10], 2 * base[300:310]])
    return rng.permutation(
        np.vstack([base, perturbed, chain, dense_cluster, duplicates])
    ).astype("f4")


def brute_force_clusters(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        key: (adjacency[key].sum() - 1, min_id, key == min_id)
        for key, min_id in components.items()
    }


def validate_and_measure_recall(result_df, vectors, query_ids, k):
    """Assert that scores are exact and in descending order, and return recall@k."""
    cosines = l2_normalize(vectors)[query_ids] @ l2_normalize(vectors).T
    cosines[np.arange(len(query_ids)), query_ids] = -2
    rows = collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score")
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    ids, scores = (
        np.reshape([row[column] for row in rows], (-1, k)) for column in (2, 3)
    )
    np.testing.assert_allclose(
        scores, np.take_along_axis(cosines, ids, 1), rtol=0, atol=1e-14
    )
    assert (np.diff(scores) <= 0).all()
    return np.mean(scores >= np.sort(cosines)[:, [-k]] - 1e-14)


def test_range_search_from_medoid_finds_near_duplicates_of_unindexed_vectors():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(2000, 32))).astype("f4")
    queries = l2_normalize(
        points[:300] + rng.normal(scale=0.03, size=(300, 32))
    ).astype("f4")
    sources, targets = build_edges(points, degree=24)
    assert np.bincount(sources).max() <= 24
    matches = ProximityGraph(points, sources, targets).range_search(
        queries, 0.95, beam=32
    )
    assert matches.sum() == matches.diagonal().sum() >= 297


def test_near_duplicates_share_a_cluster_with_thousands_of_clusters():
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.normal(size=(4000, 32))).astype("f4")
    perturbed = l2_normalize(points + rng.normal(scale=0.03, size=points.shape)).astype(
        "f4"
    )
    quantizer = ResidualQuantizer.fitted(points, 5000)
    clusters = quantizer.nearest(points, 3)
    perturbed_clusters = quantizer.nearest(perturbed, 3)
    assert len(np.unique(clusters)) > 3000
    assert (clusters[:, :, None] == perturbed_clusters[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.98


@pytest.mark.parametrize(
    "settings", [GraphSettings(), GraphSettings(cluster_rows=100, block_rows=250)]
)
def test_links_match_brute_force(spark, many_tasks, settings):
    vectors = generate_test_vectors()
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), settings=settings
    )
    expected = brute_force_clusters(vectors)
    assert (
        collect_by_key(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


@pytest.mark.parametrize("attempts", [1, 4])
def test_failed_recall_audit_widens_search(spark, caplog, attempts):
    df = create_embeddings_df(spark, enumerate(generate_test_vectors()))
    settings = GraphSettings(cluster_rows=100, overlap=1, attempts=attempts)
    recall = link_similar_vectors(df, settings=settings).first().audited_recall
    failed_recalls = [
        record.args[0] for record in caplog.records if "audited recall" in record.msg
    ]
    assert failed_recalls[0] < 0.98 <= recall
    assert "comparing all pairs" not in caplog.text


def test_falls_back_to_brute_force_when_attempts_are_exhausted(
    spark, many_tasks, caplog
):
    vectors = generate_test_vectors()
    settings = GraphSettings(block_rows=250, attempts=0)
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), settings=settings
    )
    expected = brute_force_clusters(vectors)
    assert (
        collect_by_key(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )
    assert "comparing all pairs" in caplog.text


def test_component_spanning_many_shards_keeps_all_links(spark, many_tasks):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=32) + rng.normal(scale=0.02, size=(600, 32))).astype(
        "f4"
    )
    settings = GraphSettings(cluster_rows=10, overlap=1, block_rows=250, attempts=2)
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors, -1)), settings=settings
    )
    assert (
        sum(n_links for (n_links,) in collect_sorted_rows(result_df, "n_links"))
        == 600 * 599
    )
    assert set(
        collect_sorted_rows(result_df, "n_links", "component_id", "audited_recall")
    ) == {(599, -1, 1.0)}


def test_finds_rare_near_duplicates_outside_audit_sample(spark):
    rng = np.random.default_rng(4)
    vectors = l2_normalize(rng.normal(size=(1000, 32)))
    settings = GraphSettings(cluster_rows=50, overlap=1, audit_rows=64)
    valid_df = filter_valid_vectors(
        create_embeddings_df(spark, enumerate(vectors)), "vec_id", "embedding"
    )
    audited_ids = Points.sampled(
        valid_df, len(vectors), settings.audit_rows, seed=1
    ).ids
    left, right = np.setdiff1d(range(len(vectors)), audited_ids)[:80].reshape(2, -1)
    projection = (vectors[left] * vectors[right]).sum(axis=1, keepdims=True) * vectors[
        left
    ]
    vectors[right] = 0.955 * vectors[left] + (1 - 0.955**2) ** 0.5 * l2_normalize(
        vectors[right] - projection
    )
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), settings=settings
    )
    assert result_df.filter("not kept").count() == 40
    expected = brute_force_clusters(vectors)
    assert (
        collect_by_key(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


def test_audit_sample_with_few_links_grows_and_one_batched_search_suffices(
    spark, caplog
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 32)).astype("f4")
    vectors[:150] = vectors[150:300] + rng.normal(scale=0.002, size=(150, 32))
    settings = GraphSettings(
        cluster_rows=50,
        overlap=2,
        block_rows=100,
        linked_audit_rows=128,
        wave_rows=1000,
    )
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), settings=settings
    )
    expected = brute_force_clusters(vectors)
    assert (
        collect_by_key(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )
    assert "the search goes on" not in caplog.text


def test_skips_overlap_that_separates_probe_pairs(spark, caplog):
    caplog.set_level("INFO", "millrace")
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 32))
    vectors[:10] = vectors[10:20] + rng.normal(scale=0.2, size=(10, 32))
    df = create_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )
    settings = GraphSettings(
        cluster_rows=50, sample_rows=200, overlap=1, audit_rows=200
    )
    result_df = link_similar_vectors(df, settings=settings)
    expected = brute_force_clusters(vectors)
    assert (
        collect_by_key(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )
    assert "an overlap of 1 parts" in caplog.text
    assert "the search goes on" not in caplog.text


def test_tiled_threshold_check_is_bit_exact():
    vectors = np.random.default_rng(7).normal(size=(40, 64))
    points = Points(np.arange(40), vectors, np.linalg.norm(vectors, axis=1))
    indices = np.arange(40)
    cosines = points.cosines(indices.repeat(40), points, np.tile(indices, 40)).reshape(
        40, 40
    )
    for threshold in *cosines[0], *np.nextafter(cosines[0], 2):
        assert np.array_equal(
            points.are_near(indices, points, indices, threshold), cosines >= threshold
        )


def test_linking_handles_invalid_vectors_and_null_or_duplicate_keys(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1.0, -0.0]),
    ]
    rows += [(9, [3e38, 1e30]), (12, [-1.0, 0.0]), (None, [1.0, 0.0])]
    expected = [
        (None, 0, None, True),
        *[(key, 0, key, True) for key in range(len(INVALID_VECTORS))],
    ]
    expected += [
        (9, 2, 9, True),
        *[(key, 2, 9, False) for key in (10, 10, 11)],
        (12, 0, 12, True),
    ]
    assert (
        collect_sorted_rows(
            link_similar_vectors(create_embeddings_df(spark, rows)).drop(
                "audited_recall"
            )
        )
        == expected
    )


def test_links_for_key_with_conflicting_vectors_are_order_independent(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])]
    forward_result, reversed_result = (
        collect_sorted_rows(
            link_similar_vectors(create_embeddings_df(spark, input_rows)),
            "vec_id",
            "n_links",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert [n_links for _, n_links in forward_result] in ([1, 1, 1, 0], [1, 1, 0, 1])


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_matches(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert link_similar_vectors(df).collect() == [(0, 0, 0, True, 1.0)] * len(rows)
    assert nearest_neighbours(build_index(df), df, 5).collect() == []


@pytest.mark.parametrize(("cell_rows", "tile_rows"), [(4096, 8192), (100, 60)])
def test_nearest_neighbours_meets_recall_target(
    spark, many_tasks, cell_rows, tile_rows
):
    vectors = generate_test_vectors()
    df = create_embeddings_df(spark, enumerate(vectors))
    index = build_index(df, cell_rows=cell_rows)
    settings = SearchSettings(tile_rows=tile_rows)
    assert index.cell_sizes.sum() == len(vectors)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 3 = 0"), 5, settings=settings
    )
    assert (
        validate_and_measure_recall(
            result_df, vectors, list(range(0, len(vectors), 3)), 5
        )
        > 0.97
    )


def test_nearest_neighbours_breaks_ties_by_smaller_key_and_skips_invalid_rows(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        *[(key, [1.0, 2.0]) for key in range(40, 10, -1)],
    ]
    df = create_embeddings_df(spark, [*rows, (11, [1.0, 2.0]), (None, [1.0, 2.0])])
    result_df = nearest_neighbours(build_index(df), df.filter("vec_id <= 12"), 2)
    expected = [(11, 1, 12), (11, 2, 13), (12, 1, 11), (12, 2, 13)]
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == expected


def test_nearest_neighbours_deduplicates_queries(spark):
    df = create_embeddings_df(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    queries_df = create_embeddings_df(spark, [(7, [1.0, 0.1])] * 20_000)
    assert collect_sorted_rows(
        nearest_neighbours(build_index(df), queries_df, 1), "vec_id"
    ) == [(1,)]


def test_nearest_neighbours_returns_all_candidates_when_fewer_than_k(spark):
    df = create_embeddings_df(spark, enumerate([[1.0, 0.0], [-2.0, 0.0], [0.0, 3.0]]))
    result_df = nearest_neighbours(build_index(df), df.filter("vec_id = 0"), 5)
    assert collect_sorted_rows(result_df, "rank", "vec_id", "score") == [
        (1, 2, 0.0),
        (2, 1, -1.0),
    ]


def test_reports_on_stored_embeddings_agree_with_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    embeddings_by_id = collect_by_key(
        read_table(spark, input_dir, "embeddings"), "embedding", key="vec_id"
    )
    vectors = [embeddings_by_id[key] for key in range(len(embeddings_by_id))]
    query_ids = list(range(0, len(vectors), 50))
    assert (
        validate_and_measure_recall(
            embedding_neighbours(spark, input_dir), vectors, query_ids, 5
        )
        > 0.97
    )
    result_df = embedding_near_copies(spark, input_dir)
    expected = brute_force_clusters(vectors)
    assert (
        collect_by_key(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )
