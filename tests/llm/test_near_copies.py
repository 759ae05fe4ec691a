import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.dedup.near_copies import (
    drop_near_duplicate_docs,
    cluster_near_duplicates,
)
from millrace.llm.dedup.shingles import ShingleBlock, map_with_doc_frequencies
from millrace.llm.dedup.weighted_sampling import MEMBER_DTYPE, WeightedSampler
from millrace.llm.queries import document_near_copies, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    create_documents_df,
    connected_components,
    generate_text,
)


def brute_force_clusters(texts):
    """Cluster documents by the weighted Jaccard similarity of all pairs that share a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        if text is not None:
            words = text.lower().split()
            shingle_counts[doc_id] = Counter(
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            )
            for shingle in shingle_counts[doc_id]:
                inverted_index[shingle].append(doc_id)
    overlap = Counter()
    for shingle, doc_ids in inverted_index.items():
        idf_weight = math.sqrt(
            1 + math.log((1 + len(shingle_counts)) / (1 + len(doc_ids)))
        )
        weights = {
            doc_id: (1 + math.log(shingle_counts[doc_id][shingle])) * idf_weight
            for doc_id in doc_ids
        }
        for left_id in doc_ids:
            for right_id in doc_ids:
                overlap[left_id, right_id] += min(weights[left_id], weights[right_id])
    union = {
        (a, b): overlap[a, a] + overlap[b, b] - intersection
        for (a, b), intersection in overlap.items()
    }
    return connected_components(
        texts, [pair for pair in union if overlap[pair] >= 0.8 * union[pair]]
    )


def replace_words(text, *positions):
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


@pytest.mark.parametrize("size", [30, 3000])
def test_sample_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    left = np.zeros(size, MEMBER_DTYPE)
    left["hash"] = np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
    left["weight"] = rng.uniform(0.5, 20, size)
    right = left[size // 10 :].copy()
    right["weight"] *= rng.uniform(0.5, 1.5, len(right))
    intersection = np.minimum(left["weight"][size // 10 :], right["weight"]).sum()
    similarity = intersection / (
        left["weight"].sum() + right["weight"].sum() - intersection
    )
    sampler = WeightedSampler(bands=1000, band_size=2)
    match_rate = np.mean(sampler.samples(left) == sampler.samples(right))
    assert match_rate == pytest.approx(similarity, abs=0.04)


@pytest.mark.parametrize("in_small_parts", [False, True])
def test_clusters_match_brute_force(spark, many_tasks, monkeypatch, in_small_parts):
    options = {"block_bytes": 20_000} if in_small_parts else {}
    if in_small_parts:
        monkeypatch.setattr("millrace.llm.dedup.bucket_links._BLOCK_LOAD", 6_000)
        monkeypatch.setattr("millrace.llm.dedup.bucket_links._FEW_PAIRS", 2)
    base = generate_text(1, 300)
    source_words = generate_text(2, 1000).split()
    boilerplate = generate_text(3, 60)
    texts = [*EDGE_CASE_TEXTS, "Few Words", "few  words\n", "few words more"]
    texts += [base] * 60 + [
        replace_words(base, *range(n, 300, 300 // (n % 5 + 1))) for n in range(50)
    ]
    texts += [
        " ".join(source_words[start : start + 200]) for start in range(0, 400, 14)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 30)}" for seed in range(10, 70)
    ]
    texts += [
        generate_text(4, 40_000),
        replace_words(generate_text(4, 40_000), *range(0, 40_000, 100)),
    ]
    actual = collect_by_key(
        cluster_near_duplicates(documents(spark, texts), **options), "class_id"
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize("fan_out", [100, 8, 4])
def test_each_block_receives_global_doc_frequencies(spark, many_tasks, fan_out):
    def emit_frequencies(doc_ids, shingles, doc_frequencies, num_docs):
        return pa.table(
            {"shingle": shingles.distinct.view(np.int64), "holders": doc_frequencies}
        )

    texts = [generate_text(seed, seed % 40, "a b c") for seed in range(300)]
    docs_df = documents(spark, texts).select("doc_id", "text")
    options = {"size": 2, "block_bytes": 600, "fan_out": fan_out}
    result_df = map_with_doc_frequencies(
        docs_df, emit_frequencies, "shingle bigint, holders bigint", **options
    )
    corpus_block = ShingleBlock.of(pa.array(texts), 2)
    expected = zip(
        corpus_block.distinct.view(np.int64).tolist(),
        np.bincount(corpus_block.shingle).tolist(),
    )
    assert set(map(tuple, result_df.collect())) == set(expected)


def test_shared_boilerplate_is_downweighted(spark):
    boilerplate = generate_text(1, 200)
    texts = [f"{boilerplate} {generate_text(seed, 20)}" for seed in range(2, 60)]
    assert drop_near_duplicate_docs(documents(spark, texts)).count() == len(texts)


def test_repeated_line_causes_no_false_negatives_or_positives(spark):
    repeated_text = " la di da di dum" * 300
    texts = [
        generate_text(1, 200),
        generate_text(1, 200) + repeated_text,
        generate_text(2, 200) + repeated_text,
    ]
    assert collect_by_key(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == {0: 0, 1: 0, 2: 2}


def test_keeps_one_doc_id_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (9, text),
        *[(4, replace_words(text, 50))] * 2,
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicate_docs(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (4,),
        (4,),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    clusters = brute_force_clusters(
        collect_by_key(read_table(spark, input_dir, "documents"), "text")
    )
    expected = {
        doc_id: (cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    }
    assert (
        collect_by_key(document_near_copies(spark, input_dir), "class_id", "kept")
        == expected
    )
