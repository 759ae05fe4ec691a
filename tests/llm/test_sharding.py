import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.queries import document_shards, read_table
from millrace.llm.sharding import (
    assign_shards,
    jump_consistent_hash,
    rows_to_move,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    create_documents_df,
)


def reference_shard(key, num_shards):
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, shards):
    actual = jump_consistent_hash(np.array(keys, np.uint64), shards)
    assert actual.tolist() == [reference_shard(key, shards) for key in keys]


def test_adding_shards_rebalances_with_minimal_data_movement(spark):
    docs_df = documents(spark, [None] * 20_000)
    before, after = (
        collect_by_key(assign_shards(docs_df, num_shards), "shard")
        for num_shards in (8, 10)
    )
    moved = {
        doc_id: shard for doc_id, shard in after.items() if shard != before[doc_id]
    }
    assert moved == collect_by_key(rows_to_move(docs_df, 8, 10), "shard")
    assert np.bincount(list(after.values())) == pytest.approx(2000, rel=0.1)


def test_writes_rows_with_null_and_duplicate_keys(spark, tmp_path):
    keys = [None, None, -1, 2**63 - 1, *[7] * 50, *range(100)]
    write_shards(
        assign_shards(create_documents_df(spark, zip(keys)), 3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.count() == len(keys)
    assert written_df.select("doc_id", "shard").distinct().count() == len(set(keys))
    assert_contiguous_slots(written_df)
    assert_extra_columns_preserved(written_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards(documents(spark, []), 0)


def test_query_matches_reference_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = collect_by_key(read_table(spark, input_dir, "documents"), "text")
    result_df = document_shards(spark, input_dir)
    expected = {
        k: (len(t.encode()) + 16, zlib.crc32(t.encode()), "key")
        for k, t in texts.items()
    }
    assert collect_by_key(result_df, "size", "text_crc32", "law") == expected
    shard_transitions = set(collect_sorted_rows(result_df, "shard", "grown_shard"))
    assert {shard for shard, _ in shard_transitions} == set(range(40))
    assert {
        new_shard for shard, new_shard in shard_transitions if new_shard != shard
    } == {40}
    assert_contiguous_slots(result_df)
