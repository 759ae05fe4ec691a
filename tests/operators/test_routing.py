import shlex

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.operators.routing import (
    flat_map,
    assign_routes,
    select_routes,
    tagged_union,
)
from millrace.operators.user_code import RecordMapper, map_records
from tests.comparing import collect_sorted_rows


def test_assign_routes_uses_first_matching_rule(spark):
    df = spark.createDataFrame([(1,), (5,), (9,), (None,)], "n int")
    routed_df = assign_routes(
        df, {"high": F.col("n") >= 9, "middle": F.col("n") >= 5}, default="low"
    )
    assert collect_sorted_rows(routed_df) == [
        (None, "low"),
        (1, "low"),
        (5, "middle"),
        (9, "high"),
    ]
    assert collect_sorted_rows(select_routes(routed_df, "high", "middle"), "n") == [
        (5,),
        (9,),
    ]


def test_tagged_union_keeps_duplicates_and_fills_missing_columns(spark):
    numbers_df = spark.createDataFrame([(1,), (1,)], "n int")
    texts_df = spark.createDataFrame([("a",)], "text string")
    union_df = tagged_union({"number": numbers_df, "text": texts_df}, "side")
    assert collect_sorted_rows(union_df) == [
        ("number", 1, None),
        ("number", 1, None),
        ("text", None, "a"),
    ]


def test_flat_map_assigns_one_based_positions(spark):
    df = spark.createDataFrame([(1, "a;b"), (2, None)], "seq int, line string")
    exploded_df = flat_map(
        df, "line", lambda line: F.split(line, ";"), "place", "piece"
    )
    assert collect_sorted_rows(exploded_df) == [(1, 1, "a"), (1, 2, "b")]


def test_mapper_is_opened_per_partition_and_closed_even_on_failure(spark, tmp_path):
    class PartitionTagger(RecordMapper):
        def open(self, partition):
            self.partition = partition

        def map(self, records):
            self.last = records["id"].max()
            if self.last == 99:
                raise ValueError("cannot tag 99")
            return records.assign(partition=self.partition)

        def close(self):
            (tmp_path / str(self.last)).touch()

    schema = "id bigint, partition int"
    tagged_df = map_records(spark.range(4, numPartitions=2), PartitionTagger(), schema)
    assert collect_sorted_rows(tagged_df) == [(0, 0), (1, 0), (2, 1), (3, 1)]
    with pytest.raises(PythonException, match="cannot tag"):
        map_records(
            spark.range(100, numPartitions=1), PartitionTagger(), schema
        ).collect()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["1", "3", "99"]


def test_flat_map_accepts_pandas_udf(spark):
    split_udf = F.pandas_udf(lambda lines: lines.map(shlex.split), "array<string>")
    df = spark.createDataFrame([("say 'two words'",)], "line string")
    assert collect_sorted_rows(flat_map(df, "line", split_udf, "place", "piece")) == [
        (1, "say"),
        (2, "two words"),
    ]
