from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.locations import Location
from millrace.sinks.files import write_lines
from millrace.sinks.topics import lines_as_messages, write_kafka
from millrace.sources.file_tables import register_csv_table
from millrace.sources.logs import LOGINS, SchemaMismatchError, read_log
from millrace.sources.records import parse_records, parse_tagged_records, read_records
from millrace.sources.synthetic import generate_events, generate_event_stream
from millrace.sources.text import read_lines, read_numbered_lines
from millrace.sources.topics import messages_as_lines
from tests.comparing import create_dataframe, in_order, collect_sorted_rows
from tests.odd_logs import EDGE_CASE_IDS

CHOICES = {"user_id": range(100, 120, 2), "channel": ["a", "b"]}


def test_read_log_validates_schema(spark, tmp_path):
    spark.sql("SELECT 1 AS seq, 'x' AS user_id, 2 AS ts").write.parquet(
        LOGINS.path(str(tmp_path))
    )
    with pytest.raises(
        SchemaMismatchError, match="user_id should be bigint but is string; ip"
    ):
        read_log(spark, str(tmp_path), LOGINS)


def test_conform_accepts_narrower_numeric_types_and_extra_columns(spark):
    df = spark.sql(
        "SELECT 0 AS x, 5 AS ts, 1 AS seq, 2 AS user_id, '' AS ip, '' AS event_type"
    )
    assert collect_sorted_rows(LOGINS.conform(df)) == [(1, 2, "", "", 5)]


def test_read_records_reports_first_parse_error_per_record(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "1,create,,10\n2,pay,t,11,more\nx,pay\nx,pay,t,12\n"
    )
    records_df = read_records(
        spark, str(tmp_path), "id bigint, kind string, tx string, ts bigint"
    )
    assert collect_sorted_rows(records_df, "status", "id", "tx", "ts") == [
        ("bad_number", None, None, None),
        ("ok", 1, "", 10),
        ("ok", 2, "t", 11),
        ("too_few_fields", None, None, None),
    ]


def test_record_parsers_fail_fast_on_unsupported_schemas(spark):
    lines_df = spark.sql("SELECT 'a' AS feed, '1' AS line")
    with pytest.raises(TypeError, match="cannot parse day as date"):
        parse_records(lines_df, "day date")
    with pytest.raises(TypeError, match="same type"):
        parse_tagged_records(lines_df, "feed", {"a": "id bigint", "b": "id string"})


def test_csv_table_round_trips_edge_case_values(spark, tmp_path):
    ids = [
        *EDGE_CASE_IDS,
        "\ufeffmark",
        "two\nlines",
        "cr\r",
        '"',
        '""',
        " ",
        "\t",
        "null",
    ]
    rows = [(text, -(2**63), 0.1 + 0.2) for text in ids] + [
        ("", None, None),
        (None, None, None),
    ]
    schema = "id string, ts bigint, vc double"
    register_csv_table("round_trip", schema, Location(spark, tmp_path / "it's here"))
    spark.createDataFrame(rows, schema).repartition(len(rows)).write.insertInto(
        "round_trip"
    )
    assert collect_sorted_rows(spark.table("round_trip")) == in_order(rows)


def test_preserves_byte_order_mark_at_start_of_file(spark, tmp_path):
    lines_df = create_dataframe(spark, [("\ufeffmark",)] * 2, "line string").coalesce(1)
    register_csv_table("marked", "line string", Location(spark, tmp_path / "table"))
    lines_df.write.insertInto("marked")
    assert collect_sorted_rows(spark.table("marked")) == collect_sorted_rows(lines_df)
    output_location = write_lines(lines_df, Location(spark, tmp_path / "text"))
    assert collect_sorted_rows(
        read_lines(spark, output_location.path)
    ) == collect_sorted_rows(lines_df)


@pytest.mark.parametrize("split_bytes", ["128m", "200"])
def test_lines_are_numbered_by_file_name_and_position(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    for file_name, numbers in {
        "b.txt": range(7, 300),
        "a.txt": range(7),
        "c.txt": [300],
    }.items():
        (tmp_path / file_name).write_text("".join(f"{number}\n" for number in numbers))
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "seq", "line") == [
        (number, str(number)) for number in range(301)
    ]


def test_write_kafka_streams_messages_to_connector(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("one\n")
    messages_df = lines_as_messages(
        read_lines(spark, str(tmp_path / "*.txt"), streaming=True)
    )
    sink_options = {
        "path": str(tmp_path / "sent"),
        "checkpointLocation": str(tmp_path / "progress"),
    }
    query = write_kafka(
        messages_df, "broker.invalid:9092", "lines", connector="parquet", **sink_options
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(spark.read.parquet(sink_options["path"])) == [
        (None, b"one")
    ]


def test_lines_round_trip_through_messages_with_deterministic_seq(spark):
    lines_df = spark.createDataFrame([(" é\t",), ("",), (None,)], "line string")
    messages_df = lines_as_messages(lines_df).withColumns(
        {
            "partition": F.lit(3),
            "offset": F.lit(2**40),
            "timestamp": F.timestamp_millis(F.lit(7)),
        }
    )
    assert collect_sorted_rows(messages_as_lines(messages_df)) == [
        (2**56 + 3, "", 7),
        (2**56 + 3, " é\t", 7),
    ]


def test_synthetic_events_are_uniform_and_deterministic_per_seed(spark):
    events = collect_sorted_rows(generate_events(spark, 5000, CHOICES, seed=1))
    assert events == collect_sorted_rows(generate_events(spark, 5000, CHOICES, seed=1))
    assert events != collect_sorted_rows(generate_events(spark, 5000, CHOICES, seed=2))
    expected_counts = {
        (user_id, channel): 250 for user_id in CHOICES["user_id"] for channel in "ab"
    }
    assert dict(Counter(event[1:] for event in events)) == pytest.approx(
        expected_counts, rel=0.25
    )


def test_synthetic_stream_matches_batch_results(spark, tmp_path):
    writer = generate_event_stream(spark, 20, CHOICES).writeStream.trigger(once=True)
    query = writer.start(
        str(tmp_path / "rows"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "rows"))
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        generate_events(spark, 20, CHOICES)
    )
