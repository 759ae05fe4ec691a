"""Tokenization and word counts. Matching is case-sensitive, with no Unicode normalization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.operators.routing import flat_map
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sinks.tables import UpsertTable
from millrace.sources.logs import TEXT_LINES, read_log
from millrace.sources.text import read_lines
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob


def count_words(lines: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `word` in a batch or streaming DataFrame of lines."""
    tokens = lines.select(F.explode(words("line")).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def word_count(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the words in a directory of plain text files and write the `word_counts` table."""
    counts = count_words(read_lines(spark, input_dir))
    return write_table(counts, output_folder(spark, output_dir) / "word_counts")


def word_count_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Maintain running word counts, upserting the changed totals after each micro-batch."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    totals = UpsertTable(
        job.output / "word_counts", "word string, occurrences bigint", ["word"]
    )
    return job.fill(totals, count_words(job.read(TEXT_LINES)), "update")


def tokenize_lines(
    spark: SparkSession, input_dir: str, *, rule: Callable[[Column], Column] = words
) -> DataFrame:
    """Explode each line into words with their positions. `rule` maps a line to a word array."""
    lines = read_log(spark, input_dir, TEXT_LINES).select("seq", "line")
    return flat_map(lines, "line", rule, "word_no", "word")
