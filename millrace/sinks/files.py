"""Write-once file sinks for batch jobs. Writing to an existing directory is an error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.locations import Location
from millrace.session import default_settings

# Concurrent file writers avoid a per-task sort on the partition column.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 1 << 33


def write_table(
    rows: DataFrame,
    location: Location,
    *,
    split_by: str | None = None,
    **options: object,
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame that reads the written files.

    With `split_by`, the output is partitioned by that column in a single pass. Each
    `<column>=<value>` subdirectory can be read independently.
    """
    spark = rows.sparkSession
    with default_settings(spark, _PARTITIONED_WRITE_SETTINGS if split_by else {}):
        rows.write.options(**options).parquet(location.path, partitionBy=split_by)
    written = spark.read.schema(rows.schema).parquet(location.path)
    return written.select(*rows.columns) if split_by else written


def write_lines(rows: DataFrame, location: Location) -> Location:
    """Write each non-null `line` to text files so that it round-trips unchanged."""
    # Readers strip one leading BOM per file, so add another if the first line starts with one.
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    escaped_lines = rows.filter(line.isNotNull()).select(F.concat(bom_prefix, line))
    escaped_lines.write.option("maxRecordsPerFile", 0).text(location.path)
    return location
