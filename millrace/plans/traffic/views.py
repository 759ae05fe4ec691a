"""Filters that extract page views and page requests from the logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import period_number
from millrace.sources.records import is_ok, parse_access_log

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"


def page_views(df: DataFrame, *required_cols: str) -> DataFrame:
    """Filter the user behavior log to page views whose `required_cols` are all non-null."""
    return df.filter((F.col("behavior") == VIEW) & all_not_null(*required_cols))


def make_page_view_selector(*required_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that applies `page_views` and selects `seq` and `required_cols`."""
    return lambda df: page_views(df, *required_cols).select("seq", *required_cols)


def page_requests(access_log: DataFrame) -> DataFrame:
    """Return `seq`, `url` and `ts` (epoch seconds) for each valid access log line."""
    requests = parse_access_log(access_log).filter(is_ok())
    return requests.select("seq", "url", period_number("ts_ms", 1000).alias("ts"))
