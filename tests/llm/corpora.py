"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t  \r\n",
    "a",
    "12345 !!! ...",
    "  two  spaces   and a tab\t. ",
    "\ufeffzero\x00byte \x00\x00",
    "Straße İstanbul ΟΔΟΣ e\u0301 é \u0301x no\u00a0break\u2003wide\x1cparted",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 \U0001d11e",
    "it's we'LL <|endoftext|> x<|startoftext|>y <s> <0x41>",
    "a" * 300 + " " * 50 + "ab" * 200,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "_lane _first _piece _owner _found _language _dropped start size block rank row id data"


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu ra st en th ou"
) -> str:
    """Generate text in which each word consists of one to four random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with IDs from 0 and conflicting extra columns."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id bigint, text string")
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [(key, v.tolist() if isinstance(v, np.ndarray) else v) for key, v in rows]
    return with_conflicting_columns(
        create_dataframe(spark, records, "vec_id bigint, embedding array<float>")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    names = CONFLICTING_COLUMNS.split()
    assert df.select(*names).distinct().collect() == [("extra",) * len(names)]


def collect_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def connected_components(
    keys: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, using union-find."""
    parents = {key: key for key in keys}

    def find_root(key: int) -> int:
        while parents[key] != key:
            key = parents[key]
        return key

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {key: find_root(key) for key in parents}
