"""Detection of hot keys that are too large for one task, and of boundaries to split them at.

Boundaries come from a sample and only affect load balancing: any set of boundaries gives the same
results. They are embedded in the plan as literals, so slicing is deterministic across task retries.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millrace.functions.columns import evaluate_once
from millrace.session import get_shuffle_partitions

SLICE = "_slice"
# Minimum slice size when splitting a key. Can be overridden in the Spark session config.
MIN_SLICE_ROWS = 25_000
MIN_SLICE_ROWS_SETTING = "spark.millrace.minSliceRows"

_SLICES_PER_TASK = 12
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20
_POSITION = "_position"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice start positions, stored as `(key hash, *order)` tuples in ascending order."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    positions: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> SliceBoundaries:
        """Compute boundaries for every key that exceeds a fraction of one task's share of rows.

        The input is scanned once to take a small sample. The number of rows collected to the
        driver and the number of boundaries are bounded by the shuffle partition count, regardless
        of data size.
        """
        _require_integral_columns(df, order)
        unsliced = cls(tuple(keys), tuple(order))
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows)))
        step = min(_SAMPLES_PER_SLICE, min_rows)
        target_size = step * min(
            _SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES
        )

        sample = df.select(*keys, *order).sample(step / min_rows, seed=0)
        sample = (
            sample.selectExpr(unsliced._key_hash, *map(_quote_identifier, order))
            .dropna()
            .persist()
        )
        try:
            if (sample_size := sample.count()) <= step:
                return unsliced
            sampled_rows = sample.sample(
                min(target_size / sample_size, 1.0), seed=1
            ).collect()
        finally:
            sample.unpersist()
        samples_by_key = groupby(sorted(map(tuple, sampled_rows)), itemgetter(0))
        positions = [
            pos for _, group in samples_by_key for pos in list(group)[step::step]
        ]
        _log.info("cut the rows by %s at %d places", list(keys), len(positions))
        return cls(unsliced.keys, unsliced.order, tuple(positions))

    @classmethod
    def before(cls, order: str, values: Sequence[int]) -> SliceBoundaries:
        """Create boundaries that split an unkeyed sequence before each of the ascending `values`."""
        return cls((), (order,), tuple((0, value) for value in values))

    def __bool__(self) -> bool:
        return bool(self.positions)

    @property
    def is_hot(self) -> Column:
        """True for rows whose key is split into slices."""
        hashes = ", ".join(
            f"{value}L" for value in sorted({pos[0] for pos in self.positions})
        )
        return F.expr(f"{self._key_hash} IN ({hashes})") if self else F.lit(False)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or before its position.

        Uses a binary search with one small projection per level, so the generated code stays
        small enough for the JVM to compile whether there are ten boundaries or ten thousand.
        """
        position = F.expr(
            f"struct({self._key_hash}, {', '.join(map(_quote_identifier, self.order))})"
        )
        df = df.withColumn(_POSITION, evaluate_once(position.cast(self._position_type)))
        df = df.withColumn(SLICE, F.lit(0))
        for level in reversed(range(len(self.positions).bit_length())):
            stride = 2**level
            pivots = self._array_of(self.positions[stride - 1 :: 2 * stride])
            next_bit = f"if({_POSITION} >= get({pivots}, {SLICE}), 1, 0)"
            df = df.withColumn(SLICE, F.expr(f"shiftleft({SLICE}, 1) | {next_bit}"))
        return df.withColumn(SLICE, evaluate_once(F.col(SLICE))).drop(_POSITION)

    @property
    def _key_hash(self) -> str:
        return (
            f"xxhash64({', '.join(map(_quote_identifier, self.keys))})"
            if self.keys
            else "0L"
        )

    @property
    def _position_type(self) -> str:
        fields = ", ".join(f"col{i + 1}: bigint" for i in range(len(self.order) + 1))
        return f"struct<{fields}>"

    def _array_of(self, positions: Sequence[tuple[int, ...]]) -> str:
        """Return SQL for a constant array. JSON keeps thousands of entries in one plan node."""
        entries = [
            {f"col{n}": value for n, value in enumerate(pos, 1)} for pos in positions
        ]
        return f"from_json('{json.dumps(entries)}', 'array<{self._position_type}>')"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _require_integral_columns(df: DataFrame, order: Sequence[str]) -> None:
    if not order:
        raise ValueError("at least one order column is needed")
    for name in order:
        if not isinstance(df.schema[name].dataType, IntegralType):
            raise TypeError(
                f"order column {name!r} must hold whole numbers, such as epoch times"
            )
