"""Ordered per-key scans that stay parallel under key skew.

A plain `Window.partitionBy(key).orderBy(...)` sends all rows of a key to one task, or the entire
table if there is no key. A timeline splits hot keys into consecutive slices, evaluates the window
per slice, and merges each slice with one row that summarizes the other slices. Summaries are
aggregated before their shuffle and there is one per hot-key slice, so their count is bounded by
the number of boundaries and they can be broadcast. Without hot keys, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.joins import join_on_keys
from millrace.operators.measures import Measure, FrameBounds
from millrace.operators.slicing import MIN_SLICE_ROWS, SLICE, SliceBoundaries
from millrace.session import get_shuffle_partitions

_TASK = "_task"


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by key and ordered within each key. Chained scans share one shuffle."""

    sliced: DataFrame
    cuts: SliceBoundaries

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        spread_like: DataFrame | None = None,
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> Timeline:
        """Create a timeline ordered within each key, or globally if `keys` is empty.

        The `order` columns must be integers and together should uniquely identify a row within
        its key. Null keys form a group. Hot keys are detected by counting and sampling `df`. If
        that is expensive to compute, pass a cheaper DataFrame with a similar distribution of keys
        and order values as `spread_like`.
        """
        boundaries = SliceBoundaries.find(
            df if spread_like is None else spread_like, keys, order, min_slice_rows
        )
        return cls(boundaries.assign(df) if boundaries else df, boundaries)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slicing columns."""
        return self.sliced.drop(SLICE, _TASK)

    @property
    def slice_keys(self) -> list[str]:
        """The columns of `sliced` that identify a slice."""
        return [
            *self.cuts.keys,
            *[name for name in (SLICE, _TASK) if name in self.sliced.columns],
        ]

    def slice_window(self, backwards: bool = False) -> WindowSpec:
        """Return an ordered window spec partitioned by slice."""
        return _ordered_window_spec(self.slice_keys, self.cuts.order, backwards)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns other than the key and order columns."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **measures: Measure) -> Timeline:
        """Add one column per measure."""
        partitioned = self._dealt_out()
        scanned = partitioned.with_columns(
            **{name: partitioned._local(m) for name, m in measures.items()}
        )
        if not self.cuts:
            return scanned

        position = F.struct(*self.cuts.order)
        summaries = (
            self.sliced.filter(self.cuts.is_hot)
            .groupBy(*self.slice_keys)
            .agg(
                *[
                    measure.of_slice(position).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        carry_exprs = {
            name: measure.carried(F.col(name), self._key_window(measure.backwards))
            for name, measure in measures.items()
        }
        merge_exprs = {
            name: measure.fold.merge(F.col(_carry_column_name(name)), F.col(name))
            for name, measure in measures.items()
        }
        return scanned._complete(summaries, carry_exprs, merge_exprs)

    def trailing(self, name: str, value: Column, size: int) -> Timeline:
        """Add an array of `value` (must be non-null) over the last `size` rows, ending at this one."""
        partitioned = self._dealt_out()
        window = partitioned.slice_window()
        lagged = F.array(
            *[F.lag(value, offset).over(window) for offset in reversed(range(size))]
        )
        num_available = F.least(F.row_number().over(window), F.lit(size))
        scanned = partitioned.with_columns(
            **{name: F.slice(lagged, -num_available, num_available)}
        )
        if not self.cuts:
            return scanned

        entry = F.struct(*self.cuts.order, value.alias("_value"))
        summaries = (
            self.sliced.filter(self.cuts.is_hot)
            .withColumn(
                "_from_end", F.row_number().over(self.slice_window(backwards=True))
            )
            .filter(F.col("_from_end") <= size)
            .groupBy(*self.slice_keys)
            .agg(F.sort_array(F.collect_list(entry))["_value"].alias(name))
        )
        carry_expr = F.flatten(
            F.collect_list(name).over(self._key_window().rowsBetween(-size, -1))
        )
        combined = F.concat(F.col(_carry_column_name(name)), F.col(name))
        tail = F.slice(combined, -F.least(F.size(combined), F.lit(size)), size)
        needs_carry = F.col(_carry_column_name(name)).isNotNull() & (
            F.size(name) < size
        )
        merge_expr = F.when(needs_carry, tail).otherwise(F.col(name))
        return scanned._complete(summaries, {name: carry_expr}, {name: merge_expr})

    def _dealt_out(self) -> Timeline:
        """Repartition each key's slices round-robin. Hashing so few slices would cause skew."""
        if not self.cuts or _TASK in self.sliced.columns:
            return self
        num_partitions = get_shuffle_partitions(self.sliced.sparkSession)
        slot = F.hash(*self.cuts.keys, F.lit(0)).cast("bigint") + F.col(SLICE)
        with_partition_id = self.sliced.withColumn(
            _TASK, F.pmod(slot, num_partitions).cast("int")
        )
        return replace(
            self, sliced=with_partition_id.repartitionById(num_partitions, _TASK)
        )

    def _local(self, measure: Measure) -> Column:
        if measure.backwards and measure.reach is FrameBounds.NEIGHBOUR:
            # Use lead() on the ascending window to avoid a second sort.
            return F.lead(measure.value).over(self.slice_window())
        return measure.within_slice(self.slice_window(measure.backwards))

    def _key_window(self, backwards: bool = False) -> WindowSpec:
        return _ordered_window_spec(self.cuts.keys, [SLICE], backwards)

    def _complete(
        self,
        summaries: DataFrame,
        carry_exprs: dict[str, Column],
        merge_exprs: dict[str, Column],
    ) -> Timeline:
        join_keys = [*self.cuts.keys, SLICE]
        carry_df = summaries.select(
            *join_keys,
            *[
                expr.alias(_carry_column_name(name))
                for name, expr in carry_exprs.items()
            ],
        )
        joined = join_on_keys(self.sliced, F.broadcast(carry_df), join_keys, "left")
        return replace(
            self,
            sliced=joined.withColumns(merge_exprs).drop(
                *map(_carry_column_name, carry_exprs)
            ),
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _ordered_window_spec(
    keys: Sequence[str], order: Sequence[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(F.desc, order) if backwards else order)
    )
