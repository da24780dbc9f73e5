"""Running aggregates within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    spark_partition_id,
    struct,
)

from blotter.operators.skew import SALT_BUCKETS_COLUMN, HotKeys
from blotter.storage.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


class RunningAggregate(NamedTuple):
    """A value, its aggregate function, and a function that merges two nullable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Totally ordered groups of rows that support aggregates over preceding or following rows.

    Regular groups use a plain window, which processes each group in a single task. Skewed groups
    are range-partitioned into consecutive slices; the window runs per slice, and its result is
    combined with the aggregate of the preceding slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` by `keys`. It should be cheap to read repeatedly, e.g. materialized."""
        hot_keys = HotKeys(df, keys)
        if not hot_keys:
            return cls(keys, order, df)
        flagged = hot_keys.mark(df)
        regular_df = flagged.where(isnull(SALT_BUCKETS_COLUMN)).drop(
            SALT_BUCKETS_COLUMN
        )
        skewed_df = (
            flagged.where(isnotnull(SALT_BUCKETS_COLUMN))
            .drop(SALT_BUCKETS_COLUMN)
            .repartitionByRange(*keys, *order)
        )
        return cls(
            keys, order, regular_df, skewed_df.withColumn(_SLICE, spark_partition_id())
        )

    def before(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the preceding rows of each group; they are null for its first row."""
        return self._add(aggregates, asc)

    def after(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the following rows of each group; they are null for its last row."""
        return self._add(aggregates, desc)

    def where(self, condition: Column | str) -> OrderedGroups:
        skewed_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=skewed_df)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def _add(
        self, aggregates: dict[str, RunningAggregate], direction: Callable
    ) -> OrderedGroups:
        def build_window_columns(
            keys: Sequence[str], order: Sequence[str], aggs: dict[str, RunningAggregate]
        ) -> dict:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg.aggregate(agg.value).over(preceding)
                for name, agg in aggs.items()
            }

        regular_df = self.whole.withColumns(
            build_window_columns(self.keys, self.order, aggregates)
        )
        if self.sliced is None:
            return replace(self, whole=regular_df)

        # Every query resamples the range boundaries, so materialize to give both reads the same slices.
        skewed_df = materialize(self.sliced).withColumn(_GROUP, struct(*self.keys))
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        slice_totals = skewed_df.groupBy(_GROUP, _SLICE).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items())
        )
        merge_aggs = {
            name: agg._replace(value=name) for name, agg in carry_aggs.items()
        }
        carried_totals = slice_totals.withColumns(
            build_window_columns([_GROUP], [_SLICE], merge_aggs)
        )
        combined = {
            name: agg.combine(col(f"_carried_{name}"), col(name))
            for name, agg in aggregates.items()
        }
        partial_df = skewed_df.withColumns(
            build_window_columns([_GROUP, _SLICE], self.order, aggregates)
        )
        joined = partial_df.join(carried_totals, [_GROUP, _SLICE], "left").withColumns(
            combined
        )
        return replace(self, whole=regular_df, sliced=joined.drop(_GROUP, *carry_aggs))
