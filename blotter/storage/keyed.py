"""Bucketed tables that support upserts by key, and reads and lookups without a table shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from blotter.operators.joins import estimate_size_bytes, get_input_file_bytes
from blotter.operators.versions import get_latest_records
from blotter.storage.scratch import materialize, passing_steps
from blotter.storage.table import MicroBatch, Delivery, Table

# Compact the table once the delta reaches this fraction of the base size.
REWRITE_SHARE = 0.25

# A single task sorts each bucket, using about 20x the bucket's Parquet size in memory.
_BUCKET_BYTES = 2**23


class KeyedTable(Table):
    """A table that keeps the latest row per key by `newest_by`, or all rows if that is empty.

    Updates are scattered across all files of a large table, so rewriting the affected files would
    rewrite the whole table on every merge. Data is therefore split into two folders, both bucketed
    by key: the base, and a delta of recent rows that take precedence over it. A merge resolves the
    latest versions and rewrites only the delta. Keys must not be null. Reads filter out tombstones
    (rows where `is_deleted` is true).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.newest_by = list(newest_by)

    def merge(
        self,
        changes: DataFrame,
        batch: MicroBatch | Delivery | None = None,
        buckets: int | None = None,
    ) -> None:
        """Merge rows atomically, creating the table if needed. Committed batches are skipped.

        `buckets` sets the bucket count of a new table and defaults to `first_buckets`. Input that
        is already partitioned by key into that many partitions is not shuffled again.
        """
        self._merge(changes, batch, are_winners=False, buckets=buckets)

    def merge_backlog(
        self, changes: DataFrame, batches: Sequence[Delivery], number: str
    ) -> None:
        """Upsert batches into a versioned table, ordered by the `number` column, nulls first.

        Each batch commits atomically, as in `merge`. The rows to upsert are resolved for the whole
        backlog up front, so the base is scanned once rather than once per batch. The table must
        exist, and `changes` must contain only these batches, with one row per key per batch.
        """
        current = self._published()
        version = struct(*self.newest_by)
        key_window = Window.partitionBy(*self.key).orderBy(number)
        max_version = F.max(version).over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        flagged_df = current.layout.arrange(changes).withColumn(
            "_leads", version == max_version
        )
        upserts = flagged_df.where("_leads").drop("_leads")
        for folder in current.folders:
            upserts = self._newer_than(upserts, self._bucketed(current, folder))

        with passing_steps(self.spark):
            backlog = materialize(upserts.sortWithinPartitions(number))
            for batch in sorted(
                batches, key=lambda b: (b.number is not None, b.number)
            ):
                batch_df = backlog.where(backlog[number].eqNullSafe(batch.number)).drop(
                    number
                )
                self._merge(batch_df, batch, are_winners=True)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for `keys`. Only the lookup keys are shuffled or broadcast."""
        df = self.read()
        return df.join(keys.select(*self.key).distinct(), self.key, "semi").select(
            *df.columns
        )

    def first_buckets(self, rows: DataFrame) -> int:
        """Return the initial bucket count for a table created from `rows`.

        The count is based on Spark's size estimate, which can be far too high after a join. It is
        therefore capped at the shuffle partition count, unless the input file size justifies more.
        """
        estimate = self._buckets_for(estimate_size_bytes(rows))
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        limit = max(shuffle_partitions, self._buckets_for(get_input_file_bytes(rows)))
        return min(
            limit,
            max(estimate, math.ceil(self.spark.sparkContext.defaultParallelism / 2)),
        )

    def _merge(
        self,
        changes: DataFrame,
        batch: MicroBatch | Delivery | None,
        are_winners: bool,
        buckets: int | None = None,
    ) -> None:
        current = self.manifest()
        if current.covers(batch):
            return
        columns = self._columns_after(current, changes)
        updated = replace(
            current, columns=columns, key=self.key, newest_by=self.newest_by
        )
        base = current.folders[:1]
        delta = current.folders[1:]
        if not base:
            updated = replace(updated, buckets=buckets or self.first_buckets(changes))
        elif self._bytes_in(delta) >= REWRITE_SHARE * self._bytes_in(base):
            buckets = max(current.buckets, self._buckets_for(self.size_bytes()))
            updated = replace(updated, buckets=buckets)
            base = []
            changes = self._stored_rows(current).unionByName(changes)
        elif delta and not are_winners:
            changes = self.scan(current, delta).unionByName(changes)

        df = updated.layout.arrange(changes)
        if base and delta and are_winners:
            df = self._laid_over(df, self._bucketed(current, delta[0]))
        elif self.newest_by:
            df = get_latest_records(df, self.key, self.newest_by)
            if base and not are_winners:
                df = self._newer_than(df, self._bucketed(current, base[0]))
        self._publish(
            replace(updated, folders=base + self._write_buckets(updated, df)), batch
        )

    def _laid_over(self, upserts: DataFrame, recent: DataFrame) -> DataFrame:
        """Apply `upserts` to the delta rows in `recent` without shuffling the delta."""
        packed = upserts.select(*self.key, struct("*").alias("_won"))
        joined = recent.join(packed.hint("shuffle_hash"), self.key, "full")
        columns = (
            when(isnull("_won"), joined[name])
            .otherwise(joined["_won"][name])
            .alias(name)
            for name in recent.columns
        )
        return joined.select(*columns)

    def _newer_than(self, rows: DataFrame, base: DataFrame) -> DataFrame:
        key_conditions = [rows[name] == base[name] for name in self.key]
        incoming, existing = (
            struct(*(df[c] for c in self.newest_by)) for df in (rows, base)
        )
        return rows.join(
            base.hint("merge"), [*key_conditions, existing >= incoming], "anti"
        )

    def _buckets_for(self, size: int) -> int:
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(math.ceil(size / _BUCKET_BYTES), max_buckets)
