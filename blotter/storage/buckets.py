"""Bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so each read and write registers the directory
as a uniquely named external table and drops it immediately afterwards. The data files are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Buckets(NamedTuple):
    """A hash bucketing spec: the key columns and the number of buckets."""

    key: Sequence[str]
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each bucket is written by one task, as one file."""
        return df.repartition(self.count, *self.key)

    def write(self, repartitioned_df: DataFrame, path: str) -> None:
        with _temp_table_name(repartitioned_df.sparkSession) as name:
            repartitioned_df.write.bucketBy(self.count, *self.key).saveAsTable(
                name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        with _temp_table_name(spark) as name:
            self.declare(spark, name, path, schema)
            return spark.table(name)

    def declare(self, spark: SparkSession, name: str, path: str, schema: str) -> None:
        """Register an existing directory in the catalog as a bucketed external table."""
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {bucket_clause} LOCATION :folder",
            {"folder": path},
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"blotter_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
