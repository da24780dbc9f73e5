"""Reader for the documents table and DataFrame helpers shared by the document operators.

An operator accepts any DataFrame with an integer `doc_id` and a `text` column. Both may contain
nulls and duplicates: null text is treated as empty, and null ids sort last. Other columns pass
through unchanged, unless the operator adds a column of the same name, which replaces the original.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.session import setting
from blotter.sources.inputs import get_input_path
from blotter.storage.scratch import materialize_and_cleanup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a data directory."""
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def document_id(column: str = "doc_id") -> Column:
    return col(column).cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_bytes(column: str = "text") -> Column:
    return sanitize_text(column).cast("binary")


def document_key() -> Column:
    """Return a non-null join key made up of the document id and a hash of its text."""
    return struct(document_id(), xxhash64(sanitize_text()).alias("text_hash"))


def to_hex64(column: Column | str) -> Column:
    """Format a bigint's 64 bits as 16 lowercase hex digits."""
    return format_string("%016x", column)


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so `temp_columns` can be added without conflicts."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unnest_columns(
    nested_df: DataFrame, *keep_columns: str, **derived_columns: Column
) -> DataFrame:
    """Reverse `nest_columns`, retaining `keep_columns` and adding `derived_columns`."""
    original_names = {
        name.lower(): name for name in nested_df.schema["row"].dataType.names
    }
    columns = {
        lower: col("row")[name].alias(name) for lower, name in original_names.items()
    }
    columns |= {name: col(name) for name in keep_columns}
    columns |= {name: column.alias(name) for name, column in derived_columns.items()}
    return nested_df.select(*columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often the array functions in `body` reference it."""
    return transform(array(value), body)[0]


def merge_spans(spans_df: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) ranges into a sorted `spans` array per key."""
    window = Window.partitionBy(key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    merged_df = (
        flagged_df.withColumn(
            "run", F.max(when(col("opens"), col("start"))).over(window)
        )
        .groupBy(key, "run")
        .agg(F.max("end").alias("end"))
    )
    span = struct(col("run").alias("start"), "end")
    return merged_df.groupBy(key).agg(sort_array(collect_list(span)).alias("spans"))


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to run eagerly and materialize its result in the shared directory.

    Only the result remains on disk: shuffle files are deleted as each query finishes, and
    intermediate materialized DataFrames are deleted when the transformation returns.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return materialize_and_cleanup(spark, lambda: step(df, *args, **kwargs))

    return wrapper
