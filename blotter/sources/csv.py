"""Read, validate and write CSV extracts of the raw table.

Spark's CSV reader silently drops blank lines and repairs malformed quoting. Every line of an
extract must be accounted for, so files are read as text and validated against a strict regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, when
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, LongType, StringType

from blotter.functions.labels import first_match
from blotter.operators.joins import materialize_for_size_stats
from blotter.sources.schemas import RAW_SCHEMA
from blotter.storage.scratch import materialize

HEADER = "header"
LOADED = "loaded"
QUARANTINED = "quarantined"

# Possessive quantifiers never backtrack, so matching is linear even for very long fields.
_ANY_FIELD = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^,"\r\n]*+)'
_FIELD_PATTERNS = {
    StringType(): _ANY_FIELD,
    LongType(): '(?:"[0-9]{0,18}"|[0-9]{0,18})',
    BooleanType(): '(?i:"(?:true|false)?"|(?:true|false)?)',
}
_LINE_PATTERN = (
    "^" + ",".join(_FIELD_PATTERNS[field.dataType] for field in RAW_SCHEMA) + r"\z"
)

# Rejection reasons in priority order. A rejected line that matches none has an invalid boolean.
_REJECTION_RULES = {
    "blank": "trim(line_text) = ''",
    "line_break": r"line_text RLIKE r'[\r\n]'",
    "broken_quoting": rf"line_text || ',' NOT RLIKE r'^(?:{_ANY_FIELD},)++\z'",
    "wrong_field_count": f"regexp_count(line_text || ',', r'{_ANY_FIELD},') != {len(RAW_SCHEMA)}",
    "repeated_header": r"""line_text RLIKE r'(?i)^\x{FEFF}?"?id"?,'""",
    "bad_id": f"line_text NOT RLIKE r'^{_FIELD_PATTERNS[LongType()]},'",
}


def with_outcome(lines_df: DataFrame) -> DataFrame:
    """Add an `outcome` column (header, loaded or quarantined) from `line_no` and `line_text`."""
    outcome = (
        when(col("line_no") == 1, HEADER)
        .when(col("line_text").rlike(_LINE_PATTERN), LOADED)
        .otherwise(QUARANTINED)
    )
    return lines_df.withColumn("outcome", outcome)


def parse_loaded_rows(classified_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse lines marked as loaded into raw rows. Empty fields, quoted or not, become null."""
    quoted_fields_expr = (
        f"transform(regexp_extract_all(line_text || ',', r'({_ANY_FIELD}),'), field ->"
        """ if(startswith(field, '"'),"""
        """ replace(substr(field, 2, length(field) - 2), '""', '"'), field))"""
    )
    fields_expr = f"""if(contains(line_text, '"'), {quoted_fields_expr}, split(line_text, ',')) AS fields"""
    cast_exprs = (
        f"CAST(nullif(fields[{index}], '') AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(RAW_SCHEMA)
    )
    loaded_df = classified_df.where(col("outcome") == LOADED)
    return loaded_df.selectExpr(*passthrough_cols, fields_expr).selectExpr(
        *passthrough_cols, *cast_exprs
    )


def parse_loaded_id() -> Column:
    """Extract the id from a line marked as loaded, without parsing the remaining fields."""
    first_field = """replace(substring_index(line_text, ',', 1), '"')"""
    return expr(
        f"if(outcome = '{LOADED}', CAST(nullif({first_field}, '') AS BIGINT), NULL)"
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return quarantined lines with their file name, line number, rejection reason and text."""
    reason = first_match(_REJECTION_RULES, "bad_boolean").alias("reason")
    rejected_df = classified_df.where(col("outcome") == QUARANTINED)
    return rejected_df.select("file_name", "line_no", reason, "line_text")


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files under a path as text lines, using `spark.read` or `spark.readStream`.

    Large files are split into blocks and read in parallel. Pass the result to `number_lines`.
    """
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        r"regexp_replace(value, r'\r\z', '') AS line_text",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to the output of `read_text_lines`.

    The number is the line's position in its block plus the line count of all preceding blocks.
    """
    indexed_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id())
    )
    block_stats_df = indexed_df.groupBy("file_name", "block_start").agg(
        F.min("position").alias("first"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = block_stats_df.select(
        "file_name",
        "block_start",
        (cumulative_lines - expr("lines + first - 1")).alias("shift"),
    )
    joined_df = indexed_df.join(
        materialize_for_size_stats(offsets_df), ["file_name", "block_start"]
    )
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "line_text")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, in the dialect that the loader reads."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
