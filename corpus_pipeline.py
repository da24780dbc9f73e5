"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return exactly the columns of the documents table. Null and empty texts fail the
quality rules, duplicate rows count as near duplicates, and nulls in other columns pass through.
Texts may have any length, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blotter.llm.documents import DOCUMENT_COLUMNS, read_documents
from blotter.llm.mixing import mix_sources
from blotter.llm.near_dedup import drop_near_duplicates
from blotter.llm.quality import filter_documents
from blotter.llm.queries import build_packing_plan
from blotter.llm.secrets import redact_secrets
from blotter.storage.scratch import materialize_and_cleanup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return _recompute_n_chars(filter_documents(docs.select(*DOCUMENT_COLUMNS)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated identifiers and endpoints with a placeholder."""
    return _recompute_n_chars(redact_secrets(docs.select(*DOCUMENT_COLUMNS)))


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice yields two rows."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of a sampled document, with its position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_by_temperature),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
