"""Test every operator with empty input, all-null rows, long texts and column name collisions."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from blotter import llm
from blotter.llm import (
    fingerprints,
    licenses,
    mixing,
    near_dedup,
    quality,
    secrets,
    sharding,
)
from blotter.llm.documents import DOCUMENT_COLUMNS
from blotter.llm.packing import pack_pieces
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.suffix_dedup import remove_repeated_bytes
from blotter.llm.tokens import cut_into_pieces
from tests.ahead import submit_selected_cases
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, create_docs_df, make_docs, generate_text

NATIVE_OPERATORS = {
    "mix": mixing.mix_sources,
    "fingerprint": lambda df: fingerprints.with_neighbors(
        fingerprints.fingerprint_documents(df, keep=["*"])
    ),
    "find_secrets": secrets.with_secrets,
    "redact": secrets.redact_secrets,
    "shard": lambda df: sharding.assign_shards(df, sharding.build_uniform_layout(3)),
}
OPERATORS = NATIVE_OPERATORS | {
    "group": near_dedup.near_duplicate_groups,
    "drop_copies": near_dedup.drop_near_duplicates,
    "judge": quality.judge_documents,
    "filter": quality.filter_documents,
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "licenses": licenses.with_licenses,
    "tokenize": cut_into_pieces,
    "pack": lambda df: pack_pieces(df.withColumn("length", lit(2000))).drop(
        "sequence_id"
    ),
}
EXPECTED_COUNTS_FOR_NULL_ROWS = {"filter": 0, "drop_copies": 1}

# The secrets are fake test values.
DOCS = make_docs(
    [
        generate_text(1, 60),
        generate_text(1, 60),
        f"{generate_text(2, 60)} password=made-up MIT License",
    ]
)
LONG_DOCS = make_docs(
    ["a" * 10**6, "so " * 10**6, "token=made-up\n" * 20_000, generate_text(0, 50_000)]
)


def get_internal_column_names():
    """Return all column names the operators create, plus some that require quoting."""
    source_code = "".join(
        path.read_text("utf-8") for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = re.findall(r'(?:alias\("|withColumn\("| AS )([a-z_]+)', source_code)
    return sorted(
        {*names, "KEY2", "a.b", "c d", "_salt", "_origin"} - {*DOCUMENT_COLUMNS}
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    def check_operator(name, table):
        operator = OPERATORS[name]
        session = spark.newSession()
        if table == "empty":
            assert operator(create_docs_df(session, [])).collect() == []
        elif table == "nulls":
            rows = operator(
                create_docs_df(session, [Doc(None, None, None, None)] * 2)
            ).collect()
            assert len(rows) == EXPECTED_COUNTS_FOR_NULL_ROWS.get(name, 2)
        elif table == "long":
            rows = (
                operator(create_docs_df(session, LONG_DOCS))
                .select(xxhash64("*"))
                .collect()
            )
            assert len(rows) >= (
                1 if name in ("filter", "drop_copies") else len(LONG_DOCS)
            )
        else:
            docs_df = create_docs_df(session, DOCS)
            baseline_df = operator(docs_df)
            result_df = operator(
                docs_df.select(
                    "*", *(lit("own").alias(n) for n in get_internal_column_names())
                )
            )
            rows = [row.asDict() for row in result_df.collect()]
            assert len(result_df.columns) == len(set(result_df.columns))
            assert_same_rows(
                [[row.pop(name) for name in baseline_df.columns] for row in rows],
                baseline_df,
            )
            assert {value for row in rows for value in row.values()} <= {"own"}
            plan = baseline_df._jdf.queryExecution().executedPlan().toString()
            assert name not in NATIVE_OPERATORS or not re.search(
                "Python|Pandas|Arrow", plan
            )

    yield from submit_selected_cases(request, test_operator, check_operator)


@pytest.mark.parametrize("table", ["empty", "nulls", "long", "clashing"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator(request, checks, name, table):
    checks[request.node.name].result()


@pytest.mark.parametrize("name", ["find_secrets", "redact", "passages", "bytes"])
def test_input_is_scanned_twice_even_without_broadcast(strained, name):
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_docs_df(strained, DOCS)
    OPERATORS[name](docs_df.mapInArrow(count_rows, docs_df.schema)).collect()
    assert rows_read.value == 2 * len(DOCS)
