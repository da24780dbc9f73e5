from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Doc, make_edge_case_docs, write_documents


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_docs())


@pytest.fixture(params=["data_dir", "odd_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def session(spark, strained, corpus_dir: str, odd_corpus: str):
    """Use the session with no auto-broadcast and a low hot-key threshold for the edge-case corpus."""
    return strained if corpus_dir == odd_corpus else spark


@pytest.fixture
def docs(corpus_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
