"""Helpers for building small test corpora. All texts and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = ["ka", "Lo", "mi", "ré", "tu", "ßa", "no", "vi", "日", "se", "pu", "ga"]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic random words for a seed. Different seeds rarely share words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def make_docs(texts: Iterable[str | None]) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return create_local_df(spark, docs, SCHEMA).coalesce(3)


def write_documents(data_dir: Path, docs: Sequence[Doc], n_files: int = 3) -> str:
    """Write the documents table as Parquet files under `data_dir` and return that directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
    (data_dir / "documents.parquet").mkdir()
    for i in range(n_files):
        table = pa.Table.from_pylist(
            [doc._asdict() for doc in docs[i::n_files]], schema
        )
        pq.write_table(table, data_dir / "documents.parquet" / f"part-{i}.parquet")
    return str(data_dir)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with duplicates, shared passages and lines, secrets, licenses and other edge cases."""
    article = generate_text("article", 300)
    passage = generate_text("passage", 60)
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "Two  words",
            "\n\nno\xa0break space\x1f😀 \0 x\n",
        ),
        *[article] * 4,
        *(f"{article} {generate_text(i, 1)}" for i in range(8)),
        article.upper(),
        article.replace(" ", " \t\n", 40),
        *(
            f"{generate_text(i, 40 + i)} {passage} {generate_text(-i, 30)}"
            for i in range(10, 22)
        ),
        *(
            f"{generate_text(i, 70)}\nPage {i} of  OUR site\n{generate_text(-i, 20)}"
            for i in range(30, 42)
        ),
        f"{generate_text('twice', 40)}\n{generate_text('between', 90)}\n{generate_text('twice', 40)}",
        "buy now # " * 60,
        "=" * 700,
        f"{generate_text('long', 16_360)} {passage} {generate_text('longer', 20_000)}",
        f"😀 {generate_text(50, 60)} AKIA{'EXAMPLE0' * 2} Token = \"{'0f' * 20}\" passwd:abc",
        f"{generate_text(51, 60)}\nLicensed under CC BY-NC 4.0, or the MIT License. (GNU\nGeneral Public"
        " License, version 3)",
    ]
    docs = [
        Doc(
            7 * i - 30,
            text,
            source="news" if i % 5 == 0 else "web",
            n_chars=text and len(text),
        )
        for i, text in enumerate(texts)
        if text != ""
    ]
    return [
        *docs,
        Doc(1, "", n_chars=0),
        *[Doc(1000, generate_text("repeated row", 80))] * 3,
        Doc(1001, generate_text("one id", 55)),
        Doc(1001, generate_text("two texts", 56)),
        Doc(None, generate_text("no id", 64), None, None),
        Doc(None, article),
        Doc(None, None, None, None),
        Doc(2**62, generate_text("great id", 51), source=None),
    ]
