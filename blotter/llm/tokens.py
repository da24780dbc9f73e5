"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.arrays import split_by_size
from blotter.llm.documents import document_id, text_bytes
from blotter.llm.encoders import TextEncoder, create_encoder

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_OUTPUT_BATCH_BYTES = 1 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Each document is tokenized in full and `eos_token_id` is appended. Documents longer than
    `max_tokens` are split into chunks of that length; only the first chunk may be shorter. `start`
    is the chunk's token offset, and `ids` holds its token ids as little-endian uint32 values.

    `tokenizer_file` is the local path of a `tokenizers` JSON file. It defaults to
    `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.

    Null or empty text yields only the EOS token. Each row is treated as a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    encoder = create_encoder(Path(path).read_text(encoding="utf-8"))
    return docs.select(document_id(), text_bytes().alias("body")).mapInArrow(
        partial(_pieces, encoder, max_tokens, eos_token_id),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def _pieces(
    encoder: TextEncoder,
    max_tokens: int,
    eos_token_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = encoder.encode_all(batch["body"])
        for docs in split_by_size(batch, "body", _OUTPUT_BATCH_BYTES):
            rows = []
            for doc_id in docs["doc_id"].to_pylist():
                ids = np.concatenate(
                    [next(encoded), np.uint32([eos_token_id])], dtype="<u4"
                )
                first_chunk_end = (len(ids) - 1) % max_tokens + 1
                bounds = pairwise(
                    [0, *range(first_chunk_end, len(ids) + 1, max_tokens)]
                )
                for chunk_index, (start, end) in enumerate(bounds):
                    rows.append(
                        (
                            doc_id,
                            chunk_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=_PIECE_SCHEMA
            )
