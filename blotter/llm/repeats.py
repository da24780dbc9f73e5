"""Spark pipeline that finds all occurrences of repeated text, for any `RepeatSearch`.

1. Texts are deduplicated, split into overlapping passages and materialized in bundles.
2. Each bundle emits its distinct seed hashes (four bytes and a count each) to the buckets of a
   hash index. Each bucket returns its hits: indexed seeds that occur more than once.
3. Only the text around hits is extracted, shuffled and compared exactly. Seed hash collisions
   therefore add work but never change the result.
4. Seed groups larger than `group_limit` are salted into splits. Windows with no earlier duplicate
   in their own split are then matched across splits by a 128-bit digest.

Task memory is bounded by one bundle, bucket or segment batch (`lot`), however often a passage
repeats. The input is read twice: once to find repeats and once to apply the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.arrays import (
    find_equal_runs,
    concat_ranges,
    split_by_label,
    split_by_size,
    find_true_runs,
)
from blotter.llm.documents import (
    document_id,
    merge_spans,
    stored,
    text_bytes,
    nest_columns,
)
from blotter.llm.windows import (
    SeedRuns,
    RepeatSearch,
    SeedHasher,
    Segments,
    PassageBatch,
)
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

MAX_GROUP_SIZE = 500

_PASSAGE_WINDOWS = 1 << 14
_BUNDLE_BYTES = 1 << 22
_PROBES_PER_BUCKET = 500_000
_MIN_BUCKETS = 64
_LOT_SEGMENTS = 2_000

# A start position in the corpus. Sorting by these columns gives corpus order.
_POSITION_FIELDS = {
    "first_id": pa.int64(),
    "tie": pa.int32(),
    "text_no": pa.int64(),
    "start": pa.int32(),
}
_TEXT_FIELDS = {"text_digest": pa.binary(), "copies": pa.int64(), "n_units": pa.int32()}
_PASSAGE_SCHEMA = pa.schema(
    _POSITION_FIELDS | _TEXT_FIELDS | {"bundle": pa.int64(), "body": pa.binary()}
)
_PROBE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "bundle": pa.int64(),
        "tags": pa.binary(),
        "tallies": pa.binary(),
    }
)
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["bundle", "seed_key", "in_bundle", "in_corpus"], pa.int64())
)
_SEGMENT_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {"group": pa.int64(), "is_split": pa.bool_()}
    | {"lead": pa.int32(), "length": pa.int32(), "body": pa.binary()}
)
_FINDING_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"end": pa.int32(), "open_digest": pa.binary()}
)


def with_repeated_spans(
    docs: DataFrame,
    search: RepeatSearch,
    keep_first: bool,
    group_limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Nest each document in `row` and add `spans`: maximal unit ranges in repeated windows."""
    repeats = _find_repeats_by_text(docs, search, keep_first, group_limit)
    keyed_docs = nest_columns(
        docs, text_digest=_digest(text_bytes()), own_id=_sortable_id()
    )
    joined = lookup_join(
        keyed_docs, repeats, ["text_digest"], spread_by=["own_id"], counted_in="copies"
    )
    is_duplicate = col("own_id") > col("first_id") if keep_first else col("copies") > 1
    full_span = array(struct(lit(0).alias("start"), col("n_units").alias("end")))
    has_window = col("n_units") >= search.window
    spans = when(is_duplicate & has_window, full_span).otherwise(
        coalesce("spans", array())
    )
    return joined.select("row", spans.alias("spans"))


def total_span_length(spans_col: str) -> Column:
    """Return the total number of units covered by an array of spans."""
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


@stored
def _find_repeats_by_text(
    docs: DataFrame, search: RepeatSearch, keep_first: bool, group_limit: int
) -> DataFrame:
    """Return one row per distinct text with `spans` or multiple `copies`, regardless of length."""
    all_passages = _materialize_passages(docs, search)
    texts = all_passages.where("start = 0").select("text_no", "first_id", *_TEXT_FIELDS)
    passages = all_passages.where("body IS NOT NULL")
    n_probes = _sum_column(texts, "n_units") * search.probes_per_unit
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_probes / _PROBES_PER_BUCKET))
    hits = materialize(
        passages.select("bundle", "body")
        .mapInArrow(
            partial(_build_probes, search, n_buckets), from_arrow_schema(_PROBE_SCHEMA)
        )
        .groupBy("bucket")
        .applyInArrow(_find_probe_hits, from_arrow_schema(_HIT_SCHEMA))
    )

    def extract_bundle_segments(bundle: pa.Table, bundle_hits: pa.Table) -> pa.Table:
        return _extract_segments(
            search, _BundleHits(bundle_hits, n_buckets), group_limit, bundle
        )

    def compare_batch(batch: pa.Table) -> pa.Table:
        return _find_repeats_in_batch(search, keep_first, batch)

    n_batches = _sum_column(hits, "in_bundle") // _LOT_SEGMENTS + 1
    findings = materialize(
        passages.select("bundle", *_POSITION_FIELDS, "body")
        .groupBy("bundle")
        .cogroup(hits.groupBy("bundle"))
        .applyInArrow(extract_bundle_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .withColumn("lot", pmod(xxhash64("group"), lit(n_batches)))
        .groupBy("lot")
        .applyInArrow(compare_batch, from_arrow_schema(_FINDING_SCHEMA))
    )
    repeats = findings.where("open_digest IS NULL").unionByName(
        _find_repeats_across_splits(findings, keep_first)
    )
    spans = merge_spans(repeats.select("text_no", "start", "end"), "text_no")
    return texts.join(spans, "text_no", "left").where("copies > 1 OR spans IS NOT NULL")


def _materialize_passages(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    texts = (
        docs.select(text_bytes().alias("body"), _sortable_id().alias("own_id"))
        .groupBy("body")
        .agg(F.min("own_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"tie": F.hash("body"), "text_digest": _digest(col("body"))})
        .withColumn("text_no", monotonically_increasing_id())
    )
    passages = texts.mapInArrow(
        partial(_split_into_passages, search), from_arrow_schema(_PASSAGE_SCHEMA)
    )
    bundle_id = xxhash64(spark_partition_id(), "bundle")
    return materialize(passages.withColumn("bundle", bundle_id), compression="zstd")


def _find_repeats_across_splits(findings: DataFrame, keep_first: bool) -> DataFrame:
    """Return windows that have a duplicate in another split of their group."""
    position = struct(*_POSITION_FIELDS)
    windows = findings.where("open_digest IS NOT NULL")
    digest_stats = windows.groupBy("open_digest").agg(
        count("*").alias("n"), F.min(position).alias("first")
    )
    repeated = lookup_join(
        windows, digest_stats.where("n > 1"), ["open_digest"], "inner"
    )
    if keep_first:
        repeated = repeated.where(position > col("first"))
    return repeated.select(*findings.columns)


def _sortable_id() -> Column:
    return coalesce(document_id(), lit(2**63 - 1))


def _digest(body: Column) -> Column:
    return unhex(sha2(body, 256))


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _split_into_passages(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping passages so that each window is in exactly one passage.

    Texts shorter than a window are dropped. If duplicated, a null-body row preserves their count.
    """
    bytes_written = 0
    for batch in batches:
        for texts in split_by_size(batch, "body", _BUNDLE_BYTES):
            passages = []
            for text in texts.to_pylist():
                body = search.normalise(text["body"])
                offsets = search.unit_offsets(np.frombuffer(body, np.uint8))
                text["n_units"] = len(offsets) - 1
                if text["n_units"] < search.window and text["copies"] > 1:
                    passages.append(text | {"start": 0, "body": None})
                for start in range(0, len(offsets) - search.window, _PASSAGE_WINDOWS):
                    end = min(
                        start + _PASSAGE_WINDOWS + search.window - 1, text["n_units"]
                    )
                    passage = body[offsets[start] : offsets[end]]
                    bundle_id = bytes_written // _BUNDLE_BYTES
                    passages.append(
                        text | {"start": start, "bundle": bundle_id, "body": passage}
                    )
                    bytes_written += len(passage)
            yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)


def _seed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each hash as a bucket id (high bits) and a tag within that bucket (low 32 bits)."""
    tags = hashes >> 32
    mixed = ((hashes ^ tags) * 0xD6E8FEB86659FD93) >> 32
    buckets = (mixed * n_buckets) >> 32
    return ((buckets << 32) | tags).view(np.int64)


def _build_probes(
    search: RepeatSearch, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per bundle and bucket. `tallies` holds `2 * count + is_indexed` per seed."""
    hasher = SeedHasher(search)
    for batch in batches:
        for bundle in split_by_label(batch, batch["bundle"].to_numpy()):
            flagged_keys = []
            for passage_batch in hasher.stretches(bundle):
                positions, is_indexed = search.probes(passage_batch)
                keys = _seed_keys(passage_batch.seed_hashes[positions], n_buckets)
                flagged_keys.append(2 * keys + is_indexed)
            flagged_keys = np.sort(np.concatenate(flagged_keys))
            starts, ends = find_equal_runs(flagged_keys >> 1)
            keys = flagged_keys[starts] >> 1
            tags = keys.astype(np.uint32)
            flagged_counts = (
                2 * (ends - starts) + (flagged_keys[ends - 1] & 1)
            ).astype(np.uint32)
            bucket_starts, _ = find_equal_runs(keys >> 32)
            columns = {
                "bucket": keys[bucket_starts] >> 32,
                "bundle": np.full(len(bucket_starts), bundle["bundle"][0].as_py()),
                "tags": [
                    chunk.tobytes() for chunk in np.split(tags, bucket_starts[1:])
                ],
                "tallies": [
                    chunk.tobytes()
                    for chunk in np.split(flagged_counts, bucket_starts[1:])
                ],
            }
            yield pa.record_batch(columns, schema=_PROBE_SCHEMA)


def _find_probe_hits(bucket: pa.Table) -> pa.Table:
    """Return each bundle's seeds that are indexed in any bundle and occur more than once."""
    tag_buffers = bucket["tags"].to_pylist()
    tags = np.frombuffer(b"".join(tag_buffers), np.uint32).astype(np.int64)
    flagged_counts = np.frombuffer(b"".join(bucket["tallies"].to_pylist()), np.uint32)
    bundle_ids = np.repeat(
        bucket["bundle"].to_numpy(), [len(buffer) // 4 for buffer in tag_buffers]
    )

    # Sorting values with their index in the low bits is several times faster than an argsort.
    entries = np.sort((tags << 31) | np.arange(len(tags)))
    order = entries & (2**31 - 1)
    starts, ends = find_equal_runs(entries >> 31)
    sorted_counts = flagged_counts[order].astype(np.int64)
    totals = np.add.reduceat(sorted_counts >> 1, starts)
    is_hit = (totals > 1) & (np.add.reduceat(sorted_counts & 1, starts) > 0)
    bundles_per_hit = (ends - starts)[is_hit]
    hit_indices = order[concat_ranges(starts[is_hit], bundles_per_hit)]
    columns = {
        "bundle": bundle_ids[hit_indices],
        "seed_key": (bucket["bucket"][0].as_py() << 32) | tags[hit_indices],
        "in_bundle": flagged_counts[hit_indices] >> 1,
        "in_corpus": np.repeat(totals[is_hit], bundles_per_hit),
    }
    return pa.table(columns, schema=_HIT_SCHEMA)


class _BundleHits:
    """Lookup table of seed index hits for one bundle."""

    def __init__(self, rows: pa.Table, n_buckets: int) -> None:
        self.keys, first_indices = np.unique(
            rows["seed_key"].to_numpy(), return_index=True
        )
        self.in_corpus = rows["in_corpus"].to_numpy()[first_indices]
        self._index = pd.Index(self.keys)
        self._n_buckets = n_buckets

    def find(self, passage_batch: PassageBatch, positions: np.ndarray) -> np.ndarray:
        """Return the hit index of the seed at each position, or -1 if it is not a hit."""
        return self._index.get_indexer(
            _seed_keys(passage_batch.seed_hashes[positions], self._n_buckets)
        )

    def holds(self, passage_batch: PassageBatch, positions: np.ndarray) -> np.ndarray:
        return self.find(passage_batch, positions) >= 0


def _extract_segments(
    search: RepeatSearch, hits: _BundleHits, group_limit: int, bundle: pa.Table
) -> pa.Table:
    """Return the text and comparison group of each run of windows whose selected seed is a hit."""
    hasher = SeedHasher(search)
    segments = []
    for passage_batch in (
        chunk for batch in bundle.to_batches() for chunk in hasher.stretches(batch)
    ):
        seed_runs = search.claims(passage_batch, partial(hits.holds, passage_batch))
        seeds, starts, ends, bodies = _extract_seed_run_text(
            passage_batch, seed_runs, search.window
        )
        passage_indices = (
            np.searchsorted(passage_batch.passage_offsets, starts, "right") - 1
        )
        columns = {
            name: passage_batch.passages[name].to_numpy()[passage_indices]
            for name in _POSITION_FIELDS
        }
        columns["start"] = (
            columns["start"] + starts - passage_batch.passage_offsets[passage_indices]
        )

        hit_indices = hits.find(passage_batch, seeds)
        n_splits = (hits.in_corpus[hit_indices] - 1) // group_limit + 1
        salt = (
            _hash_values(_hash_values(columns["text_no"]) + columns["start"]) % n_splits
        )
        columns |= {
            "group": hits.keys[hit_indices] + salt,
            "is_split": n_splits > 1,
            "lead": seeds - starts,
            "length": ends - starts,
            "body": bodies,
        }
        segments.append(pa.record_batch(columns, schema=_SEGMENT_SCHEMA))
    return pa.Table.from_batches(segments, _SEGMENT_SCHEMA)


def _extract_seed_run_text(
    passage_batch: PassageBatch, seed_runs: SeedRuns, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the seed, start, end and body of each seed run's segment.

    Text with a short period yields consecutive identical segments. Only the first two need to be
    compared; the rest are known duplicates and are merged into one segment with a null body.
    """
    starts = seed_runs.first_windows
    ends = seed_runs.last_windows + window
    bodies = list(
        _iter_slices(
            passage_batch.data.tobytes(), passage_batch.unit_offsets, starts, ends
        )
    )
    repeats_previous = np.zeros(len(bodies), bool)
    repeats_previous[1:] = list(map(eq, bodies, bodies[1:]))
    repeats_previous[1:] &= starts[1:] == seed_runs.last_windows[:-1] + 1
    is_known_repeat = repeats_previous & np.roll(repeats_previous, 1)
    _, run_starts, run_ends = find_true_runs(is_known_repeat[None])
    ends[run_starts] = ends[run_ends - 1]
    keep_mask = ~is_known_repeat
    keep_mask[run_starts] = True
    bodies = pa.array(bodies, pa.binary(), mask=is_known_repeat).filter(keep_mask)
    return seed_runs.seeds[keep_mask], starts[keep_mask], ends[keep_mask], bodies


def _find_repeats_in_batch(
    search: RepeatSearch, keep_first: bool, batch: pa.Table
) -> pa.Table:
    known_repeats = batch.filter(batch["body"].is_null())
    candidates = batch.drop_null()
    spans = {name: known_repeats[name] for name in _POSITION_FIELDS}
    spans |= {
        "end": pc.add(known_repeats["start"], known_repeats["length"]),
        "open_digest": known_repeats["body"],
    }
    findings = (
        [_compare_segments(search, keep_first, candidates)] if len(candidates) else []
    )
    return pa.concat_tables([pa.table(spans, schema=_FINDING_SCHEMA), *findings])


def _compare_segments(
    search: RepeatSearch, keep_first: bool, batch: pa.Table
) -> pa.Table:
    """Return the repeats in a batch of complete groups, plus unresolved windows with digests."""
    batch = batch.sort_by([(name, "ascending") for name in _POSITION_FIELDS])
    numeric_columns = (batch[name].to_numpy() for name in ("group", "lead", "length"))
    segments = Segments(*numeric_columns, batch["body"].combine_chunks())
    has_earlier, has_duplicate = search.compare(segments)
    max_seed_offset = search.window - search.seed

    def build_findings(
        rows: np.ndarray, first_windows: np.ndarray, last_windows: np.ndarray, digests
    ) -> pa.Table:
        position = {name: batch[name].to_numpy()[rows] for name in _POSITION_FIELDS}
        origin = position["start"] + segments.leads[rows] - max_seed_offset
        span = {
            "start": origin + first_windows,
            "end": origin + last_windows + search.window,
        }
        return pa.table(
            position | span | {"open_digest": digests}, schema=_FINDING_SCHEMA
        )

    rows, starts, ends = find_true_runs(has_earlier if keep_first else has_duplicate)
    repeats = build_findings(rows, starts, ends - 1, pa.nulls(len(rows), pa.binary()))

    split_rows = np.flatnonzero(batch["is_split"].to_numpy())
    is_unresolved = (
        segments.columns_held(max_seed_offset, max_seed_offset + 1, search.window)
        & ~has_earlier
    )
    rows, windows = np.nonzero(is_unresolved[split_rows])
    text = b"".join(segments.bodies.take(split_rows).to_pylist())
    lengths = segments.lengths[split_rows]
    starts = (
        np.cumsum(lengths) - lengths + segments.leads[split_rows] - max_seed_offset
    )[rows] + windows
    offsets = search.unit_offsets(np.frombuffer(text, np.uint8))
    digests = map(
        xxhash.xxh3_128_digest,
        _iter_slices(text, offsets, starts, starts + search.window),
    )
    return pa.concat_tables(
        [repeats, build_findings(split_rows[rows], windows, windows, list(digests))]
    )


def _iter_slices(
    text: bytes, unit_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    for start, end in zip(
        unit_offsets[starts].tolist(), unit_offsets[ends].tolist(), strict=True
    ):
        yield text[start:end]


def _hash_values(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values).view(np.int64)
