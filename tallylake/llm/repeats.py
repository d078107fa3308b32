"""Exact substring deduplication using sharded run-length indexes.

A window is ``length`` consecutive bytes of one text. It is a repeat if the same bytes occur in a
document with a smaller doc_id, or start earlier in the same document. A corpus does not fit in a
single index, so windows are partitioned into shards:

1. Compute each window's anchor (minimizer): the minimum hash over its substrings of one third the
   window length. Identical windows share an anchor, as do long runs of consecutive windows. A
   window whose anchor occurs only once has no duplicates and is filtered out.
2. Route all windows with the same anchor to the same shard. Anchors that first occur close together
   are co-located, so a copied passage is shuffled in long contiguous pieces.
3. Build a ``RunLengthIndex`` over each shard's pieces and mark repeats from its matching statistics.
4. Salt hot anchors across many shards to handle skew. The first occurrences in each shard are
   reprocessed with the whole window as the anchor, until one occurrence of each window remains.

Hashes are used only for routing; every repeat is verified on the bytes. Null texts are treated as
empty. Null ids sort last, and texts with the same id are ordered by hash. Rows with the same doc_id
and text count as one document and all receive the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.arrays import (
    to_binary_array,
    changes,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    ranges,
    sliding_min,
    sliding_uint64,
)
from tallylake.llm.corpus import DOC_KEY, join_decisions, join_narrow, key_columns
from tallylake.llm.run_length_index import RunLengthIndex
from tallylake.llm.spans import bind
from tallylake.operators.tasks import (
    repartition_across_cores,
    register_pickle_by_value,
    task_count,
)
from tallylake.scratch import materialize
from tallylake.session import unless_set

# Maximum windows per part (a chunk of a long text) and per piece (a string in a shard's index).
_PART_WINDOWS = 32_768
_PIECE_WINDOWS = 640
_NEIGHBOURHOOD = 2_048
_CHUNK_SIZE = 64 * 1024
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class RoutingConfig:
    """Sharding and skew thresholds. These affect performance only, not results.

    An anchor with more than ``few`` runs is routed independently of its neighbours, and one with
    more than ``many`` is salted into buckets of that size. Each shard's index holds about
    ``shard_windows`` windows.
    """

    few: int = 32
    many: int = 256
    shard_windows: int = 250_000


def remove_repeats(
    docs: DataFrame, length: int = 100, config: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Add ``removed`` and ``kept`` columns to the documents, overwriting them if present.

    ``removed`` lists the maximal UTF-8 byte ranges covered by repeats, each with a start and an
    exclusive end. ``kept`` holds the remaining bytes, and may begin or end mid-character.
    """
    repeats = find_repeated_windows(docs, length, config)
    sorted_runs = sort_array(collect_list(struct("start", "end")))
    removed_spans = materialize(
        repeats.groupBy(DOC_KEY).agg(bind(sorted_runs, _merged).alias("removed"))
    )
    joined = join_decisions(docs, removed_spans, "left")
    spans = nvl("removed", array().cast(removed_spans.schema["removed"].dataType))
    content = nvl(col("doc.text"), lit("")).cast("binary")
    doc = (
        col("doc")
        .withField("removed", spans)
        .withField("kept", _remove_spans(content, spans))
    )
    return joined.select(doc.alias("doc")).select("doc.*")


def find_repeated_windows(
    docs: DataFrame, length: int, config: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Return the ``DOC_KEY`` and byte range of each run of consecutive repeated windows."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    register_pickle_by_value()
    parts = _parts(docs, length)
    anchor_length = max(length // 3, 1)
    repeat_dfs = []
    with unless_set(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        while not repeat_dfs or not parts.isEmpty():
            pass_result = materialize(
                _run_detection_pass(parts, length, anchor_length, config)
            )
            repeat_dfs.append(
                pass_result.filter(col("content").isNull()).select(
                    *DOC_KEY, "start", "end"
                )
            )
            parts, anchor_length = (
                pass_result.filter(col("content").isNotNull()).drop("end"),
                length,
            )
    return reduce(DataFrame.union, repeat_dfs)


def _parts(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping parts so that each window is contained in exactly one."""
    texts = docs.filter(octet_length("text") >= length).select(
        "doc_id", *key_columns(), col("text").cast("binary").alias("content")
    )
    starts = sequence(lit(0), F.length("content") - length, lit(_PART_WINDOWS))
    content = substring("content", col("start") + 1, lit(_PART_WINDOWS + length - 1))
    return texts.withColumn("start", explode(starts)).select(
        "doc_id", *DOC_KEY, "start", content.alias("content")
    )


def _run_detection_pass(
    parts: DataFrame, length: int, anchor_length: int, config: RoutingConfig
) -> DataFrame:
    """Return runs of confirmed repeats (null content) and runs to reprocess (non-null content)."""
    parts = parts.withColumn("part", xxhash64(*DOC_KEY, "start"))
    routes = materialize(_route_windows(parts, length, anchor_length, config))
    num_windows = routes.agg(F.sum("windows")).first()[0] or 0
    shards = max(num_windows // config.shard_windows, task_count(parts.sparkSession))

    position_ddl = parts.select("doc_id", *DOC_KEY, "start").schema.toNullable().toDDL()
    pieces = join_narrow(parts, routes.drop("windows"), ["part"]).mapInArrow(
        partial(_split_into_pieces, length=length, shards=shards),
        f"{position_ddl}, content binary, shard long, is_share boolean",
    )
    return (
        repartition_across_cores(pieces, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _mark_shard_repeats(table, length),
            f"{position_ddl}, end int, content binary",
        )
    )


def _route_windows(
    parts: DataFrame, length: int, anchor_length: int, config: RoutingConfig
) -> DataFrame:
    """Assign a routing group to each run of windows with a recurring anchor, collected per part."""
    anchors = materialize(
        parts.select("part", "content").mapInArrow(
            partial(_find_anchors, length=length, anchor_length=anchor_length),
            "anchor long, part long, first int, count int, recurs boolean",
        )
    )
    locality_key = xxhash64("part", floor(col("first") / _NEIGHBOURHOOD))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum(col("recurs").cast("long") + 1).alias("runs"),
        F.min(locality_key).alias("home"),
    )
    candidates = join_narrow(
        anchors, materialize(anchor_stats.filter(col("runs") > 1)), ["anchor"]
    )
    salt = pmod(xxhash64("part", "first", "runs"), ceil(col("runs") / config.many))
    group_key = when(col("runs") <= min(config.few, config.many), col("home"))
    route = struct(
        "first",
        "count",
        group_key.otherwise(xxhash64("anchor", salt)).alias("group"),
        (col("runs") > config.many).alias("is_share"),
    )
    return candidates.groupBy("part").agg(
        sort_array(collect_set(route)).alias("routes"), F.sum("count").alias("windows")
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor_batches = [
            _compute_anchor_runs(batch[row_slice], length, anchor_length)
            for row_slice in iter_chunk_slices(batch["content"], _CHUNK_SIZE)
        ]
        yield from pa.Table.from_batches(anchor_batches).combine_chunks().to_batches()


def _compute_anchor_runs(
    parts: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    """Group consecutive windows with the same anchor into runs.

    ``recurs`` is true if the anchor occurs at more than one position within the run.
    """
    data, offsets = flatten_bytes(parts["content"])
    hashes = _substring_hashes(data, anchor_length)
    anchors = sliding_min(hashes, length - anchor_length + 1)
    is_boundary = changes(anchors)
    is_boundary[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
    is_boundary[offsets[:-1]] = True

    starts = np.flatnonzero(is_boundary)
    part_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = offsets[part_idx + 1] - length + 1
    starts, part_idx, stops = (
        column[starts < stops] for column in (starts, part_idx, stops)
    )
    local_starts = starts - offsets[part_idx]
    run_idx = np.flatnonzero(
        changes(anchors[starts], part_idx, local_starts // _PIECE_WINDOWS)
    )
    counts = (
        np.minimum(np.append(starts[run_idx][1:], len(anchors)), stops[run_idx])
        - starts[run_idx]
    )
    return pa.record_batch(
        {
            "anchor": anchors[starts[run_idx]].view(np.int64),
            "part": parts["part"].to_numpy()[part_idx[run_idx]],
            "first": local_starts[run_idx].astype(np.int32),
            "count": counts.astype(np.int32),
            "recurs": np.diff(run_idx, append=len(starts)) > 1,
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(
        2 ** (8 * width) - 1
    )
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] * np.uint64(_GOLDEN_RATIO + 2 * width)
        mixed ^= mixed >> 32
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return hashes * np.uint64(_GOLDEN_RATIO)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.take(
            np.unique(_get_part_keys(batch), return_index=True, axis=0)[1]
        )
        for row_slice in iter_chunk_slices(batch["content"], 8 * _CHUNK_SIZE):
            yield _build_pieces(batch[row_slice], length, shards)


def _build_pieces(parts: pa.RecordBatch, length: int, shards: int) -> pa.RecordBatch:
    """Extract the routed windows' bytes, merging adjacent windows for the same shard into pieces."""
    data, offsets = flatten_bytes(parts["content"])
    first, count, group, is_salted = (
        field.to_numpy(zero_copy_only=False)
        for field in parts["routes"].flatten().flatten()
    )
    part_idx = np.repeat(
        np.arange(len(parts)), parts["routes"].value_lengths().to_numpy()
    )
    shard = group % shards
    is_run_start = changes(part_idx, shard, is_salted)
    is_run_start[1:] |= first[1:] != (first + count)[:-1]
    run_idx = np.flatnonzero(is_run_start)
    # Clamp to the part's end: parts with colliding hashes also receive each other's routes.
    stops = np.minimum(
        first[run_idx] + np.add.reduceat(count, run_idx),
        np.diff(offsets)[part_idx[run_idx]] - length + 1,
    )

    piece_counts = np.maximum(-((first[run_idx] - stops) // _PIECE_WINDOWS), 0)
    run_idx = np.repeat(run_idx, piece_counts)
    stops = np.repeat(stops, piece_counts)
    starts = (
        first[run_idx]
        + ranges(np.zeros_like(piece_counts), piece_counts) * _PIECE_WINDOWS
    )
    sizes = np.minimum(stops - starts, _PIECE_WINDOWS) + length - 1
    content = to_binary_array(
        data[ranges(offsets[part_idx[run_idx]] + starts, sizes)],
        lengths_to_offsets(sizes),
    )
    piece_columns = {
        "content": content,
        "shard": shard[run_idx],
        "is_share": is_salted[run_idx],
    }
    return pa.record_batch(
        _to_document_positions(parts, part_idx[run_idx], starts) | piece_columns
    )


def _mark_shard_repeats(pieces: pa.Table, length: int) -> pa.Table:
    """Index a shard's pieces in corpus order and return repeated runs and runs to reprocess."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
    )
    pieces = pieces.filter(changes(*_get_part_keys(pieces).T))
    data, offsets = flatten_bytes(pieces["content"])
    repeat_mask = _compute_repeat_mask(
        pieces["content"].combine_chunks(), np.diff(offsets), length
    )

    is_run_start = changes(repeat_mask)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = offsets[piece_idx + 1] - length + 1
    counts = np.minimum(np.append(starts[1:], len(is_run_start)), stops) - starts
    output_mask = (counts > 0) & (
        repeat_mask[starts] | pieces["is_share"].to_numpy()[piece_idx]
    )
    starts, piece_idx, sizes = (
        starts[output_mask],
        piece_idx[output_mask],
        counts[output_mask] + length - 1,
    )

    positions = _to_document_positions(pieces, piece_idx, starts - offsets[piece_idx])
    content = [
        None if is_repeat else data[start : start + size].tobytes()
        for is_repeat, start, size in zip(
            repeat_mask[starts].tolist(), starts.tolist(), sizes.tolist()
        )
    ]
    ends = (positions["start"] + sizes).astype(np.int32)
    return pa.table(
        positions | {"end": ends, "content": pa.array(content, pa.binary())}
    )


def _compute_repeat_mask(
    contents: pa.Array, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over the pieces' bytes that is true where a repeated window starts.

    Only the first two copies of a piece are indexed, since later copies have the same result as
    the second.
    """
    content_ids = contents.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(content_ids), bool)
    is_duplicate[np.unique(content_ids, return_index=True)[1]] = False
    _, first_idx, inverse_idx = np.unique(
        2 * content_ids + is_duplicate, return_index=True, return_inverse=True
    )
    indexed_rows = np.sort(first_idx)
    index = RunLengthIndex(*flatten_bytes(contents.take(indexed_rows)))
    representative_idx = np.searchsorted(indexed_rows, first_idx[inverse_idx])
    return index.repeated(length)[ranges(index.starts[representative_idx], sizes)]


def _get_part_keys(parts: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([parts[name].to_numpy() for name in (*DOC_KEY, "start")])


def _to_document_positions(
    parts: pa.Table | pa.RecordBatch, part_idx: np.ndarray, offsets: np.ndarray
) -> dict:
    """Convert (part index, offset in part) pairs to document keys and start offsets."""
    start = (parts["start"].to_numpy()[part_idx] + offsets).astype(np.int32)
    return {name: parts[name].take(part_idx) for name in ("doc_id", *DOC_KEY)} | {
        "start": start
    }


def _merged(runs: Column) -> Column:
    """Merge overlapping or adjacent runs. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs, lambda run, i: nvl(get(runs, i - 1)["end"] < run["start"], lit(True))
    )
    last_runs = F.filter(
        runs, lambda run, i: nvl(run["end"] < get(runs, i + 1)["start"], lit(True))
    )
    return zip_with(
        first_runs,
        last_runs,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the spans from binary content.

    The remaining slices are cast to strings for concatenation, which preserves their bytes.
    """

    def concat_gaps(data: Column) -> Column:
        def get_gap_before(span: Column, i: Column) -> Column:
            gap_start = nvl(get(spans, i - 1)["end"], lit(0))
            return substring(data, gap_start + 1, span["start"] - gap_start).cast(
                "string"
            )

        tail = substr(data, nvl(array_max(spans["end"]), lit(0)) + 1).cast("string")
        return concat_ws("", transform(spans, get_gap_before), tail).cast("binary")

    return bind(content, concat_gaps)
