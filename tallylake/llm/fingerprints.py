"""Similarity digests from statistically improbable features.

Entropy is computed for every 64-byte window of a text. Windows whose entropy is rare in the corpus
are unlikely to occur by chance. Each run of 64 consecutive windows votes for its rarest, and those
with enough votes become features. Features are inserted in order into a sequence of small Bloom
filters, which is base64-encoded as the digest. Similarity is based on the bits that two digests'
filters share beyond chance. See Roussev, "Data Fingerprinting with Similarity Digests" (2010).

Null texts are treated as empty. A text shorter than a window has one feature and matches only
itself. Equal texts have equal digests, but only digests built with the same ``Rarity`` are
comparable. Each text is processed independently of ids and other columns.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallylake.llm.arrays import (
    changes,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    ranges,
    mix64,
    sliding_min,
    sliding_uint64,
)
from tallylake.operators.tasks import register_pickle_by_value

WINDOW_SIZE = 64
MIN_VOTES = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Entropy is quantised to thousandths of the maximum. Windows below 10% are low-information filler.
_NUM_ENTROPY_LEVELS = 1001
_FILLER = 100
# Overlap is significant only if it exceeds chance by this many standard deviations and ~3 bits.
_SIGNIFICANCE_THRESHOLD = 5.0
_CHUNK_SIZE = 128 * 1024

# Entropy contribution of a byte that occurs n times, in fixed point so that sums are exact.
_FRACTION_BITS = 16
_PROBABILITIES = np.arange(1, WINDOW_SIZE + 1) / WINDOW_SIZE
_ENTROPY_TERMS = np.rint(
    -_PROBABILITIES
    * np.log2(_PROBABILITIES)
    / np.log2(WINDOW_SIZE)
    * (_NUM_ENTROPY_LEVELS - 1)
    * 2**_FRACTION_BITS
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS, prepend=0).astype(np.int32)


@dataclass(frozen=True)
class Rarity:
    """Frequency rank of each entropy level, where 0 is the rarest."""

    ranks: tuple[int, ...]

    @classmethod
    def of_corpus(cls, docs: DataFrame) -> "Rarity":
        """Rank entropy levels by their frequency across all windows in the corpus."""

        def count_levels(batches):
            totals = np.zeros(_NUM_ENTROPY_LEVELS + 1, np.int64)
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"], _CHUNK_SIZE):
                    levels = _compute_masked_levels(
                        *_pad_short_texts(batch["text"][chunk])
                    )
                    totals += np.bincount(levels, minlength=_NUM_ENTROPY_LEVELS + 1)
            yield pa.record_batch(
                {
                    "level": np.arange(_NUM_ENTROPY_LEVELS),
                    "windows": totals[:_NUM_ENTROPY_LEVELS],
                }
            )

        register_pickle_by_value()
        partial_counts = docs.select("text").mapInArrow(
            count_levels, "level long, windows long"
        )
        counts = dict(partial_counts.groupBy("level").sum("windows").collect())
        order = sorted(
            range(_NUM_ENTROPY_LEVELS),
            key=lambda level: (level < _FILLER, counts.get(level, 0)),
        )
        return cls(tuple(np.argsort(order).tolist()))

    def digest(self, text: Column | str = "text") -> Column:
        """Return the digest of the full text, about 4% of its size and at least 344 characters."""
        ranks = np.array([*self.ranks, _NUM_ENTROPY_LEVELS], np.int64)

        def digest_batch(texts: pa.Array) -> pa.Array:
            parts = (
                _compute_digests(texts[chunk], ranks)
                for chunk in iter_chunk_slices(texts, _CHUNK_SIZE)
            )
            return pa.array([digest for part in parts for digest in part], pa.string())

        register_pickle_by_value()
        return arrow_udf(digest_batch, "string")(text)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of features two digests share, from 0 to 1; null if either is null."""

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [compare_digests(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    register_pickle_by_value()
    return arrow_udf(compare_batch, "double")(left, right)


def compare_digests(digest_a: str, digest_b: str) -> float:
    """Score two digests by comparing all pairs of Bloom filters, as shared text may have moved."""
    left, right = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted((digest_a, digest_b), key=len)
    )
    left_bits, right_bits = (
        np.bitwise_count(side).sum(1, dtype=float) for side in (left, right)
    )
    matched, matched_right = 0.0, np.zeros(len(right))
    for left_filter, bits in zip(left, left_bits.tolist()):
        expected = bits * right_bits / FILTER_BITS
        excess = np.bitwise_count(left_filter & right).sum(1) - expected
        max_overlap = np.minimum(bits, right_bits)
        overlap = max_overlap * (excess / (max_overlap - expected))
        std_dev = np.sqrt(
            expected * (1 - bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
        )
        is_noise = excess < np.maximum(_SIGNIFICANCE_THRESHOLD * std_dev, 2.5)
        overlap[is_noise & (overlap < np.maximum(bits, right_bits))] = 0
        matched += min(overlap.sum(), bits)
        matched_right += overlap
    matched = min(matched, np.minimum(matched_right, right_bits).sum())
    return float(2 * matched / (left_bits.sum() + right_bits.sum()))


def compute_entropy_levels(data: np.ndarray) -> np.ndarray:
    """Return the entropy level of each full sliding window.

    The entropy delta of a byte depends only on how many other bytes in the window have the same
    value. These counts are vectorised over all bytes, both as they enter and leave the window.
    """
    entering, leaving = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        entering[distance:] += matches
        leaving[:-distance] += matches
    deltas = _ENTROPY_DELTAS.take(entering)
    deltas[WINDOW_SIZE:] -= _ENTROPY_DELTAS.take(leaving[:-WINDOW_SIZE])
    return (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :] >> _FRACTION_BITS
    ).astype(np.int16)


def _pad_short_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, padding short texts to one window with 0xFF (unused in UTF-8)."""
    data, offsets = flatten_bytes(texts)
    pad_lengths = np.maximum(WINDOW_SIZE - np.diff(offsets), 0)
    if pad_lengths.any():
        data = np.insert(data, np.repeat(offsets[1:], pad_lengths), 0xFF)
    return data, offsets + lengths_to_offsets(pad_lengths)


def _compute_masked_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each window's entropy level, or ``_NUM_ENTROPY_LEVELS`` if it overruns its text."""
    starts = range(0, len(data) - WINDOW_SIZE + 1, 2 * _CHUNK_SIZE)
    parts = [
        compute_entropy_levels(data[start : start + 2 * _CHUNK_SIZE + WINDOW_SIZE - 1])
        for start in starts
    ]
    levels = np.concatenate([*parts, np.zeros(WINDOW_SIZE - 1, np.int16)])
    levels[offsets[1:, None] - np.arange(1, WINDOW_SIZE)] = _NUM_ENTROPY_LEVELS
    return levels


def _select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return feature start offsets, at least one per text as its rarest window always qualifies."""
    levels = np.pad(
        _compute_masked_levels(data, offsets),
        (WINDOW_SIZE - 1, 0),
        constant_values=_NUM_ENTROPY_LEVELS,
    )
    shift = len(levels).bit_length()
    dtype = np.min_scalar_type((_NUM_ENTROPY_LEVELS + 1) << shift)
    keys = (ranks << shift).astype(dtype).take(levels) | np.arange(
        len(levels), dtype=dtype
    )
    min_keys = sliding_min(keys, WINDOW_SIZE)
    run_starts = np.flatnonzero(changes(min_keys))
    selected = run_starts[np.diff(run_starts, append=len(min_keys)) >= MIN_VOTES]
    return min_keys[selected].astype(np.int64) % 2**shift - (WINDOW_SIZE - 1)


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    data, offsets = _pad_short_texts(texts)
    starts = _select_features(data, offsets, ranks)
    words = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, WINDOW_SIZE, 8):
        hashes = mix64(hashes + words[starts + byte_offset] + np.uint64(1))

    # Deduplicate features within each text, keeping the first occurrence.
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    first_idx = np.sort(
        np.unique(hashes + text_idx.view(np.uint64), return_index=True)[1]
    )
    hashes = hashes[first_idx]
    text_idx = text_idx[first_idx]
    counts = np.bincount(text_idx, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_idx = (
        filter_offsets[text_idx]
        + ranges(np.zeros_like(counts), counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_idx, bit_idx] = True
    packed = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    return [base64.b64encode(filters).decode() for filters in packed]
