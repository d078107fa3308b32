"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each sliding
window of a document is compressed twice: with the ordinary dictionary alone, and with the toxic
dictionary prepended, since even toxic text consists mostly of ordinary words. The number of bytes
saved is the window's margin. The score comes from a logistic regression on the number of windows
that reach each margin threshold.

Training on full documents would produce two nearly identical dictionaries, where noise outweighs
the signal from a single insult. The toxic dictionary is therefore trained only on words that are
overrepresented in toxic documents. The ordinary dictionary is trained on all other words, with a
dedicated section for those that share a prefix with a toxic word.

Null texts are treated as empty and score like any text with no evidence of toxicity. Identical
texts get identical scores. Labels that are null or have a null doc_id are ignored, and an id with
conflicting labels is treated as toxic. Unless both classes are present, the score falls back to the
smoothed fraction of toxic labels.
"""

import itertools
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    lit,
    log2,
    octet_length,
    rint,
    xxhash64,
)

from tallylake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    ranges,
    mix64,
)
from tallylake.llm.corpus import make_arrow_udf, join_narrow, sanitise_text
from tallylake.scratch import materialize

REJECT_THRESHOLD = 0.3

# Windows overlap by the length of a long word, and are short enough that entropy coding does not
# mask the savings from a match.
_WINDOW, _STRIDE = 60, 48
# Margin thresholds, in bytes saved.
_MARGINS = (1, 2, 4)
_MIN_MATCH = 6
# Any odd multiplier works, as long as it maps adjacent byte values far apart.
_SPREAD = 157
# Zero padding per window. zstandard stores a block uncompressed unless it can save several bytes.
_PADDING = 24

# A word is toxic if it, or one of its prefixes, is _MIN_LIFT times as frequent in toxic texts.
_STEM_LENGTHS = (5, 6, 7, 8, 64)
_MIN_LIFT = 8
_SKETCH_SIZE = 8
_CHUNK_SIZE = 1024 * 1024
# The trainer selects k-byte segments by their d-byte matches. Small sample sets are oversampled.
_TRAINER_PARAMS = {"k": 256, "d": 8, "split_point": 1.0}
_MIN_SAMPLES = 100
# Short words are padded with a byte that never occurs in a word. Every word then reaches the minimum
# match length (with its two spaces) and d bytes (with its newline), below which the trainer may
# drop it.
_LEAST_WORD = max(_MIN_MATCH - 2, _TRAINER_PARAMS["d"] - 3)
_FILLER = ord("_")
# A trained dictionary's entropy tables end with the three initial repeat offsets.
_END_OF_TABLES = struct.pack("<3I", 1, 4, 8)
_RIDGE_PENALTY = 0.3
_PRIOR_LOG_ODDS = -3.0

_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for dictionary training. Sample limits apply per class, to untruncated texts."""

    sample_rows: int = 4_000
    sample_bytes: int = 12_000_000
    dictionary_bytes: int = 32_768


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, text: Column | str = "text") -> Column:
        """Return an array of the text's total window count, then the count reaching each margin."""
        counter_factory = partial(_make_evidence_counter, self.toxic, self.ordinary)
        return make_arrow_udf(counter_factory, "array<int>")(sanitise_text(text))


@dataclass(frozen=True)
class Calibration:
    """Logistic regression model over log-scaled evidence counts."""

    intercept: float
    weights: tuple[float, ...]

    def score(self, evidence: Column) -> Column:
        """Return the probability that a text is toxic, given its evidence counts."""
        terms = [
            weight * _log_bucket(evidence[i]) for i, weight in enumerate(self.weights)
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the doc_id and score of each document. ``labels`` has columns doc_id and toxic."""
    return _score_documents(docs, labels, config).select("doc_id", "score")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = REJECT_THRESHOLD,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all their columns."""
    scored_df = _score_documents(docs, labels, config, F.struct("*").alias("doc"))
    return scored_df.filter(col("score") < threshold).select("doc.*")


def _score_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig, *extra_cols: Column
) -> DataFrame:
    """Score each text once, materializing ``extra_cols`` with the evidence to avoid a join."""
    labels = materialize(
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    evidence = train_dictionaries(docs, labels, config).evidence().alias("evidence")
    evidence_df = materialize(docs.select("doc_id", evidence, *extra_cols))
    calibration = calibrate(join_narrow(evidence_df, labels, ["doc_id"]))
    return evidence_df.withColumn("score", calibration.score(col("evidence")))


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> CompressionDictionaries:
    """Train on a bounded sample. ``labels`` has one boolean ``toxic`` per doc_id."""
    return _train_on_sample(
        _sample_training_texts(docs, labels, config).toArrow(), config.dictionary_bytes
    )


def _train_on_sample(
    sample: pa.Table, dictionary_bytes: int
) -> CompressionDictionaries:
    vocabulary, encoded_texts = _encode_words(sample["text"])
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    toxic = list(
        _iter_deduplicated_word_sets(itertools.compress(encoded_texts, is_toxic))
    )
    ordinary = list(
        _iter_deduplicated_word_sets(itertools.compress(encoded_texts, ~is_toxic))
    )
    if not toxic or not ordinary:
        return CompressionDictionaries(b"", b"")

    word_lines = pc.binary_join_element_wise(b"", vocabulary, b"\n", b" ")

    def train(word_sets: list[np.ndarray], word_mask: np.ndarray) -> bytes:
        buffers = (
            flatten_bytes(word_lines.take(ids[word_mask[ids]]))[0] for ids in word_sets
        )
        samples = [
            _anchor_to_word_starts(buffer).tobytes()
            for buffer in buffers
            if len(buffer)
        ]
        if not samples:
            return b""
        samples *= -(-_MIN_SAMPLES // len(samples))
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, **_TRAINER_PARAMS
        ).as_bytes()
        return dictionary.split(_END_OF_TABLES, 1)[-1]

    toxic_mask = _find_toxic_words(
        vocabulary, np.concatenate(toxic), np.concatenate(ordinary)
    )
    ordinary_dict = train(ordinary, ~toxic_mask) + train(
        ordinary, _find_prefix_matches(vocabulary, toxic_mask)
    )
    return CompressionDictionaries(train(toxic, toxic_mask), ordinary_dict)


def calibrate(labelled_df: DataFrame) -> Calibration:
    """Fit the logistic regression to all rows of (evidence, toxic).

    Only a histogram is collected to the driver. Counts are bucketed on a log scale, so its size is
    bounded regardless of the number of rows.
    """
    buckets = [_log_bucket(col("evidence")[i]) for i in range(len(_MARGINS) + 1)]
    bins = labelled_df.groupBy(*buckets).agg(F.count("*"), count_if("toxic")).collect()
    hist = np.array(sorted(bins), float).reshape(-1, len(buckets) + 2)
    features = np.insert(hist[:, :-2], 0, 1, axis=1)
    totals = hist[:, -2]
    positives = hist[:, -1]
    if not features[:, 2:].any():
        features[:, 1] = 0

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights + _PRIOR_LOG_ODDS
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -(features @ weights + _PRIOR_LOG_ODDS)))
        neg_gradient = (
            features.T @ (positives - totals * probs) - _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * totals * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, neg_gradient)
        weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
    return Calibration(float(weights[0]) + _PRIOR_LOG_ODDS, tuple(weights[1:].tolist()))


def _log_bucket(count: Column) -> Column:
    return rint(2 * log2(count + 1)) / 2


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample texts deterministically by doc_id hash, within the per-class row and byte limits."""
    toxic_df, ordinary_df = (
        labels.filter(col("toxic") == label)
        .sort(xxhash64("doc_id"))
        .limit(config.sample_rows)
        for label in (True, False)
    )
    # Exclude oversized texts so that no single text dominates the byte budget.
    eligible_df = docs.filter(octet_length("text") <= config.sample_bytes // 10)
    labelled_df = eligible_df.select("doc_id", "text").join(
        broadcast(toxic_df.union(ordinary_df)), "doc_id"
    )
    sample_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.min(sanitise_text()).alias("text")
    )
    label_window = Window.partitionBy("toxic").orderBy(xxhash64("doc_id"), "doc_id")
    sample_df = materialize(sample_df.withColumn("bytes", octet_length("text")))
    cumulative_df = sample_df.select(
        "doc_id", F.sum("bytes").over(label_window).alias("through")
    )
    within_budget_df = cumulative_df.filter(col("through") <= config.sample_bytes)
    return (
        sample_df.join(broadcast(within_budget_df), "doc_id")
        .sort("doc_id")
        .select("toxic", "text")
    )


def _encode_words(texts: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Tokenise texts in chunks and return the vocabulary and each text's indices into it."""
    encoded_chunks, lengths = [], []
    for chunk_slice in iter_chunk_slices(texts, _CHUNK_SIZE):
        words = pc.ascii_split_whitespace(
            _normalise(texts[chunk_slice]).cast(pa.string())
        )
        encoded_chunks.append(words.flatten().cast(pa.binary()).dictionary_encode())
        lengths += words.value_lengths().to_pylist()
    combined = pa.chunked_array(
        encoded_chunks, pa.dictionary(pa.int32(), pa.binary())
    ).combine_chunks()
    return combined.dictionary, np.split(
        combined.indices.to_numpy(), lengths_to_offsets(lengths)[1:-1]
    )


def _iter_deduplicated_word_sets(
    encoded_texts: Iterator[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield each text's distinct word ids, skipping near-duplicates that would inflate counts."""
    seen: set[int] = set()
    for word_ids in encoded_texts:
        ids_u64 = word_ids.astype(np.uint64)
        trigram_hashes = mix64(ids_u64[:-2] << 42 ^ ids_u64[1:-1] << 21 ^ ids_u64[2:])
        sketch = set(np.sort(trigram_hashes)[:_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen) <= len(sketch):
            yield np.unique(word_ids)
        seen |= sketch


def _find_toxic_words(
    vocabulary: pa.Array, toxic: np.ndarray, ordinary: np.ndarray
) -> np.ndarray:
    """Flag words significantly overrepresented in toxic texts, correcting for vocabulary size."""
    base_rate = len(toxic) / (len(toxic) + len(ordinary))
    counts = [
        np.bincount(word_ids, minlength=len(vocabulary))
        for word_ids in (toxic, ordinary)
    ]
    toxic_mask = np.zeros(len(vocabulary), bool)
    for length in _STEM_LENGTHS:
        prefix_ids = _encode_prefixes(vocabulary, length)
        n_toxic, n_ordinary = (
            np.bincount(prefix_ids, count) + 1e-9 for count in counts
        )
        rates = n_toxic / (n_toxic + n_ordinary), n_ordinary / (n_toxic + n_ordinary)
        log_likelihood_ratio = n_toxic * np.log(
            rates[0] / base_rate
        ) + n_ordinary * np.log(rates[1] / (1 - base_rate))
        has_min_lift = n_toxic / base_rate >= _MIN_LIFT * n_ordinary / (1 - base_rate)
        toxic_mask |= (
            has_min_lift & (log_likelihood_ratio >= np.log(len(vocabulary)))
        )[prefix_ids]
    return toxic_mask


def _find_prefix_matches(vocabulary: pa.Array, toxic_mask: np.ndarray) -> np.ndarray:
    """Flag non-toxic words that share enough of a toxic word's prefix to trigger a match."""
    prefix_ids = _encode_prefixes(vocabulary, _MIN_MATCH - 1)
    return np.isin(prefix_ids, prefix_ids[toxic_mask]) & ~toxic_mask


def _encode_prefixes(vocabulary: pa.Array, length: int) -> np.ndarray:
    return pc.binary_slice(vocabulary, 0, length).dictionary_encode().indices.to_numpy()


def _make_evidence_counter(
    toxic: bytes, ordinary: bytes
) -> Callable[[pa.Array], pa.Array]:
    base_compressor = _make_compressor(ordinary)
    toxic_compressor = _make_compressor(toxic + ordinary)

    def count_evidence(texts: pa.Array) -> pa.Array:
        windows, counts = _extract_windows(_normalise(texts))
        margins = _compressed_sizes(base_compressor, windows) - _compressed_sizes(
            toxic_compressor, windows
        )
        hits = np.add.reduceat(
            margins[:, None] >= _MARGINS, lengths_to_offsets(counts)[:-1]
        )
        return pa.array(np.column_stack([counts, hits]).tolist(), pa.list_(pa.int32()))

    return count_evidence


def _normalise(texts: pa.Array) -> pa.Array:
    """Lowercase texts, strip punctuation and give each word its own leading and trailing space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = pc.replace_substring(
        to_binary_array(_NORMALISATION_TABLE.take(data), offsets), b" ", b"  "
    )
    return _pad_short_words(pc.binary_join_element_wise(b"", words, b"", b" "))


def _pad_short_words(texts: pa.Array) -> pa.Array:
    """Pad words that are too short to match. Each text must start and end with a space."""
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data == 32)
    lengths = np.diff(spaces) - 1
    is_short = (lengths > 0) & (lengths < _LEAST_WORD)
    word_ends = np.repeat(spaces[1:][is_short], _LEAST_WORD - lengths[is_short])
    return to_binary_array(
        np.insert(data, word_ends, _FILLER),
        offsets + np.searchsorted(word_ends, offsets),
    )


def _anchor_to_word_starts(data: np.ndarray) -> np.ndarray:
    """Encode bytes as a cumulative sum that resets at each space. The first byte must be a space.

    The encoding is lossless but forces matches to start at a word boundary, which prevents
    substring matches inside non-toxic words.
    """
    sums = np.cumsum(data * np.uint8(_SPREAD), dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    return sums - np.repeat(sums[spaces], np.diff(spaces, append=len(data)))


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per sliding window, and the window count per text."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(-((_WINDOW - lengths) // _STRIDE), 0) + 1
    starts = ranges(np.zeros_like(counts), counts) * _STRIDE
    width = _WINDOW + _PADDING
    view = np.lib.stride_tricks.sliding_window_view(
        np.pad(_anchor_to_word_starts(data), (0, width)), width
    )
    windows = view[np.repeat(offsets[:-1], counts) + starts]
    valid_lengths = np.minimum(np.repeat(lengths, counts) - starts, _WINDOW).astype(
        np.int16
    )
    windows *= np.arange(width, dtype=np.int16) < valid_lengths[:, None]
    return windows, counts


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from a raw-content dictionary, since entropy tables would add noise."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    count, width = windows.shape
    segments = np.column_stack(
        [np.arange(count) * width, np.full(count, width)]
    ).astype(np.uint64)
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(windows.tobytes(), segments.tobytes())
    )
    return np.fromiter(map(len, frames), np.int32, count)
