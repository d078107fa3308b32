"""Secret detection using regex rules and the likelihood ratio of two character Markov models.

Both are trigram models trained on labelled samples, one on random strings and the other on ordinary
identifiers. A long token that no rule covers is flagged as a secret if it is far more likely under
the random-string model.

Null texts are treated as empty and have no spans. Each text is scanned independently, so ids,
duplicate rows and other columns do not affect the result. Null samples are ignored, and with no
samples only the regex rules produce matches.
"""

import bisect
import itertools
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallylake.llm.arrays import flatten_bytes, lengths_to_offsets, ranges, sliding_min
from tallylake.llm.corpus import make_arrow_udf, sanitise_text, unpack_with_text
from tallylake.llm.spans import SPANS_TYPE, redact
from tallylake.operators.tasks import register_pickle_by_value

# Maps each kind to (regex, minimum length of its last group). The span covers the whole match.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LEARNED_KIND = "random"
KINDS = (*RULES, LEARNED_KIND)

# Token characters, grouped into classes that behave alike. All other characters map to code 0.
_CHAR_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_CODE = np.array(
    [_ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_NUM_CODES = len(_ALPHABET) + 1
_MIN_TOKEN_LENGTH = 16
# Weights of the trigram, bigram and character-class bigram estimates.
_INTERPOLATION_WEIGHTS = (0.4, 0.3, 0.3)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "learned": pa.bool_()}
)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with per-trigram log-likelihood ratios and token score thresholds, in nats."""

    log_ratios: np.ndarray
    least_ratio: float = 16.0
    least_ratio_per_character: float = 0.7

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans for each text in a batch."""
        matches: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in enumerate(RULES.values()):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    if len(match[match.lastindex]) >= min_length:
                        matches[row].append((match.start(), kind, match.end()))
        for row, tokens in itertools.groupby(
            self._random_tokens(texts), lambda token: token[0]
        ):
            rule_matches = sorted(matches[row])
            max_ends = [
                0,
                *itertools.accumulate((end for _, _, end in rule_matches), max),
            ]
            for _, start, end in tokens:
                if max_ends[bisect.bisect_left(rule_matches, (start + 1,))] < end:
                    matches[row].append((start, len(RULES), end))
        spans = [
            [
                (KINDS[kind], start, end, kind == len(RULES))
                for start, kind, end in sorted(row)
            ]
            for row in matches
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    def _random_tokens(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Return (row, start, end) for each token classified as random."""
        data, offsets = _concat_with_separators(texts)
        codes = _BYTE_TO_CODE[data]
        boundaries = (
            np.flatnonzero(np.diff(sliding_min(codes, _MIN_TOKEN_LENGTH) > 0)) + 1
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + _MIN_TOKEN_LENGTH - 1
        char_scores = self.log_ratios[_trigram_indices(codes, ranges(starts, lengths))]
        token_scores = np.add.reduceat(
            char_scores, lengths_to_offsets(lengths)[:-1], dtype=float
        )
        is_random = token_scores >= np.maximum(
            self.least_ratio, self.least_ratio_per_character * lengths
        )
        starts = starts[is_random]
        lengths = lengths[is_random]
        rows = np.searchsorted(offsets, starts, "right") - 1
        utf8_continuations = np.flatnonzero(data >> 6 == 2)
        extra_bytes = np.searchsorted(utf8_continuations, starts) - np.searchsorted(
            utf8_continuations, offsets[rows]
        )
        starts = starts - offsets[rows] - extra_bytes
        return list(zip(rows.tolist(), starts.tolist(), (starts + lengths).tolist()))


def train_scanner(samples: DataFrame) -> SecretScanner:
    """Train both models on all (token, is_random) rows. Only counts are collected to the driver."""

    def count_trigrams(batches):
        totals = np.zeros((2, _NUM_CODES**3), np.int64)
        for batch in batches:
            for label in (False, True):
                tokens = batch["token"].filter(pc.equal(batch["is_random"], label))
                codes = _BYTE_TO_CODE[_concat_with_separators(tokens)[0]]
                trigrams = _trigram_indices(codes, np.flatnonzero(codes))
                totals[int(label)] += np.bincount(trigrams, minlength=_NUM_CODES**3)
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": totals.ravel()[nonzero_idx]}
        )

    register_pickle_by_value()
    partial_counts = samples.select("token", "is_random").mapInArrow(
        count_trigrams, "cell long, count long"
    )
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(2 * _NUM_CODES**3)
    counts[table["cell"].to_numpy()] = table["count"].to_numpy()
    ordinary, random = counts.reshape(2, _NUM_CODES, _NUM_CODES, _NUM_CODES)
    log_ratios = np.log(
        _smoothed_probabilities(random) / _smoothed_probabilities(ordinary)
    ) * (ordinary.any() and random.any())
    return SecretScanner(log_ratios.ravel().astype(np.float32))


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 2_000, pairs_per_doc: int = 12
) -> DataFrame:
    """Generate synthetic training samples from at most ``max_docs`` unlabelled documents.

    Negative samples join consecutive words of a document in common identifier styles. Each is
    paired with a positive sample: a SHA-256 digest in a common key encoding.
    """
    sample_key = pmod(xxhash64("doc_id"), lit(2**31)).alias("lot")
    smallest_keys = docs.select(sample_key).sort("lot").limit(max_docs)
    key_cutoff = smallest_keys.agg(F.max("lot")).first()[0]
    sampled = docs.filter(sample_key <= lit(key_cutoff)).select(
        xxhash64("text").alias("lot"), "text"
    )

    words = regexp_extract_all(
        "text", lit(r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,30}+(?![A-Za-z0-9])"), 0
    )
    sampled = sampled.select("lot", words.alias("words"))
    sampled = sampled.select(
        "*", explode(sequence(lit(1), lit(pairs_per_doc))).alias("turn")
    )

    def pick_index(salt: str, num_choices: Column | int) -> Column:
        return pmod(xxhash64(lit(salt), "lot", "turn"), lit(num_choices)).cast("int")

    start = pick_index("first", greatest(size("words"), lit(1))) + 1
    parts = F.slice("words", start, pick_index("count", 3) + 2).alias("parts")
    sampled = (
        sampled.select("lot", "turn", parts)
        .sort("lot", "turn")
        .limit(max_docs * pairs_per_doc)
    )

    identifiers = [array_join("parts", separator) for separator in ("", "_", "-", "/")]
    identifiers += [
        upper(identifiers[0]),
        upper(identifiers[1]),
        concat(identifiers[1], pick_index("number", 2100)),
    ]
    identifiers.append(array_join(transform("parts", lambda word: initcap(word)), ""))
    digest = sha2(concat_ws(" ", "lot", "turn"), 256)
    base64_key = base64(unhex(digest))
    alnum_key = translate(base64_key, "+/=", "")
    keys = [
        digest,
        upper(digest),
        base64_key,
        translate(base64_key, "+/", "-_"),
        upper(alnum_key),
    ]
    labelled_tokens = [
        struct(
            array(*variants)[pick_index("form", len(variants))].alias("token"),
            lit(label).alias("is_random"),
        )
        for variants, label in ((identifiers, False), ([*keys, lower(alnum_key)], True))
    ]
    return sampled.select(inline(array(*labelled_tokens)))


def find_secrets(scanner: SecretScanner, text: Column | str = "text") -> Column:
    """Return all secret spans in a text, sorted by start and then by kind."""
    return make_arrow_udf(lambda: scanner.scan, SPANS_TYPE)(sanitise_text(text))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace every secret in the text with a placeholder, preserving all other columns."""
    docs_with_spans = docs.select(
        struct("*").alias("doc"), find_secrets(scanner).alias("spans")
    )
    return unpack_with_text(
        docs_with_spans, redact(col("doc.text"), col("spans"), placeholder)
    )


def _concat_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with two zero bytes around each, returning the bytes and start offsets."""
    data, offsets = flatten_bytes(texts)
    return np.insert(data, np.repeat(offsets, 2), 0), offsets + 2 * np.arange(
        1, len(offsets) + 1
    )


def _trigram_indices(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the flat index of the trigram ending at each position. Context resets per token."""
    prev_codes = codes[positions - 1].astype(np.int64)
    prev2_codes = np.where(prev_codes, codes[positions - 2], prev_codes)
    return (prev2_codes * _NUM_CODES + prev_codes) * _NUM_CODES + codes[positions]


def _smoothed_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two), interpolated so unseen words are not over-penalised."""

    def smooth(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (counts + prior) / (counts.sum(-1, keepdims=True) + 1)

    class_sizes = np.array([1, *map(len, _CHAR_CLASSES)])
    one_hot = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    bigram_counts = trigram_counts.sum(0)
    p_class = (
        one_hot
        @ (
            smooth(one_hot.T @ bigram_counts @ one_hot, class_sizes / _NUM_CODES)
            / class_sizes
        )
        @ one_hot.T
    )
    p_bigram = smooth(bigram_counts, p_class)
    interpolated = (
        _INTERPOLATION_WEIGHTS[0] * smooth(trigram_counts, p_bigram)
        + _INTERPOLATION_WEIGHTS[1] * p_bigram
        + _INTERPOLATION_WEIGHTS[2] * p_class
    )
    # Apply a probability floor so that no single character dominates a token's score.
    return 0.98 * interpolated + 0.02 / _NUM_CODES
