"""Test each query against its brute-force reference on typical, edge-case and empty tables."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tallylake.llm import queries
from tests.llm import plain
from tests.llm.corpora import sort_rows, read_rows


def test_toxicity_scores_every_row(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in read_rows(corpus, "documents")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_mix_meets_every_target_within_half_a_document(spark, corpus):
    docs = read_rows(corpus, "documents")
    doc_sizes, source_sizes = Counter(), Counter()
    for doc in docs:
        doc_sizes[doc] += (num_words := len(plain.WORD_PATTERN.findall(doc[1] or "")))
        source_sizes[doc[2]] += num_words
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = plain.mix_targets(
        source_sizes, {source: 1 + n % 3 for n, source in enumerate(sources)}
    )

    rows = queries.source_mix(spark, corpus).collect()
    sampled_words = Counter()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (d[0], doc_sizes[d] // docs.count(d)) for d in docs
    )
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken in [row.size * copies for copies in range(4)]
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(
            num_words for doc, num_words in doc_sizes.items() if doc[2] == source
        )
        assert abs(sampled_words[source] - target) <= max_doc_size / 2 + 1e-6


@pytest.mark.parametrize(
    "query, find, kinds",
    [
        (
            queries.personal_data_spans,
            plain.personal_data,
            ("email", "ip", "card", "phone"),
        ),
        (queries.secret_spans, plain.secrets, ("assign", "access", "hex")),
    ],
)
def test_rule_spans_match_reference(spark, corpus, query, find, kinds):
    rows = query(spark, corpus).collect()
    expected = []
    spans_by_digest = {}
    for doc_id, text, _ in read_rows(corpus, "documents"):
        spans = find(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append((doc_id, *counts, plain.sha256(plain.listed(spans))))
        spans_by_digest[expected[-1][-1]] = {plain.listed([span]) for span in spans}
    assert sort_rows(row[:-2] for row in rows) == sort_rows(expected)
    assert all(
        spans_by_digest[row.base_sha256] <= set(row.spans.split(",")) for row in rows
    )
    assert (
        sum(bool(row.spans) and not spans_by_digest[row.base_sha256] for row in rows)
        == 0
    )


def test_tokens_match_tokenizers_library(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected = []
    for doc_id, text, _ in read_rows(corpus, "documents"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = map(
            plain.sha256, (" ".join(map(str, ids)), tokenizer.decode(ids, False))
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(queries.token_round_trip(spark, corpus)) == sort_rows(expected)


def test_top_inner_products_match_reference(spark, corpus):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in read_rows(corpus, "embeddings")
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = plain.top_k_inner_products(
        vectors, [row for row in vectors if row[0] % 50 == 0], 5
    )
    assert sort_rows(queries.top_inner_products(spark, corpus)) == sort_rows(expected)


def test_archives_contain_all_pages_and_deduplicate_payloads(spark, corpus):
    pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in read_rows(corpus, "pages")
    ]
    responses = {
        data: page_id for page_id, data in sorted(p for p in pages if p[0] is not None)
    }
    expected = [
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        + (
            ("response", None)
            if responses[data] == page_id
            else ("revisit", responses[data])
        )
        for page_id, data in pages
    ]
    assert sort_rows(queries.archived_pages(spark, corpus)) == sort_rows(expected)


def test_repeated_passages_match_reference(spark, corpus):
    docs = [row[:2] for row in read_rows(corpus, "documents")]
    distinct_docs = sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0))
    results = dict(
        zip(distinct_docs, plain.repeats([text for _, text in distinct_docs], 100))
    )
    expected = []
    for doc in docs:
        (spans, remaining), size = results[doc], len((doc[1] or "").encode())
        expected.append(
            (doc[0], size, size - len(remaining), len(spans), plain.sha256(remaining))
        )
    assert sort_rows(queries.repeated_passages(spark, corpus)) == sort_rows(expected)


def test_simhash_components_match_reference(spark, corpus):
    docs = [
        (doc_id, plain.simhash(text))
        for doc_id, text, _ in read_rows(corpus, "documents")
    ]
    expected = []
    for component in plain.find_connected_components(
        {fingerprint for _, fingerprint in docs}, lambda a, b: (a ^ b).bit_count() <= 4
    ):
        members = [doc for doc in docs if doc[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert sort_rows(queries.simhash_components(spark, corpus)) == sort_rows(expected)
