"""Tests for PII seed rules and context bootstrapping. All numbers and addresses are synthetic."""

import random

from tallylake.llm import personal_data
from tallylake.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import plain
from tests.llm.corpora import documents


def detect_pii_spans(spark, texts, config=BootstrapConfig()):
    rows = find_personal_data(documents(spark, texts), config).sort("doc_id").collect()
    return [row.spans for row in rows]


def test_rules_match_reference_regexes(spark):
    fragments = (
        "a b. @ @x.y . - + +4 ( ) 0 1 25 256 007 1.2.3 4111111111111111 😀 \n".split(
            " "
        )
        + [" "]
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    rule_spans = [
        [span[:3] for span in spans if not span.learned]
        for spans in detect_pii_spans(spark, texts)
    ]
    assert rule_spans == list(map(plain.personal_data, texts))


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seeds = [f"please ring +1 555 010 {1000 + n} soon" for n in range(200)]
    seed_context = [f"please ring 555-02{n:02} soon" for n in range(20)]
    new_context = [f"her extension 555-02{n:02} works" for n in range(20)]
    noise = [f"order number {9_000_000 + n} shipped" for n in range(50)]
    texts = [
        *seeds,
        *seed_context,
        *new_context,
        "my extension 555-9999",
        *noise,
        "order number +1 555 010 1000",
    ]

    def find_learned_identifiers(passes):
        results = zip(
            texts, detect_pii_spans(spark, texts, BootstrapConfig(passes=passes))
        )
        return {
            (s.kind, text[s.start : s.end])
            for text, spans in results
            for s in spans
            if s.learned
        }

    expected_first_pass = {("phone", f"555-02{n:02}") for n in range(20)}
    assert find_learned_identifiers(1) == expected_first_pass
    assert find_learned_identifiers(4) == expected_first_pass | {("phone", "555-9999")}


def test_learns_no_patterns_from_duplicate_seeds_or_mixed_pii_types(spark):
    texts = ["mail ann@example.org"] * 50 + ["mail id-1234567", "see id-7654321"]
    texts += [
        f"see {value}"
        for n in range(20)
        for value in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    assert not any(
        span.learned for spans in detect_pii_spans(spark, texts) for span in spans
    )


def test_scans_long_runs_and_many_matches_in_linear_time(spark):
    run_spans, ip_spans = detect_pii_spans(
        spark, ["a" * 10**6 + " " + "7" * 10**6, "é 10.0.0.1, " * 20_000]
    )
    assert (
        run_spans == []
        and len(ip_spans) == 20_000
        and ip_spans[-1].start == 12 * 19_999 + 2
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    docs_df = documents(
        spark, ["😀 1.2.3.4@example.org or +1 555 010 99.", "clean", None]
    )
    redacted_df = redact_personal_data(docs_df).sort("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "😀 <PII> or <PII>.",
        "clean",
        None,
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    personal_data._scan_documents(
        spark.range(1).selectExpr("id doc_id", "string(id) text")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "regexp_extract_all" in plan and "Python" not in plan and "Exchange" not in plan
    )
