"""Tests for the secret scanner's rules and Markov models. All keys and passwords are synthetic."""

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from tallylake.llm.secret_scan import (
    generate_labelled_samples,
    redact_secrets,
    train_scanner,
)
from tests.llm import plain
from tests.llm.corpora import documents, generate_text

IDENTIFIERS = (
    """getUserAccountName AbstractSingletonProxyFactoryBean max_partition_bytes_2024
    DEFAULT_TIMEOUT_SECONDS internationalization src/main/resources/config well-known-quantity
    XMLHttpRequestUpload Donaudampfschifffahrtsgesellschaft""".split()
)


@pytest.fixture(scope="module")
def scanner(spark, corpora):
    return train_scanner(
        generate_labelled_samples(
            spark.read.parquet(f"{corpora['usual']}/documents.parquet")
        )
    )


def scan(scanner, texts):
    return [
        [tuple(s.values()) for s in spans]
        for spans in scanner.scan(pa.array(texts)).to_pylist()
    ]


def test_rules_match_reference_regexes(scanner):
    fragments = """token TOKEN api_key ApiKey ſecret = : " ' AKIA ABCDEFG7 abcdef01 x. é""".split() + [
        " "
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rule_spans = [
        [span[:3] for span in spans if not span[3]] for spans in scan(scanner, texts)
    ]
    assert rule_spans == list(map(plain.secrets, texts))


@pytest.mark.parametrize(
    "letters",
    [string.ascii_letters, string.ascii_uppercase, "ABCDEF", string.ascii_lowercase],
)
def test_detects_unseen_random_keys_without_keywords(scanner, letters):
    rng = random.Random(2)
    keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(500)]
    results = scan(scanner, [f"😀 été {key}, fin" for key in keys])
    assert sum(("random", 6, 38, True) in spans for spans in results) >= 0.97 * len(
        keys
    )


def test_does_not_flag_unseen_identifiers(scanner):
    camel_case_names = [
        generate_text(seed, 4).replace("é", "e").title().replace(" ", "")
        for seed in range(500)
    ]
    assert not any(scan(scanner, [*IDENTIFIERS, "", "x"]))
    assert sum(map(bool, scan(scanner, camel_case_names))) <= 0.01 * len(
        camel_case_names
    )


def test_falls_back_to_rules_without_training_samples(spark):
    untrained_scanner = train_scanner(
        spark.createDataFrame(
            [(None, True), ("a", None)], "token string, is_random boolean"
        )
    )
    assert scan(untrained_scanner, ["q8Zr1KxV0pLm7TdY4wHs", "0123456789abcdef"]) == [
        [],
        [("hex", 0, 16, False)],
    ]


def test_redaction_removes_secrets_and_updates_n_chars(spark, scanner):
    texts = ["é token=0123456789abcdef01 and q8Zr1KxV0pLm7TdY4wHs!", "clean", None]
    docs_df = documents(spark, texts).withColumn("n_chars", length("text"))
    redacted = redact_secrets(docs_df, scanner).sort("doc_id").collect()
    assert redacted == [
        (0, "é <SECRET> and <SECRET>!", 24),
        (1, "clean", 5),
        (2, None, None),
    ]
