"""Queries that run each operator on a full corpus table and report counts and digests."""

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    nvl,
    octet_length,
    sequence,
    sha2,
    size,
    transform,
)

from tallylake.llm import (
    mixing,
    personal_data,
    secret_scan,
    toxicity,
    vector_search,
    warc,
)
from tallylake.llm.bpe import BpeCodec
from tallylake.llm.corpus import join_narrow, read_corpus_table, read_documents
from tallylake.llm.repeats import remove_repeats
from tallylake.llm.simhash import SimHashConfig, cluster_near_duplicates
from tallylake.scratch import create_scratch_folder, materialize

SIMHASH_CONFIG = SimHashConfig(shingle_words=4, max_distance=4, seed=42)
VOCABULARY_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return nvl(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for the training split."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, with source weights cycling through 1, 2 and 3."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    )


def train_corpus_scanner(docs: DataFrame) -> secret_scan.SecretScanner:
    """Train a secret scanner using words from the corpus as negative examples."""
    return secret_scan.train_scanner(secret_scan.generate_labelled_samples(docs))


def load_word_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the BPE codec used for training runs from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return BpeCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_documents(spark, folder)
    scores = toxicity.score_toxicity(docs, read_training_labels(spark, folder))
    predicted = (
        (col("score") >= toxicity.REJECT_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan = build_mix_plan(read_documents(spark, folder))
    sampled_words = (col("size") * col("copies")).alias("taken")
    exploded_plan = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts of rule-based and learned detections."""
    detections = personal_data.find_personal_data(read_documents(spark, folder))
    return _build_span_report(detections, personal_data.KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts of rule-based and learned detections."""
    docs = read_documents(spark, folder)
    detections = docs.select(
        "doc_id", secret_scan.find_secrets(train_corpus_scanner(docs)).alias("spans")
    )
    return _build_span_report(detections, tuple(secret_scan.RULES))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = load_word_codec(spark, tokenizer_dir).round_trip().alias("coded")
    encoded = (
        read_documents(spark, folder)
        .select("doc_id", round_trip)
        .select("doc_id", "coded.*")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return each query's top ``k`` neighbours by quantised inner product, excluding itself.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    vector = vector_search.quantise("embedding", 256).alias("vector")
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(col("vec_id").alias("id"), vector)
    queries = vectors.filter(col("id") % query_every == 0)
    neighbours = vector_search.search_top_k(
        vector_search.build_index(vectors), queries, k, skip_own=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in a scratch folder, then read back a summary of each page.

    Sizes and digests are computed from the payloads as read. A revisit record takes them from the
    response it refers to.
    """
    archive_dir = create_scratch_folder(spark)
    pages = read_corpus_table(spark, folder, "pages")
    captured_at = dt.datetime.now(dt.UTC)
    warc.write_warc(
        warc.build_page_records(pages, captured_at, revisit_from_bytes=0), archive_dir
    )

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"page_id long, record_type string, {extra_fields}"
        return warc.read_warc(
            spark, archive_dir, schema, col("record_type") == record_type
        )

    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.payload_digest("payload"),
    }
    responses = read_records("response", "record_id string, payload binary")
    responses = materialize(responses.withColumns(payload_columns).drop("payload"))
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        *payload_columns,
    )
    revisits = join_narrow(
        read_records("revisit", "refers_to string"),
        materialize(originals.distinct()),
        ["refers_to"],
        "left",
    )
    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    return all_records.select(
        "page_id", *payload_columns, "record_type", col("original").alias("refers_to")
    )


def repeated_passages(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    num_bytes = nvl(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(docs, length).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the lowest doc_id in its near-duplicate component."""
    clusters = cluster_near_duplicates(read_documents(spark, folder), SIMHASH_CONFIG)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_rule_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda s: s["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda s: ~s["learned"])
    return detections.select(
        "doc_id",
        *map(count_rule_spans, kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size(detections["spans"]) - size(rule_spans)).cast("long").alias("n_learned"),
    )
