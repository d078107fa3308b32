"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables. It
processes the full output of the previous stage, and all but the last keep the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tallylake.llm import queries
from tallylake.llm.corpus import read_documents
from tallylake.llm.mixing import apply_mix
from tallylake.llm.secret_scan import redact_secrets
from tallylake.llm.simhash import drop_near_duplicates
from tallylake.llm.toxicity import drop_toxic
from tallylake.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier flags as toxic."""
    return drop_toxic(docs, queries.read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest doc_id in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs, queries.train_corpus_scanner(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document at most three times."""
    return apply_mix(docs, queries.build_mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text."""
    encoded_df = docs.select(
        "doc_id", "source", queries.load_word_codec(spark).round_trip().alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        "source",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
