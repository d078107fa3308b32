"""Test that each corpus pipeline stage transforms the output of the previous stage."""

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tallylake.llm.corpus import read_corpus_table
from tallylake.llm.queries import VOCABULARY_FILE
from tallylake.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import sort_rows, read_rows


def test_each_stage_transforms_previous_output(spark, corpus, corpora):
    stage_dfs = [read_corpus_table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, redacted, mixed = (
        sort_rows(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    assert Counter(deduped) <= Counter(non_toxic) <= Counter(raw)
    fingerprints = {plain.simhash(text) for _, text in non_toxic}
    components = plain.find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert len(deduped) == len(components)

    assert len(redacted) == len(deduped) and not any(
        plain.secrets(text) for _, text in redacted
    )
    assert {doc for doc in deduped if not plain.secrets(doc[1])} <= set(redacted)
    assert Counter(mixed) <= Counter(redacted * 3)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in mixed]
    assert sort_rows(stage_dfs[-1].select("doc_id", "ids")) == sort_rows(encoded)

    if corpus == corpora["usual"]:
        labels = dict(read_rows(corpus, "labels"))
        before, after = (
            Counter(labels.get(doc_id) for doc_id, _ in docs)
            for docs in (raw, non_toxic)
        )
        assert after[1] <= 0.3 * before[1] and after[0] >= 0.98 * before[0]
        assert (
            len(deduped) < len(non_toxic)
            and redacted != deduped
            and set(mixed) < set(redacted)
        )


def test_run_applies_all_stages(spark, corpora):
    tokens_df = corpus_pipeline.run(spark, corpora["empty"])
    assert tokens_df.columns == [
        "doc_id",
        "source",
        "ids",
        "n_tokens",
        "decoded_sha256",
    ]
