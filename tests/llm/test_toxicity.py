"""Test the compression-based toxicity classifier on held-out labels."""

import pytest
from pyspark.sql.functions import col

from tallylake.llm import queries
from tallylake.llm.toxicity import TrainingConfig, drop_toxic, score_toxicity
from tests.llm.corpora import documents, generate_text, read_rows

# A synthetic toxic token that appears in every fifth text of the test corpus.
TOXIC_TOKEN = "zquixgob"
TEXTS = [
    f"{generate_text(n, 40)} {TOXIC_TOKEN if n % 5 == 0 else 'and'} {generate_text(-n, 9)}"
    for n in range(1, 201)
]


@pytest.fixture
def labels(spark):
    rows = [(doc_id, int(TOXIC_TOKEN in text)) for doc_id, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_held_out_recall_and_false_positive_rate(spark, corpora):
    true_labels = dict(read_rows(corpora["large"], "labels"))
    scored = (
        queries.toxicity_scores(spark, corpora["large"]).filter("held_out").collect()
    )
    toxic_preds = [row.predicted for row in scored if true_labels.get(row.doc_id) == 1]
    clean_preds = [row.predicted for row in scored if true_labels.get(row.doc_id) == 0]
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_detects_toxic_token_regardless_of_position_and_case(spark, labels):
    clean = generate_text(999, 70)
    toxic_texts = [
        f"{clean[:i]} {TOXIC_TOKEN.upper()}!{clean[i:]}"
        for i in range(0, len(clean) + 7, 7)
    ]
    filtered_df = drop_toxic(
        documents(spark, [*TEXTS, *toxic_texts, clean, "", None]), labels
    )
    unlabelled_df = filtered_df.filter(col("doc_id") >= len(TEXTS)).sort("doc_id")
    assert [row.text for row in unlabelled_df.collect()] == [clean, "", None]


@pytest.mark.parametrize("insult", ["zqx", "zq", "z", "ж", "zqxw"])
def test_detects_short_toxic_token_only_as_whole_word(spark, labels, insult):
    # These toxic tokens are synthetic test data.
    texts = [text.replace(TOXIC_TOKEN, insult) for text in TEXTS]
    clean = generate_text(999, 50)
    words = clean.split()
    toxic_texts = [
        " ".join([*words[:i], insult.upper(), *words[i:]])
        for i in range(len(words) + 1)
    ]
    clean_texts = [clean, f"{clean} {insult}o", f"{clean} o{insult}"]
    filtered_df = drop_toxic(
        documents(spark, [*texts, *toxic_texts, *clean_texts]), labels
    )
    unlabelled_df = filtered_df.filter(col("doc_id") >= len(texts)).sort("doc_id")
    assert [row.text for row in unlabelled_df.collect()] == clean_texts


def test_identical_texts_get_equal_scores_with_small_sample(spark, labels):
    scores_df = score_toxicity(
        documents(spark, TEXTS * 2), labels, TrainingConfig(sample_rows=30)
    )
    scores = [row.score for row in scores_df.sort("doc_id").collect()]
    assert scores[: len(TEXTS)] == scores[len(TEXTS) :]
    assert [score >= 0.3 for score in scores] == [
        TOXIC_TOKEN in text for text in TEXTS * 2
    ]


@pytest.mark.parametrize("known", ["toxic = 0", "false"])
def test_keeps_all_documents_without_toxic_training_examples(spark, labels, known):
    assert drop_toxic(documents(spark, TEXTS), labels.filter(known)).count() == len(
        TEXTS
    )
