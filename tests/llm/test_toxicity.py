"""Tests for the sentence-level toxicity model trained on document-level labels. Insults are made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from leadsieve.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_words, make_df

LABEL_DDL = "doc_id bigint, toxic int"
INSULTS = ["vexwit", "zhuchy", "quaxling", "quaxhead", "quaxy"]


def generate_document(doc_id: int) -> tuple[str, str | None]:
    """Return a synthetic text and its single toxic sentence, which is None unless `doc_id` is a multiple of four."""
    rng = random.Random(doc_id)
    sentences = [
        " ".join(generate_words(f"{doc_id}-{n}", rng.randint(3, 12))) + "."
        for n in range(rng.randint(1, 12))
    ]
    insult = None
    if doc_id % 4 == 0:
        insult = " ".join([*generate_words(doc_id, 3), rng.choice(INSULTS)]) + "!"
        sentences.insert(rng.randint(0, len(sentences)), insult)
    return rng.choice(" \n").join(sentences), insult


TRAINING_ROWS = [
    *((doc_id, generate_document(doc_id)[0]) for doc_id in range(400)),
    (401, None),
    (402, ""),
    (None, "x"),
]
LABELS = [
    *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(403)),
    (0, 0),
    (1, 0),
    (2, None),
    (None, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        documents(spark, TRAINING_ROWS * 2),
        make_df(spark, LABELS, LABEL_DDL),
        sample_documents=300,
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    unseen_docs = {doc_id: generate_document(doc_id) for doc_id in range(1000, 1200)}
    scored_rows = score_toxicity(
        documents(spark, [(n, text) for n, (text, _) in unseen_docs.items()]), model
    ).collect()
    assert len(scored_rows) == len(unseen_docs)
    for row in scored_rows:
        text, insult = unseen_docs[row.doc_id]
        assert (row.score >= 0.5) == bool(insult)
        toxic_spans = [(sentence.start, sentence.text) for sentence in row.sentences]
        assert toxic_spans == ([(text.index(insult), insult)] if insult else [])


def test_sentence_scores_combine_with_noisy_or(spark, model):
    (row,) = score_toxicity(
        documents(spark, [(1, "A vexwit. Fine. VEXWIT? Quaxish zhuchy")]), model
    ).collect()
    p_clean_1, p_clean_2, p_clean_3 = (1 - sentence.score for sentence in row.sentences)
    assert 1 - row.score == pytest.approx(
        0.99005 * p_clean_1 * p_clean_2 * p_clean_3, rel=1e-3
    )


def test_document_length_causes_no_false_negatives_or_positives(spark, model):
    long_text = ". ".join(generate_words("long", 200_000))
    clean_rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (None, "..."),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = documents(
        spark, [*clean_rows, (5, long_text + " vexwit"), (None, "zhuchy")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert (
        score_toxicity(docs_df, model)
        .filter(~F.col("score").between(0, 1) | F.isnull("score"))
        .isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    refit = fit_toxicity(
        documents(spark, TRAINING_ROWS[::-1], 7),
        make_df(spark, LABELS, LABEL_DDL),
        sample_documents=300,
    )
    assert (
        refit.features.tolist() == model.features.tolist()
        and refit.weights.tolist() == model.weights.tolist()
    )
