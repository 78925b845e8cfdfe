"""Train a sentence-level toxicity model from document-level labels and detect toxic sentences in a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.llm.batches import (
    arrow_schema,
    distinct_pairs,
    limit_arrow_batch_size,
    map_slices,
    iter_slices,
)
from leadsieve.llm.noisy_or import (
    NoisyOrModel,
    Sentences,
    fit_weights,
    extract_word_features,
)
from leadsieve.llm.tables import Materializer, select_id_and_text, working_tables
from leadsieve.llm.words import Words
from leadsieve.session import get_shuffle_partitions

THRESHOLD = 0.5

_ASSESSMENT_DDL = (
    "score double, sentences array<struct<start: bigint, text: string, score: double>>"
)
_MIN_LIFT = 3
_MIN_SUPPORT = 2
_TRAINING_STEPS = 200


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 20_000,
    sample_bytes: int = 96 << 20,
    max_features: int = 100_000,
    penalty: float = 0.05,
) -> NoisyOrModel:
    """Fit a `NoisyOrModel` on the documents that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    Trains on a deterministic stratified sample of at most `sample_documents` full texts and `sample_bytes`, with half
    of each limit per class, reweighted to the true class balance. Spark selects the `max_features` words and n-grams
    most associated with toxic texts and finds their occurrences; the weights are fitted on those occurrences.
    `penalty` keeps the weights sparse and is scaled by the square root of the number of sampled toxic texts.

    Rows with a null id or label are ignored. An id with both labels is treated as toxic, and identical texts with the
    same label are deduplicated. Without toxic examples, the model classifies nothing as toxic.
    """
    texts = select_id_and_text(documents)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic) = 1) AS toxic"))
    )
    with working_tables(documents.sparkSession) as materialize:
        doc_labels = materialize(doc_labels.join(texts, "doc_id", "left_semi"))
        sample = _sample_by_class(
            texts, doc_labels, sample_documents // 2, sample_bytes // 2, materialize
        )
        label_counts = _count_by_class(doc_labels)
        sample_counts = _count_by_class(sample)
        features = _select_features(sample, sample_counts, max_features)
        occurrences = _find_feature_occurrences(sample, features).toArrow()
        is_toxic = (
            sample.select("bag", "toxic").toArrow().sort_by("bag")["toxic"].to_numpy()
        )

    occurrences = occurrences.sort_by(
        [(name, "ascending") for name in occurrences.column_names]
    )
    bag, sentence, feature = (
        occurrences[name].to_numpy() for name in ("bag", "sentence", "feature")
    )
    clean_weight, toxic_weight = label_counts / sample_counts
    sample_weights = np.where(is_toxic, 1, clean_weight / toxic_weight)
    sentence = bag.astype(np.int64) << 32 | sentence
    weights = fit_weights(
        sentence,
        feature,
        bag,
        is_toxic,
        sample_weights,
        penalty * np.sqrt(sample_counts[1]),
        _TRAINING_STEPS,
    )
    return NoisyOrModel(features[np.flatnonzero(weights)], weights[weights > 0])


def assess_toxicity(text: Column, model: NoisyOrModel) -> Column:
    """Return a struct of the text's `score` (0 to 1) and flagged `sentences`, each with `start`, `text` and `score`.

    Sentences that reach the threshold are flagged. If the text reaches it only through several sentences combined,
    the highest-scoring one is flagged. `start` is a zero-based character offset.
    """
    result_type = pa.struct(arrow_schema(_ASSESSMENT_DDL))

    @F.arrow_udf(_ASSESSMENT_DDL)
    def assess_texts(texts: pa.Array) -> pa.Array:
        batches = iter_slices([pa.record_batch({"text": texts})])
        return pa.array(
            [row for batch in batches for row in _assess_texts(batch["text"], model)],
            result_type,
        )

    return assess_texts(text.cast("string"))


def score_toxicity(documents: DataFrame, model: NoisyOrModel) -> DataFrame:
    """Return each row's `doc_id` with the `score` and `sentences` from `assess_toxicity`, based only on its text.

    No shuffle is needed. Null or empty texts get the minimum score, about 0.01, and long texts are not truncated. Rows
    are scored independently, so null ids and duplicate rows are preserved. Ties for the highest-scoring sentence go
    to the first one.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        "doc_id", assess_toxicity(F.col("text"), model).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(documents: DataFrame, model: NoisyOrModel) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(assess_toxicity(F.col("text"), model)["score"] < THRESHOLD)


def _sample_by_class(
    texts: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Sample the first texts of each class in hash order and assign each a zero-based `bag` index."""
    hashed = labels.withColumn("draw", F.xxhash64("doc_id"))
    clean, toxic = (
        hashed.filter(F.col("toxic") == label).orderBy("draw").limit(max_documents)
        for label in (False, True)
    )
    sampled_texts = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    repartitioned = sampled_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text"
    )
    deduplicated = materialize(
        repartitioned.groupBy("text", "toxic").agg(
            F.min(F.xxhash64("draw", "text")).alias("draw")
        )
    )

    sizes = deduplicated.select("toxic", "draw", F.octet_length("text").alias("bytes"))
    within_budget = (
        F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw")) <= max_bytes
    )
    bag_index = F.row_number().over(Window.orderBy("draw")) - 1
    bags = (
        sizes.filter(F.col("bytes") <= max_bytes)
        .withColumn("fits", within_budget)
        .filter("fits")
    )
    return deduplicated.join(
        F.broadcast(materialize(bags.select("draw", bag_index.alias("bag")))), "draw"
    )


def _count_by_class(df: DataFrame) -> np.ndarray:
    """Return the clean and toxic row counts, each clamped to a minimum of 1."""
    return np.maximum(
        df.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first(), 1
    )


def _select_features(
    sample: DataFrame, class_sizes: np.ndarray, max_features: int
) -> np.ndarray:
    def count_features(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        text_indices, word_codes = distinct_pairs(
            np.repeat(np.arange(len(batch)), words.counts), words.codes
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        features, word_indices = extract_word_features(words.vocabulary)
        encoded = pa.array(features.view(np.int64)).dictionary_encode()

        def count_occurrences(mask: np.ndarray) -> np.ndarray:
            word_counts = np.bincount(word_codes[mask], minlength=len(words.vocabulary))
            return np.bincount(
                encoded.indices.to_numpy(), word_counts[word_indices]
            ).astype(np.int32)

        return {
            "feature": encoded.dictionary,
            "clean": count_occurrences(~is_toxic),
            "toxic": count_occurrences(is_toxic),
        }

    counts = map_slices(
        sample.select("text", "toxic"),
        count_features,
        "feature bigint, clean int, toxic int",
    )
    totals = counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    lift = (
        F.col("toxic") / (F.col("clean") + 0.5) * float(class_sizes[0] / class_sizes[1])
    )
    candidates = totals.filter((F.col("toxic") >= _MIN_SUPPORT) & (lift >= _MIN_LIFT))
    top_features = candidates.orderBy(
        (F.col("toxic") * F.ln(lift)).desc(), "feature"
    ).limit(max_features)
    return np.sort(top_features.toArrow()["feature"].to_numpy()).view(np.uint64)


def _find_feature_occurrences(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def locate_features(batch: pa.RecordBatch) -> dict:
        sentences = Sentences.of(batch["text"])
        sentence_indices, feature_indices = sentences.occurrences(features)
        text_indices = sentences.text_of[sentence_indices]
        positions_in_text = sentence_indices - np.searchsorted(
            sentences.text_of, text_indices
        )
        return {
            "bag": batch["bag"].take(text_indices),
            "sentence": positions_in_text,
            "feature": feature_indices,
        }

    return map_slices(
        sample.select("bag", "text"),
        locate_features,
        "bag int, sentence int, feature int",
    )


def _assess_texts(texts: pa.Array, model: NoisyOrModel) -> list[dict]:
    sentences = Sentences.of(texts)
    text_scores, scores = model.scores(sentences)
    results = [{"score": score, "sentences": []} for score in text_scores.tolist()]

    def decode_span(start: int, end: int) -> str:
        return sentences.words.data[start:end].tobytes().decode(errors="replace")

    for text_index in np.flatnonzero(text_scores >= THRESHOLD):
        candidates = np.arange(
            *np.searchsorted(sentences.text_of, [text_index, text_index + 1])
        )
        byte_offset = sentences.words.text_starts[text_index]
        char_offset = 0
        for sentence_index in candidates[scores[candidates] >= THRESHOLD].tolist() or [
            candidates[scores[candidates].argmax()]
        ]:
            start, end = (
                sentences.starts[sentence_index],
                sentences.ends[sentence_index],
            )
            byte_offset, char_offset = start, char_offset + len(
                decode_span(byte_offset, start)
            )
            flagged_sentence = {
                "start": char_offset,
                "text": decode_span(start, end),
                "score": scores[sentence_index],
            }
            results[text_index]["sentences"].append(flagged_sentence)
    return results
