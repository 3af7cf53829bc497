import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm import corpus, queries
from farelane.llm.cues import PATTERN, PATTERNS, WORD, TextFeature, cues_in
from farelane.llm.label_model import UNKNOWN, LabelModel
from farelane.llm.toxicity import ToxicityModel, drop_toxic
from tests.builders import read_dataset
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_duplicate_docs_df,
    mutate_text,
    make_text_df,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_filler_text(rng, count=30):
    return " ".join("".join(rng.choices("abc", k=3)) for _ in range(count))


def generate_rare_words(rng, count):
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(7)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.6, 0.5], [0.02, 0.05, 0.01, 0.03, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.hstack([votes, votes[:, -1:], votes[:, -1:]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNKNOWN), patterns.mean(axis=1)
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.04
    )
    assert model.correlations[4, 5] > 0.99
    assert abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0, 0]]) > 0
    )
    assert correlated_posterior < 0.05 < 0.95 < independent_posterior


def test_feature_matching_ignores_case_and_punctuation():
    features = [
        TextFeature(WORD, "ärger"),
        TextFeature("stem4", "grum"),
        TextFeature(PATTERN, PATTERNS["dismissal"]),
    ]
    # Synthetic toxic text.
    texts = ["«ÄRGER»! ärger", None, "Grumpy, shut up.", "verärgert gru", ""]
    assert cues_in(pa.array(texts), features).to_pylist() == [[0], [], [1, 2], [], []]


def test_learns_toxic_terms_in_unknown_language_from_few_labels(spark):
    rng = random.Random(8)
    # Synthetic toxic terms that share a stem.
    toxic_terms = [f"zorgl{suffix}" for suffix in ("ix", "um", "ok", "esh", "ant")]
    texts = [
        f"{generate_filler_text(rng)} {rng.choice(toxic_terms) if n % 5 == 0 else ''}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (None, 1),
        (101, None),
        (9999, 1),
        (5, 0),
    ]
    docs_df = add_conflicting_columns(
        make_text_df(spark, texts + EDGE_CASE_TEXTS), "label", "toxic", "cues"
    )
    model = ToxicityModel.train(
        docs_df, create_small_df(spark, labels, LABEL_SCHEMA), training_rows=300
    )

    eval_texts = [
        *EDGE_CASE_TEXTS,
        generate_filler_text(rng, 30_000),
        generate_filler_text(rng, 30_000) + " Zorglum!",
        "zorglery",
    ]
    scores = [
        row[0]
        for row in make_text_df(spark, eval_texts)
        .select(model.score(F.col("text")))
        .collect()
    ]
    assert 0 < max(scores[:-2]) < 0.1
    assert min(scores[-2:]) > 0.9
    assert scores[0] == scores[1]


def test_duplicates_of_long_toxic_text_do_not_bias_term_mining(spark):
    rng = random.Random(10)
    # Synthetic toxic terms, and a long synthetic text that contains one of them.
    toxic_terms = ["zorglix", "snarfum", "blegrok"]
    benign_terms = generate_rare_words(rng, 1500)
    long_text = " ".join([*benign_terms, toxic_terms[0]])
    texts = [
        " ".join(
            [
                generate_filler_text(rng),
                *rng.sample(benign_terms, 20),
                toxic_terms[n % 3] if n % 5 == 0 else "",
            ]
        )
        for n in range(200)
    ]
    texts += [long_text] * 50 + [
        f"{mutate_text(long_text, n, 3)} {toxic_terms[0]}" for n in range(50)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(300)]
    model = ToxicityModel.train(
        make_text_df(spark, texts), create_small_df(spark, labels, LABEL_SCHEMA)
    )

    eval_texts = [
        " ".join(benign_terms),
        long_text,
        *(f"{generate_filler_text(rng)} {term}" for term in toxic_terms),
    ]
    benign_row, *toxic_rows = (
        make_text_df(spark, eval_texts).select(model.score(F.col("text"))).collect()
    )
    assert min(toxic_rows)[0] > 0.9 and benign_row[0] < 0.1
    assert {feature.value for feature in model.voters["mined sure word"]} == set(
        toxic_terms
    )


def test_large_set_of_mined_terms_is_not_truncated(spark):
    rng = random.Random(11)
    # Synthetic toxic terms, each appearing in three toxic texts.
    toxic_terms = generate_rare_words(rng, 1200)
    texts = [
        f"{generate_filler_text(rng)} {term}" for term in toxic_terms * 3 + [""] * 6000
    ]
    labels = [(n, int(n < 3 * len(toxic_terms))) for n in range(len(texts))]
    model = ToxicityModel.train(
        make_text_df(spark, texts), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert {feature.value for feature in model.voters["mined likely word"]} == set(
        toxic_terms
    )


def test_builtin_labeling_functions_train_classifier_without_labels(spark):
    rng = random.Random(9)
    # Synthetic toxic text.
    texts = [
        f"{generate_filler_text(rng)} {'stupid idiot scum' if n % 8 == 0 else ''}"
        for n in range(160)
    ]
    docs_df = add_conflicting_columns(
        make_text_df(spark, [*texts, None, None], [*range(160), None, None]), "score"
    )
    filtered_df = drop_toxic(docs_df, create_small_df(spark, [], LABEL_SCHEMA))
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        *(n for n in range(160) if n % 8),
        None,
        None,
    ]


def test_null_rows_do_not_dominate_training_sample(spark):
    # Synthetic toxic text.
    texts = ["stupid idiot scum" if n % 8 == 0 else "good day" for n in range(400)]
    docs_df = make_text_df(spark, texts).union(
        make_duplicate_docs_df(spark, None, None, 200)
    )
    model = ToxicityModel.train(
        docs_df, create_small_df(spark, [], LABEL_SCHEMA), training_rows=200
    )
    toxic_row, benign_row = (
        make_text_df(spark, texts[:2]).select(model.score(F.col("text"))).collect()
    )
    assert benign_row[0] < 0.1 and toxic_row[0] > 0.9


def test_training_labels_exclude_held_out_documents(spark, sample_data):
    ids = [
        row.doc_id for row in corpus.read_training_labels(spark, sample_data).collect()
    ]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, large_data):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_dataset(large_data, "labels")
    }
    rows = queries.toxicity_scores(spark, large_data).collect()
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    y_true, y_pred = np.array(pairs, bool).T
    assert y_pred[y_true].mean() > 0.85
    assert y_true[y_pred].mean() > 0.95
