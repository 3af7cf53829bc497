import math
import random
import string
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm import corpus, queries
from farelane.llm.kneser_ney import TrigramModel
from farelane.llm.quality import evaluate_quality
from farelane.llm.vocabulary import BEGIN, END, encode
from farelane.shipping import ship_library
from tests.builders import read_dataset
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_text_df,
    add_conflicting_columns,
)


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, trigrams, size):
        self.size = size
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(trigrams)
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.size
        )
        next_counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_counts.values())


@pytest.mark.parametrize("turn_bytes", [1 << 20, 15_000])
def test_sharded_perplexities_match_reference_model(
    contrary_spark, small_data, turn_bytes
):
    texts = [doc["text"][:700] for doc in read_dataset(small_data, "documents")]
    train_texts = [*texts[:150], None, "hot pair " * 20_000]
    eval_texts = [*texts[140:170], *EDGE_CASE_TEXTS]
    eval_texts.append("hot pair " * 50)
    session = contrary_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    model = TrigramModel.train(make_text_df(session, train_texts))

    def extract_trigrams(text):
        ids = [BEGIN, BEGIN, *encode(pa.array([text], pa.string()))[0], END]
        return list(zip(ids, ids[1:], ids[2:]))

    trigrams = [trigram for text in train_texts for trigram in extract_trigrams(text)]
    vocabulary = {"unseen", *(trigram[-1] for trigram in trigrams)}
    reference_model = ReferenceKneserNeyModel(trigrams, len(vocabulary))
    assert sum(
        reference_model.probability((BEGIN, BEGIN, token)) for token in vocabulary
    ) == pytest.approx(1)
    assert model.lanes.max() > 1

    docs_df = make_text_df(session, eval_texts).withColumn("lang", F.lit("en"))
    rows = model.perplexities(docs_df, turn_bytes).orderBy("doc_id").collect()
    for text, row in zip(eval_texts, rows, strict=True):
        log_probs = [
            math.log(reference_model.probability(trigram))
            for trigram in extract_trigrams(text)
        ]
        assert row.n_tokens == len(log_probs) - 1
        assert row.perplexity == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs)), rel=1e-4
        )


def test_large_vocabulary_is_not_truncated(spark):
    pairs = [f"a{n} b{n}" for n in range(35_000)]
    model = TrigramModel.train(make_text_df(spark, [" ".join(pairs)]))
    docs_df = make_text_df(spark, ["never seen", *pairs]).withColumn(
        "lang", F.lit("en")
    )
    unseen, *seen = (
        row.perplexity
        for row in model.perplexities(docs_df).orderBy("doc_id").collect()
    )
    assert len(seen) == len(pairs) and 10 * max(seen) < unseen


def test_multi_pass_scoring_matches_single_pass(spark):
    texts = [
        *(generate_text(n, 100, vocabulary=300) for n in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_text_df(spark, texts * 2, [None, *range(1, len(texts))] * 2)
    docs_df = docs_df.withColumn("lang", F.lit(None))
    model = TrigramModel.train(docs_df, cross_fit=True)
    expected = Counter(model.perplexities(docs_df).collect())
    assert Counter(model.perplexities(docs_df, turn_bytes=25_000).collect()) == expected
    assert expected.total() == 2 * len(texts)


def test_training_leaves_only_model_files_on_disk(spark, tmp_path):
    ship_library(spark)
    with patch("farelane.workspace.shared_folder", return_value=tmp_path.as_uri()):
        train_df = make_text_df(
            spark, [generate_text(n, 100, vocabulary=300) for n in range(20)]
        )
        model = TrigramModel.train(train_df, cross_fit=True)
    model_files = {
        Path(file).name
        for file in model.counts.inputFiles() + model.tokens.inputFiles()
    }
    assert {file.name for file in tmp_path.rglob("*.parquet")} == model_files != set()


def test_gibberish_is_rejected(spark, sample_data):
    rng = random.Random(5)
    # Synthetic gibberish.
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(800)]
    rows = [
        (-1 - n, lang, " ".join(words[n::4]))
        for n, lang in enumerate("en de fr es".split())
    ]
    docs_df = corpus.read_documents(spark, sample_data).select("doc_id", "lang", "text")
    docs_df = docs_df.union(
        create_small_df(spark, rows, "doc_id bigint, lang string, text string")
    )
    quality_df = evaluate_quality(
        docs_df, corpus.read_trusted_documents(spark, sample_data)
    )
    assert [row.kept for row in quality_df.filter("doc_id < 0").collect()] == [
        False
    ] * 4


def test_threshold_is_per_language_and_unaffected_by_duplicates(spark):
    rng = random.Random(6)

    def generate_sentence(prefix, vocab_size):
        return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(200))

    small_vocab_docs = [("plain", generate_sentence("a", 3)) for _ in range(40)]
    large_vocab_docs = [(None, generate_sentence("b", 200)) for _ in range(40)]
    outliers = [("plain", large_vocab_docs[0][1])] * 50 + [
        ("plain", None),
        (None, " "),
        ("lonely", ""),
    ]
    rows = [
        (n, *doc)
        for n, doc in enumerate(small_vocab_docs + large_vocab_docs + outliers)
    ] + [(None, *small_vocab_docs[0])] * 2
    docs_df = create_small_df(spark, rows, "doc_id bigint, lang string, text string")
    results = evaluate_quality(
        add_conflicting_columns(docs_df, "fold", "kept"), docs_df.filter("doc_id < 80")
    ).collect()
    assert len(results) == len(rows)
    assert all(row.kept == (row.doc_id is None or row.doc_id < 80) for row in results)


def test_empty_trusted_corpus_rejects_only_documents_without_words(spark):
    docs_df = make_text_df(spark, ["some words", "### !!!", None]).withColumn(
        "lang", F.lit("en")
    )
    results = (
        evaluate_quality(docs_df, make_text_df(spark, [])).orderBy("doc_id").collect()
    )
    assert [row.kept for row in results] == [True, True, False]


def test_query_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, sample_data
):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, sample_data).collect()
    }
    confusion_matrix = Counter(
        (r["quality"], kept_by_id[r["doc_id"]])
        for r in read_dataset(sample_data, "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 1.5 * confusion_matrix[0, True]
