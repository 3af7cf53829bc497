"""Toxicity scoring with weak supervision.

1. Labeling functions are lexicons and patterns. Some are built in; the others are mined from the
   available labels, so they adapt to the corpus's languages.
2. Every labeling function votes on every document. A generative label model uses the vote patterns
   to estimate the accuracy of each function and the correlations between them.
3. A sparse logistic regression on single words, stems and patterns is trained on the label
   model's posteriors. Only this classifier is used for scoring.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm.arrays import split_batches, group_indices_by_label
from farelane.llm.corpus import text_or_empty, exclude_by_texts
from farelane.llm.cues import (
    LEXICONS,
    PATTERN,
    PATTERNS,
    WORD,
    TextFeature,
    cues_in,
    count_terms,
)
from farelane.llm.label_model import UNKNOWN, LabelModel, sigmoid
from farelane.llm.near_duplicates import find_near_duplicate_groups
from farelane.llm.workers import use_small_batches, release_memory_and_return, tidy
from farelane.operators.joins import Lookup
from farelane.shipping import ship_library
from farelane.workspace import (
    eager_shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)

THRESHOLD = 0.5
BUILT_IN_LABELING_FUNCTIONS: Mapping[str, Sequence[TextFeature]] = {
    **{
        name: [TextFeature(WORD, word) for word in words.split()]
        for name, words in LEXICONS.items()
    },
    **{name: [TextFeature(PATTERN, pattern)] for name, pattern in PATTERNS.items()},
}

# Together with the mined labeling functions, this bounds the number of vote patterns collected.
_MAX_PROVIDED_LABELING_FUNCTIONS = 10
# The precision lower bound a mined term needs to enter a "sure" or a "likely" lexicon.
_SURE, _LIKELY = 0.75, 0.5
_CONFIDENCE_Z = 1.645
_CREDITS_PER_TEXT = 2
# Total weight of a text and its near-duplicates. Integer weights make sums order-independent.
_UNITS_PER_TEXT = 1 << 30
_REGULARIZATION_STRENGTH = 0.3
_NUM_EPOCHS = 60
_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over text features.

    Also holds the labeling functions (``voters``) and the label model used to train it.
    """

    weights: Mapping[TextFeature, float]
    bias: float
    voters: Mapping[str, Sequence[TextFeature]]
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        labeling_functions: Mapping[
            str, Sequence[TextFeature]
        ] = BUILT_IN_LABELING_FUNCTIONS,
        mining_rows: int = 20_000,
        training_rows: int = 200_000,
    ) -> "ToxicityModel":
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

        Labels may be sparse or empty. Null labels and labels for null or unknown ids are ignored;
        conflicting labels resolve to toxic. Null text is treated as empty and other columns are
        ignored. With no evidence of toxicity, every text scores near 0. Duplicate rows all count
        in the label model but are deduplicated for the classifier. During mining, a text and its
        exact and near-duplicates count as one, and every term with sufficient precision becomes a
        feature.

        Args:
            labeling_functions: up to ten, by name; each fires on a text with any of its features.
            mining_rows: maximum number of labeled documents to mine lexicons from.
            training_rows: maximum number of documents whose posteriors the classifier is fitted to.
                The label model itself is fitted to the votes on all documents.
        """
        if not 1 <= len(labeling_functions) <= _MAX_PROVIDED_LABELING_FUNCTIONS:
            raise ValueError(
                f"give from 1 to {_MAX_PROVIDED_LABELING_FUNCTIONS} voters"
            )
        ship_library(docs.sparkSession)
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("label")
        )
        known_labels = Lookup(doc_labels.filter(F.col("label").isin(0, 1)), ["doc_id"])
        sampled_labels = Lookup(
            _sample_by_hash(known_labels.frame, known_labels.row_count, mining_rows),
            ["doc_id"],
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))

        with eager_shuffle_cleanup(docs.sparkSession), use_small_batches(
            docs.sparkSession
        ):
            labeled_df = _deduplicate_texts(sampled_labels.join(texts))
            precisions = _rank_toxic_terms(labeled_df)
        features = list(
            dict.fromkeys(
                [
                    *precisions,
                    *(feature for lf in labeling_functions.values() for feature in lf),
                ]
            )
        )
        extract_features = F.arrow_udf(
            lambda batch: release_memory_and_return(cues_in(batch, features)),
            "array<int>",
        )
        feature_ids = extract_features("text").alias("cues")
        extracted_df = texts.select("doc_id", feature_ids)
        toxic = labeled_df.filter("label = 1").select(
            "doc_id", "component_id", feature_ids
        )
        with use_small_batches(docs.sparkSession):
            features_df, metrics = materialize_with_metrics(
                extracted_df, rows=F.count("*")
            )
            # Otherwise exploding the features would run the UDF twice, with two workers per core.
            toxic = materialize(toxic)

        labeling_functions = {**labeling_functions, **_mine_lexicons(toxic, precisions)}
        votes_df = known_labels.join(features_df, "left").fillna({"label": UNKNOWN})
        votes_df = votes_df.withColumn(
            "votes", _vote_bitmask(labeling_functions, features)
        )
        label_model = _fit_label_model(votes_df, labeling_functions)

        sample_df = _sample_by_hash(votes_df, metrics["rows"], training_rows)
        rows = (
            sample_df.groupBy("label", "votes", "cues")
            .count()
            .orderBy("label", "cues")
            .toArrow()
        )
        gold_labels = rows["label"].to_numpy()
        counts = rows["count"].to_numpy()
        targets = np.where(
            gold_labels == UNKNOWN,
            label_model.posterior(_unpack_votes(rows, labeling_functions)),
            gold_labels,
        )
        weights, bias = _fit_classifier(rows["cues"].combine_chunks(), targets, counts)
        return cls(
            {features[i]: weight for i, weight in weights.items()},
            bias,
            labeling_functions,
            label_model,
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null text is scored as empty."""
        ship_library(SparkSession.active())
        features = list(self.weights)
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            matches = release_memory_and_return(cues_in(texts, features))
            rows = matches.value_parent_indices().to_numpy()
            feature_ids = matches.flatten().to_numpy()
            return pa.array(
                sigmoid(bias + np.bincount(rows, weights[feature_ids], len(texts)))
            )

        return F.arrow_udf(predict_proba, "double")(text.cast("string"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the documents and return those that score below 0.5, with all their columns.

    Scoring runs eagerly in small batches, so reading the result needs no Python worker.
    """
    score = ToxicityModel.train(docs, labels).score(F.col("text"))
    with use_small_batches(docs.sparkSession):
        return exclude_by_texts(docs, docs.filter(score >= THRESHOLD))


def _sample_by_hash(rows: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows by a hash of their ids, prefiltering before the shuffle.

    Rows are deduplicated and those with null ids are hashed by content, so neither duplicates nor
    null ids dominate the sample.
    """
    has_id = F.col("doc_id").isNotNull()
    row_hash = F.when(has_id, F.xxhash64("doc_id")).otherwise(F.xxhash64(*rows.columns))
    sample_key = F.pmod(row_hash, F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    prefiltered_df = rows.filter(sample_key * total_rows < 2 * sample_size).distinct()
    return prefiltered_df.orderBy(sample_key, *rows.columns).limit(sample_size)


def _deduplicate_texts(labeled_df: DataFrame) -> DataFrame:
    """Return each ``text`` once, with a new ``doc_id``, ``label``, ``component_id`` and ``weight``.

    Near-duplicates form one component, and those with the same label share the weight of one text.
    """
    distinct_df = materialize(
        labeled_df.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("doc_id", F.xxhash64("text"))
    )
    components_df = materialize(
        find_near_duplicate_groups(distinct_df).join(distinct_df.drop("text"), "doc_id")
    )
    keys = ["component_id", "label"]
    weight = F.ceil(_UNITS_PER_TEXT / F.count("*")).alias("weight")
    weighted_df = Lookup(components_df.groupBy(keys).agg(weight), keys).join(
        components_df
    )
    return Lookup(
        weighted_df.select("doc_id", "component_id", "weight"), ["doc_id"]
    ).join(distinct_df)


def _rank_toxic_terms(labeled_df: DataFrame) -> dict[TextFeature, float]:
    """Return the terms that predict toxicity, by descending Wilson lower bound on precision."""

    @tidy
    def count_batch_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            yield from count_terms(batch["text"], labels, weights)

    term_counts = (
        labeled_df.select("text", "label", "weight")
        .mapInArrow(
            count_batch_terms, "kind string, value string, texts bigint, toxic bigint"
        )
        .groupBy("kind", "value")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    num_texts = F.col("texts") / _UNITS_PER_TEXT
    num_toxic = F.col("toxic") / _UNITS_PER_TEXT
    z = _CONFIDENCE_Z
    margin = z * F.sqrt(num_toxic * (num_texts - num_toxic) / num_texts + z * z / 4)
    scored_df = term_counts.withColumn(
        "precision", (num_toxic + z * z / 2 - margin) / (num_texts + z * z)
    )
    ranked_df = scored_df.filter(F.col("precision") >= _LIKELY).orderBy(
        F.desc("precision"), "kind", "value"
    )
    return {
        TextFeature(row.kind, row.value): row.precision for row in ranked_df.collect()
    }


def _mine_lexicons(
    toxic: DataFrame, precisions: dict[TextFeature, float]
) -> dict[str, list[TextFeature]]:
    """Build lexicons from the terms that rank among the most precise in multiple toxic texts.

    Near-duplicates count once toward a term's support. Lower ids in ``cues`` are more precise.
    """
    term_kinds = [(term_id, term.kind) for term_id, term in enumerate(precisions)]
    terms = Lookup(
        create_small_df(toxic.sparkSession, term_kinds, "number int, kind string"),
        ["number"],
    )
    term_rank = F.row_number().over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    support_df = (
        terms.join(
            toxic.select("doc_id", "component_id", F.explode("cues").alias("number"))
        )
        .withColumn("place", term_rank)
        .filter(F.col("place") <= _CREDITS_PER_TEXT)
        .groupBy("number")
        .agg(F.count_distinct("component_id").alias("credits"))
    )
    supported_ids = {row.number for row in support_df.filter("credits > 1").collect()}
    lexicons: dict[str, list[TextFeature]] = {}
    for term_id, term in enumerate(precisions):
        if term_id in supported_ids:
            confidence = "sure" if precisions[term] >= _SURE else "likely"
            lexicons.setdefault(f"mined {confidence} {term.kind}", []).append(term)
    return lexicons


def _vote_bitmask(
    labeling_functions: Mapping[str, Sequence[TextFeature]], features: list[TextFeature]
) -> Column:
    """Return a bitmask of the labeling functions that fire on a row's ``cues`` column."""
    feature_ids = {feature: i for i, feature in enumerate(features)}
    masks = np.zeros(len(features), np.int32)
    for bit, lf in enumerate(labeling_functions.values()):
        masks[[feature_ids[feature] for feature in lf]] |= 1 << bit
    mask_lookup = F.from_json(F.lit(str(masks.tolist())), "array<int>")
    return F.aggregate(
        "cues",
        F.lit(0),
        lambda acc, feature_id: acc.bitwiseOR(F.get(mask_lookup, feature_id)),
    )


def _unpack_votes(
    rows: pa.Table, labeling_functions: Mapping[str, Sequence[TextFeature]]
) -> np.ndarray:
    return (
        rows["votes"].to_numpy()[:, None] >> np.arange(len(labeling_functions)) & 1 > 0
    )


def _fit_label_model(
    votes_df: DataFrame, labeling_functions: Mapping[str, Sequence[TextFeature]]
) -> LabelModel:
    """Fit to all votes, upweighting labeled documents to at least the total unlabeled weight."""
    patterns = votes_df.groupBy("label", "votes").count().toArrow()
    patterns = patterns.sort_by([("label", "ascending"), ("votes", "ascending")])
    labels = patterns["label"].to_numpy()
    counts = patterns["count"].to_numpy()
    labeled_weight = max(
        counts[labels == UNKNOWN].sum() / max(counts[labels != UNKNOWN].sum(), 1), 1
    )
    votes = _unpack_votes(patterns, labeling_functions)
    weights = counts * np.where(labels == UNKNOWN, 1, labeled_weight)
    return LabelModel.fit(votes, weights, labels, guess=1 - 0.25 ** votes.sum(axis=1))


def _fit_classifier(
    feature_ids: pa.ListArray, targets: np.ndarray, counts: np.ndarray
) -> tuple[dict[int, float], float]:
    """Fit logistic regression to soft targets by coordinate descent; return weights and bias.

    Weights are L1-regularized and non-negative, so adding text cannot lower a document's score.
    """
    row_indices = feature_ids.value_parent_indices().to_numpy()
    rows_by_feature = {
        feature_id: row_indices[positions]
        for feature_id, positions in group_indices_by_label(
            feature_ids.flatten().to_numpy()
        )
    }
    weights, bias, margins = (
        dict.fromkeys(rows_by_feature, 0.0),
        0.0,
        np.zeros(len(targets)),
    )

    def compute_newton_step(rows: np.ndarray | slice) -> float:
        predicted = sigmoid(margins[rows])
        gradient = counts[rows] @ (predicted - targets[rows]) + _REGULARIZATION_STRENGTH
        hessian = (
            counts[rows] @ (predicted * (1 - predicted)) + _REGULARIZATION_STRENGTH
        )
        return float(min(max(-gradient / hessian, -1), 1))

    for _ in range(_NUM_EPOCHS):
        delta = compute_newton_step(slice(None))
        bias += delta
        margins += delta
        for feature_id, rows in rows_by_feature.items():
            delta = max(compute_newton_step(rows), -weights[feature_id])
            weights[feature_id] += delta
            margins[rows] += delta
    return {
        feature_id: weight for feature_id, weight in weights.items() if weight > 0
    }, bias
