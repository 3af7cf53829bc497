"""Perplexity-based quality filtering with a model of trusted text and per-language cutoffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.corpus import exclude_by_ids
from farelane.llm.kneser_ney import TrigramModel
from farelane.llm.workers import use_small_batches
from farelane.operators.joins import Lookup
from farelane.operators.ordering import exact_percentiles
from farelane.workspace import eager_shuffle_cleanup, materialize

# Log perplexities are rounded to this many decimal places before computing quantiles.
_DECIMALS = 3


def evaluate_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    iqr_multiplier: float = 3.0,
    min_median_ratio: float = 8.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``cutoff``, ``kept``.

    A Kneser-Ney model is trained on all ``trusted_docs``, cross-fitted because they usually also
    appear in ``docs``. Each language's cutoff comes from the quartiles of its log perplexities: the
    upper quartile plus ``iqr_multiplier`` interquartile ranges, but at least ``min_median_ratio``
    times the median perplexity. Unlike a fixed percentile, this rejects nothing in a clean corpus.
    Duplicate texts count once in the quartiles, and at most a quarter of a language's texts may be
    low quality.

    A text that is null or has no tokens is rejected and excluded from the quartiles. A null
    language is treated as a separate language. In a language without trusted text, nearly all words
    are equally unlikely. A perplexity equal to the cutoff is kept. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output. Without any trusted
    text, all texts are equally likely and are kept.
    """
    with eager_shuffle_cleanup(docs.sparkSession), use_small_batches(docs.sparkSession):
        scored = materialize(
            TrigramModel.train(trusted_docs, cross_fit=True).perplexities(docs)
        )
    # JSON-encode the language to get a null-safe join key.
    keyed = scored.withColumn("language", F.to_json(F.array("lang")))
    distinct_scores = (
        keyed.filter("n_tokens > 0").select("language", "perplexity").distinct()
    )
    quartiles = exact_percentiles(
        distinct_scores.withColumn("level", F.round(F.log("perplexity"), _DECIMALS)),
        ["language"],
        "level",
        {"lower": 25, "median": 50, "upper": 75},
    )
    upper_fence = F.exp(
        F.col("upper") + iqr_multiplier * (F.col("upper") - F.col("lower"))
    )
    cutoff = F.greatest(upper_fence, min_median_ratio * F.exp("median")).alias("cutoff")
    cutoffs = Lookup(quartiles.select("language", cutoff), ["language"])
    is_kept = (F.col("n_tokens") > 0) & (F.col("perplexity") <= F.col("cutoff"))
    return cutoffs.join(keyed, "left").select(
        *scored.columns, "cutoff", is_kept.alias("kept")
    )


def drop_low_quality(docs: DataFrame, trusted_docs: DataFrame) -> DataFrame:
    """Drop documents whose id is rejected by the quality filter, preserving all columns."""
    return exclude_by_ids(
        docs, evaluate_quality(docs, trusted_docs).filter(~F.col("kept"))
    )
