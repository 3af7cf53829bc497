"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, data_dir)`` applied to the previous stage's output. All but
the last preserve the document schema. Training labels and trusted text are read from ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import corpus, near_duplicates, packing, quality, substrings, toxicity
from farelane.workspace import Workspace, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier. Null texts are kept."""
    return toxicity.drop_toxic(docs, corpus.read_training_labels(spark, data_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null and empty texts, and those with unusually high perplexity for their language."""
    return quality.drop_low_quality(
        docs, corpus.read_trusted_documents(spark, data_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null and empty texts are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span, and drop documents that have all their words removed.

    Texts that had no words pass through unchanged. ``n_chars`` is recomputed from the new text.
    """
    nested_docs = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduplicated = substrings.remove_repeated_windows(nested_docs)
    filtered = deduplicated.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    with_lengths = filtered.select("text", "others.*").withColumn(
        "n_chars", F.length("text")
    )
    return with_lengths.to(docs.schema.toNullable())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token IDs and position in a 2,048-token sequence.

    A null or empty text yields a single chunk containing only the separator token.
    """
    chunks = packing.tokenize_and_split(
        docs, corpus.get_tokenizer_path(packing.DEFAULT_TOKENIZER)
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks.

    Each stage's output is persisted as Parquet in the shared workspace and read by the next stage.
    """
    workspace = Workspace(spark)
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs
