"""Readers and filters for training corpus tables, stored as Parquet datasets in one directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.joins import Lookup
from farelane.sources.archive import dataset_path

_NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(dataset_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, ``quality`` (0/1) and ``toxic`` (0/1)."""
    return spark.read.parquet(dataset_path(data_dir, "labels"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split, excluding held-out documents."""
    return read_labels(spark, data_dir).filter(~is_held_out())


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents labeled as high quality in the training split."""
    high_quality_labels = read_training_labels(spark, data_dir).filter(
        F.col("quality") == 1
    )
    return filter_by_ids(read_documents(spark, data_dir), high_quality_labels)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``, an array of floats."""
    return spark.read.parquet(dataset_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(dataset_path(data_dir, "conversations"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the ``text`` column, treating null as the empty string."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def filter_by_ids(docs: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``allowlist``, preserving column order."""
    return _join_by_key(docs, allowlist, F.col("doc_id"), "semi")


def exclude_by_ids(docs: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``blocklist``, preserving null ids and column order."""
    return _join_by_key(docs, blocklist, F.col("doc_id"), "anti")


def exclude_by_texts(docs: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop documents whose ``text`` is in ``blocklist``, ignoring ids. Null is treated as empty."""
    return _join_by_key(docs, blocklist, text_digest(), "anti")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _join_by_key(
    docs: DataFrame, lookup_df: DataFrame, key: Column, how: str
) -> DataFrame:
    keys = Lookup(lookup_df.select(key.alias("key")).distinct(), ["key"])
    return keys.join(
        docs.select(key.alias("key"), F.struct("*").alias("row")), how
    ).select("row.*")
