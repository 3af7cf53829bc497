"""Queries that run each operator on a full corpus, with checksums for auditing the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import (
    bpe,
    corpus,
    near_duplicates,
    packing,
    quality,
    sharding,
    substrings,
    top_k,
    toxicity,
)
from farelane.llm.tokens import ID_TYPE
from farelane.llm.winnowing import WORD_DELIMITER

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = corpus.read_documents(spark, data_dir)
    model = toxicity.ToxicityModel.train(
        docs, corpus.read_training_labels(spark, data_dir)
    )
    scored = docs.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence and offset."""
    tokenizer_path = corpus.get_tokenizer_path(packing.DEFAULT_TOKENIZER)
    pieces = packing.tokenize_and_split(
        corpus.read_documents(spark, data_dir), tokenizer_path
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(with_checksums)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its perplexity under a model trained on the trusted documents."""
    trusted_docs = corpus.read_trusted_documents(spark, data_dir)
    return quality.evaluate_quality(
        corpus.read_documents(spark, data_dir), trusted_docs
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a hash of the remaining words."""
    texts = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = substrings.remove_repeated_windows(texts)
    words = F.array_remove(F.split(corpus.text_or_empty(), WORD_DELIMITER), "")
    digest = F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share three quarters of their five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        corpus.read_documents(spark, data_dir)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top five matches of each vector whose id is divisible by 50."""
    vector = top_k.quantize(F.col("embedding")).alias("vector")
    vectors = corpus.read_embeddings(spark, data_dir).select("vec_id", vector)
    return top_k.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    ranks = bpe.read_ranks(corpus.get_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.encode(
        corpus.read_documents(spark, data_dir), ranks, verify=True
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / ID_TYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into 24 shards of roughly equal byte size."""
    doc_sizes = corpus.read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(corpus.text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = sharding.assign_shards(doc_sizes, shards=24, size=F.col("size"))
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))
