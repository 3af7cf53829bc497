"""Builders for small synthetic corpora."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.sources.archive import dataset_path
from farelane.statements import get_query_sql

# Null, empty and blank texts, unusual whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two\twords\n",
    "no break em\x1cfile\x85next",
    "nul\0byte İstanbul ÄÖÜ straße 路线 🚕 é",
    "it's <|endoftext|> they'll  've\n\n 42abc... ",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_changes):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


def make_text_df(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_small_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'stray' AS `{name}`" for name in names))


def make_duplicate_docs_df(spark, doc_id, text, count):
    """Return ``count`` copies of one document across four partitions."""
    columns = [
        F.lit(doc_id).cast("bigint").alias("doc_id"),
        F.lit(text).cast("string").alias("text"),
    ]
    return spark.range(count, numPartitions=4).select(columns)


def run_reference_sql(query, data_dir):
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return sorted(conn.sql(get_query_sql(query)).fetchall())
