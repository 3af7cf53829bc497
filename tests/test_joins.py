import pytest
from pyspark.sql import functions as F

from farelane.operators.joins import BROADCAST_SETTING, Lookup
from farelane.session import default_settings
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows

NO_BROADCAST_NO_AQE_CONFIG = {
    BROADCAST_SETTING: "0",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(num_rows, numPartitions=40).select(
        F.nullif(key, F.lit(7)).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark, 6000)
    labels_df = spark.range(0, 1500, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )
    with default_settings(spark, NO_BROADCAST_NO_AQE_CONFIG):
        joined_df = Lookup(labels_df, ["key"]).join(skewed_df, how)
        assert "_shard" in get_executed_plan(joined_df)
        assert_same_rows(
            collect_rows(joined_df), collect_rows(skewed_df.join(labels_df, "key", how))
        )


@pytest.mark.parametrize("weight", [None, "count"])
def test_hot_key_is_distributed_across_partitions(spark, weight):
    skewed_df = make_skewed_df(spark, 90_000)
    with default_settings(spark, NO_BROADCAST_NO_AQE_CONFIG):
        joined_df = Lookup(skewed_df.groupBy("key").count(), ["key"], weight).join(
            skewed_df
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    skewed_df = make_skewed_df(spark, 100)

    def get_join_plan(text_length):
        lookup_df = (
            spark.range(10)
            .toDF("key")
            .withColumn("text", F.repeat(F.lit("x"), text_length))
        )
        return get_executed_plan(Lookup(lookup_df, ["key"]).join(skewed_df))

    with default_settings(spark, {BROADCAST_SETTING: "10000"}):
        assert "SortMergeJoin" not in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(10_000)


def test_stream_only_hot_key_is_distributed_across_partitions(spark, folder):
    spark.range(30_000).withColumn("key", F.lit(0).cast("bigint")).write.parquet(
        folder("in")
    )
    stream_df = spark.readStream.schema("id bigint, key bigint").parquet(folder("in"))
    uniform_df = spark.range(1000).toDF("key").withColumn("rows", F.lit(1))
    with default_settings(spark, NO_BROADCAST_NO_AQE_CONFIG):
        partition_ids_df = (
            Lookup(uniform_df, ["key"], "rows")
            .join(stream_df)
            .select(F.spark_partition_id())
        )
        writer = partition_ids_df.toDF("task").writeStream.trigger(availableNow=True)
        writer.start(
            folder("out"), checkpointLocation=folder("checkpoint")
        ).awaitTermination()
    partition_sizes = [
        row[1]
        for row in spark.read.parquet(folder("out")).groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000
