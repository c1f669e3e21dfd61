"""Repartitioning helpers for data that is compute-intensive relative to its size."""

from pyspark.sql import Column, DataFrame, SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def get_num_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF, "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so AQE won't coalesce small partitions."""
    return df.repartition(get_num_partitions(df.sparkSession), *keys)
