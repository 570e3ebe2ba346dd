"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows in one partition of a model fit, at most, once the cluster has two partitions for each core.
FIT_ROWS = 500_000


def spread(df: DataFrame, most_rows: int = FIT_ROWS) -> DataFrame:
    """Deal rows evenly over two partitions for each core, and over more only where rows are many.

    Model fits pass over their rows dozens of times, so one even exchange pays off at any
    size, and the fit does not depend on how the input was cut into files. A boosted fit runs
    hundreds of short stages, and each of their tasks reports to the Spark driver. So the number
    of partitions follows the rows, which are counted first, and not the session's number of
    shuffle partitions, which only keeps small fits from being cut finer than other jobs.
    Where rows ask for more partitions, these fill all cores each time, as every stage of a fit
    waits for its last task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    at_once = min(shuffle_partitions, 2 * cores)
    by_rows = -(-df.count() // most_rows)
    return df.repartition(at_once if by_rows <= at_once else -(-by_rows // cores) * cores)
