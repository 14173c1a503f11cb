"""The place of every row in an order over all rows, without a window that gathers them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.session import run_dir


def in_order(rows: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` written in the order of ``keys`` and read back with their place from 0, ``at``.

    Files follow each other in order, so a row's place is that in its file plus the rows of the files before.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "in-order")
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(folder)
    rows = spark.read.parquet(folder).select("*", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("file"),
                                             F.col("_metadata.row_index").alias("at"))
    before = F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))  # one row a file
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file").withColumn("at", F.col("at") + F.col("before")).drop("file", "before")
