"""Table I/O.

Raw tables are either Parquet snapshots holding every column as text, or
folders of header CSV part files (the form in which a landing arrives). Clean
tables and reports are Parquet snapshots replaced whole on each write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readerpulse.operators.joins import broadcast_if_small


def raw_table_path(root: str, table: str) -> str:
    """Location of raw table ``table`` under a data folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read raw table ``table`` from the data folder ``root``."""
    return spark.read.parquet(raw_table_path(root, table))


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing manifest: one row per landed source file."""
    return read_raw(spark, root, "landed_files")


def rows_of_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The raw rows that came from ``files`` (one column ``src_file``).

    The range of their names lets the scan pass over parts of the table that hold other files only.
    """
    first, last = files.agg(F.min("src_file"), F.max("src_file")).first()
    return raw.where(F.col("src_file").between(F.lit(first), F.lit(last))).join(broadcast_if_small(files), "src_file", "left_semi")


def read_landed_csv(spark: SparkSession, root: str, folder: str, columns: list[str]) -> DataFrame:
    """Read a landing folder of header CSV part files (``root/folder/part-*.csv``).

    ``src_file`` names each row's part file as ``folder/<file name>``, the way
    the landing manifest names it, taken from the file path of the row.
    """
    df = read_raw_csv(spark, f"{root.rstrip('/')}/{folder}", columns)
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(*columns, F.concat(F.lit(f"{folder}/"), name).alias("src_file"))


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text column holds a line break."""
    found = [F.col(f.name).rlike(r"[\r\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return not df.where(F.exists(F.array(*found), lambda c: F.coalesce(c, F.lit(False)))).isEmpty() if found else False


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a folder of header CSV part files with every column as text.

    Without ``line_breaks`` inside fields, many tasks can share a large file.

    No schema inference: a full pass over the data to guess types would be
    both slow and lossy. Empty fields read as NULL.
    """
    reader = (spark.read.option("header", "true").option("inferSchema", "false").option("multiLine", line_breaks)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write text columns as header CSV part files, spaces kept (an empty value reads back as NULL)."""
    (df.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose each DataFrame to SQL under its name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table snapshot."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, files: int | None = None,
                partition_by: list[str] | None = None) -> None:
    """Replace the snapshot at ``path`` with ``df`` as Parquet.

    ``files`` fixes the number of output files (a round-robin shuffle);
    ``partition_by`` lays the table out in folders for partition pruning.
    """
    if files:
        df = df.repartition(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
