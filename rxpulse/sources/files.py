"""CSV and JSON files: headered CSV with declared schemas, and one-row metrics records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ROWS_PER_FILE = 2_000_000
"""A file with line breaks inside texts can't be split among tasks, so none gets more rows than this."""


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headered, quoted CSV; an empty field is NULL; texts may hold line breaks; no schema inference."""
    return spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV part files that ``read_csv`` reads back unchanged, but for empty texts.

    Every field is quoted, so that line breaks, quotes, separators and outer spaces survive.
    """
    writer = df.write.mode("overwrite").options(**CSV_FORMAT).option("quoteAll", True).option("emptyValue", "")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def changed_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: ``rows_written`` in ``source``, ``rows_read`` in ``copy``, and ``rows_changed``.

    The last counts rows of ``source`` without an equal row in ``copy``, repeated rows matched one to one and
    an empty text equal to NULL.  Rows are compared by two hashes of their texts, counted on both sides.
    """

    def hashed(df: DataFrame, side: str) -> DataFrame:
        texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
        counted = df.select(F.xxhash64(*texts).alias("a"), F.hash(*texts).alias("b")).groupBy("a", "b")
        return counted.agg(F.count("*").alias(side))

    both = hashed(source, "written").join(hashed(copy, "read"), ["a", "b"], "full").fillna(0)
    return both.agg(
        *(F.coalesce(F.sum(side), F.lit(0)).alias(f"rows_{side}") for side in ("written", "read")),
        F.coalesce(F.sum(F.greatest(F.col("written") - F.col("read"), F.lit(0))), F.lit(0)).alias("rows_changed"),
    )


def write_metrics(df: DataFrame, path: str) -> None:
    """Write a metrics record (a small DataFrame, usually one row) as JSON lines."""
    df.write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
