"""Reading the payment feeds.

The suffix of a path picks the reader, as the scoring job does: ``.parquet``
for Parquet, ``.csv`` for CSV. A missing path or any other suffix is an
error, raised before Spark plans anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``, stored as ``name.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _check_exists(path: str) -> None:
    if "://" in path:
        return  # remote stores are checked by Spark when it lists the path
    if not os.path.exists(path):
        raise FileNotFoundError(f"input not found: {path}")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet file or folder."""
    if not path.rstrip("/").endswith(".parquet"):
        raise ValueError(f"unsupported format for {path!r}: expected .parquet")
    _check_exists(path)
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header, every column as text exactly as written.

    Quoted fields may hold commas, quotes and line breaks. No type is
    inferred; cleaning parses the text (see ``operators.cleaning``). Because of the
    line breaks each file is read by one task. For a feed without any in its
    cells, ``line_breaks=False`` lets Spark split large files.
    """
    if not path.rstrip("/").endswith(".csv"):
        raise ValueError(f"unsupported format for {path!r}: expected .csv")
    _check_exists(path)
    reader = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed, choosing the reader from the suffix."""
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        return scan_parquet(spark, path)
    if p.endswith(".csv"):
        return scan_csv(spark, path)
    raise ValueError(f"unsupported format for {path!r}: expected .parquet or .csv")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return scan_parquet(spark, table_path(folder, name))
