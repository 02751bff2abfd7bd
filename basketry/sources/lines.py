"""Readers for invoice lines: the sales ledger and the line feed.

Both carry the same eight line columns.  They are read with a fixed
schema (no inference) and prices are normalized so that NaN, which Spark
treats as an ordinary value that sorts above every number, becomes NULL,
which is what "missing" means throughout the package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight columns of an invoice line, in their canonical order.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), True),
        T.StructField("StockCode", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.LongType(), True),
        T.StructField("InvoiceDate", T.TimestampNTZType(), True),
        T.StructField("UnitPrice", T.DoubleType(), True),
        T.StructField("CustomerID", T.LongType(), True),
        T.StructField("Country", T.StringType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("EventId", T.LongType(), True),
        T.StructField("ArrivedAt", T.TimestampNTZType(), True),
    ]
    + LINE_SCHEMA.fields
)


def nan_to_null(col: Column) -> Column:
    """NULL where the double value is NaN, the value otherwise."""
    return F.when(~F.isnan(col), col)


def conform_lines(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cast a table to the line schema, NaN prices as NULL.

    ``extra`` names leading columns to keep in front of the eight line
    columns (for example ``EventId``).
    """
    cols = []
    for name in extra or []:
        cols.append(F.col(name))
    for field in LINE_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name == "UnitPrice":
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read invoice lines from ``path`` with the fixed eight-column schema.

    ``fmt`` is ``parquet`` (the default) or ``csv`` (a header row and the
    columns in schema order; quotes within a field are doubled, and a
    CustomerID may end in ``.0``).  Another header or a malformed row fails.
    The fixed schema lets Catalyst prune
    columns and push filters into the scan.
    """
    if fmt == "parquet":
        raw = spark.read.schema(LINE_SCHEMA).parquet(path)
    elif fmt == "csv":
        text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "CustomerID" else f.dataType) for f in LINE_SCHEMA.fields])
        raw = spark.read.schema(text).csv(path, header=True, enforceSchema=False, escape='"', mode="FAILFAST")
        raw = raw.withColumn("CustomerID", F.regexp_replace("CustomerID", r"\.0$", ""))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform_lines(raw)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the line feed (EventId, ArrivedAt and the eight line columns)."""
    raw = spark.read.schema(FEED_SCHEMA).parquet(path)
    return conform_lines(raw, extra=["EventId", "ArrivedAt"])


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the eight-column invoice-line table (Parquet or CSV)."""
    return read_lines(spark, path, fmt)
