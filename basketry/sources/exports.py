"""CSV export files of a second sales channel, read line by line.

Input rows are ``(file_name, line_no, line)``: the raw text of every line of
every export file.  Each line is parsed with Spark's own CSV parser
(``from_csv``; double quotes enclose a field, ``""`` is one quote) and
validated field by field with native expressions.  Valid lines become
invoice lines tagged with their file and line number; invalid ones go to a
quarantine table with their raw text.  Both writes are keyed by (file,
line), so re-ingesting the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.lines import LINE_COLUMNS

# Header order of the export files.
EXPORT_FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# The last column holds lines with too few or too many fields.
_CSV_SCHEMA = ", ".join(f"f{i} STRING" for i in range(len(EXPORT_FIELDS))) + ", broken STRING"
_CSV_OPTIONS = {"columnNameOfCorruptRecord": "broken", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}

DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
QUANTITY_PATTERN = r"^-?[0-9]+$"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
CUSTOMER_PATTERN = r"^[0-9]+(\.0)?$"

PARSED_COLUMNS = LINE_COLUMNS + ["SourceFile", "SourceLine"]


def _blank_to_null(c):
    return F.when(c != "", c)


def parse_export_rows(rows: DataFrame, dedupe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (valid invoice lines, quarantined lines).

    Each (file, line number) is expected once, as the export reader stores
    it; ``dedupe=True`` first keeps one copy of each (a grouped aggregate,
    at the cost of a shuffle).  Line 1 of each file (the header) and empty
    lines are skipped; one trailing carriage return is stripped.
    """
    if dedupe:
        rows = rows.groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
    base = (
        rows.select(
            F.col("file_name").alias("SourceFile"),
            F.col("line_no").cast("bigint").alias("SourceLine"),
            F.regexp_replace(F.col("line"), "\r$", "").alias("text"),
        )
        .filter((F.col("SourceLine") != 1) & (F.col("text") != ""))
    )
    # Parsing is the costly step.  Emitting the parsed struct from a
    # one-element generator keeps the optimizer from inlining the parser into
    # every validation predicate, so each line is parsed exactly once.
    parsed = base.select(
        "SourceFile", "SourceLine", "text", F.explode(F.array(F.from_csv(F.col("text"), _CSV_SCHEMA, _CSV_OPTIONS))).alias("p")
    )
    fields = {name: F.col(f"p.f{i}") for i, name in enumerate(EXPORT_FIELDS)}
    date_s = fields["InvoiceDate"]
    ts = F.try_make_timestamp_ntz(
        F.regexp_extract(date_s, DATE_PATTERN, 3).try_cast("int"),
        F.regexp_extract(date_s, DATE_PATTERN, 1).try_cast("int"),
        F.regexp_extract(date_s, DATE_PATTERN, 2).try_cast("int"),
        F.regexp_extract(date_s, DATE_PATTERN, 4).try_cast("int"),
        F.regexp_extract(date_s, DATE_PATTERN, 5).try_cast("int"),
        F.lit(0),
    )

    def empty(c):
        return c.isNull() | (c == "")

    checks = [
        F.col("p.broken").isNull(),
        ~empty(fields["InvoiceNo"]),
        ~empty(fields["StockCode"]),
        ~empty(fields["Country"]),
        empty(fields["Quantity"]) | (fields["Quantity"].rlike(QUANTITY_PATTERN) & fields["Quantity"].try_cast("bigint").isNotNull()),
        F.coalesce(date_s.rlike(DATE_PATTERN), F.lit(False)) & ts.isNotNull(),
        empty(fields["UnitPrice"]) | fields["UnitPrice"].rlike(PRICE_PATTERN),
        empty(fields["CustomerID"])
        | (
            fields["CustomerID"].rlike(CUSTOMER_PATTERN)
            & F.regexp_replace(fields["CustomerID"], r"\.0$", "").try_cast("bigint").isNotNull()
        ),
    ]
    valid = F.lit(True)
    for c in checks:
        valid = valid & F.coalesce(c, F.lit(False))
    flagged = parsed.select(
        "SourceFile", "SourceLine", "text", "p", F.explode(F.array(F.struct(valid.alias("valid"), ts.alias("ts")))).alias("chk")
    ).select("SourceFile", "SourceLine", "text", "p", "chk.valid", "chk.ts")
    good = flagged.filter("valid").select(
        fields["InvoiceNo"].alias("InvoiceNo"),
        fields["StockCode"].alias("StockCode"),
        _blank_to_null(fields["Description"]).alias("Description"),
        _blank_to_null(fields["Quantity"]).try_cast("bigint").alias("Quantity"),
        F.col("ts").alias("InvoiceDate"),
        _blank_to_null(fields["UnitPrice"]).try_cast("double").alias("UnitPrice"),
        F.regexp_replace(_blank_to_null(fields["CustomerID"]), r"\.0$", "").try_cast("bigint").alias("CustomerID"),
        fields["Country"].alias("Country"),
        "SourceFile",
        "SourceLine",
    )
    bad = flagged.filter(~F.col("valid")).select("SourceFile", "SourceLine", F.col("text").alias("RawText"))
    return good, bad


def _append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(*keys)
        new = df.join(existing, keys, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        new = df
    new.write.mode("append").parquet(path)


def ingest_exports(rows: DataFrame, lines_path: str, quarantine_path: str) -> None:
    """Append newly seen valid lines and quarantined lines to their tables.

    Rows already present (same file and line number) are skipped, so a
    rerun or a restart after a partial run adds no duplicates.
    """
    good, bad = parse_export_rows(rows)
    _append_new(good, lines_path, ["SourceFile", "SourceLine"])
    _append_new(bad, quarantine_path, ["SourceFile", "SourceLine"])


def read_export_rows(spark: SparkSession, path: str) -> DataFrame:
    """Export lines stored as a (file_name, line_no, line) table."""
    return spark.read.schema("file_name STRING, line_no BIGINT, line STRING").parquet(path)
