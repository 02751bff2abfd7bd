"""Table profiling: previews, missing-value counts, column descriptions.

Each profile is one aggregation pass over the table (partial aggregates
per task, merged once), then reshaped into long rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.cleaning import QUANTITY, cancellation_keys

_FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the caller's order, ascending with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ColumnName, Missing (NULL, or NaN for doubles)."""
    aggs = [F.count_if(is_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (ColumnName, Missing)")


def total_nulls(df: DataFrame) -> DataFrame:
    """One row: TotalMissing, the missing cells over all columns and rows."""
    total = None
    for c in df.columns:
        term = F.count_if(is_missing(df, c))
        total = term if total is None else total + term
    return df.agg(total.cast("bigint").alias("TotalMissing"))


def table_info(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: TableName, ColumnName, DataType, Rows, NonMissing."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~is_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', '{df.schema[c].dataType.simpleString()}', `{c}`" for c in df.columns
    )
    return wide.selectExpr(
        f"'{table_name}' as TableName",
        f"stack({len(df.columns)}, {parts}) as (ColumnName, DataType, NonMissing)",
        "__rows as Rows",
    ).select("TableName", "ColumnName", "DataType", "Rows", "NonMissing")


def count_where(df: DataFrame, predicate: Column, name: str = "Rows") -> DataFrame:
    """One row: the number of rows where ``predicate`` is true (NULL is not)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint").alias(name))


def cancellation_audit(prepared: DataFrame) -> DataFrame:
    """Negative lines, counterpart lines and all lines removed by cancellation.

    ``prepared`` is the lines after guest lines are dropped and
    descriptions filled.  Each line is flagged by a left join against the
    distinct cancellation keys (which cannot multiply rows), then one
    aggregation counts the flags.
    """
    keys = cancellation_keys(prepared).withColumn("__matched", F.lit(True))
    flagged = prepared.join(keys, ["CustomerID", "StockCode", "Quantity"], "left")
    negative = F.coalesce(F.col(QUANTITY) < 0, F.lit(False))
    counterpart = ~negative & F.col("__matched").isNotNull()
    return flagged.agg(
        F.count_if(negative).cast("bigint").alias("NegativeLines"),
        F.count_if(counterpart).cast("bigint").alias("CounterpartLines"),
        F.count_if(negative | counterpart).cast("bigint").alias("RemovedLines"),
    )
