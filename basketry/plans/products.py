"""Named jobs about products: association rules, the catalog, and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import feed as feed_ops
from basketry.operators import products
from basketry.plans.common import cleaned_ledger, feed, ledger, save
from basketry.plans.feed import FEED_MESSAGES_CTE, INGEST_EXPORT_FILES_SQL, valid_export_lines
from basketry.sources.lines import LINE_COLUMNS


def product_association_rules(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Products that at least half of the baskets with some others hold, and at least 1 % of all."""
    return save(products.association_rules(cleaned_ledger(spark, data_dir)), out)


def product_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Name, price and selling period of each product over the ledger, the export files and the feed."""
    exports = valid_export_lines(spark, data_dir).select(*LINE_COLUMNS)
    messages = feed_ops.messages(feed(spark, data_dir)).select(*LINE_COLUMNS)
    lines = ledger(spark, data_dir).select(*LINE_COLUMNS).unionByName(exports).unionByName(messages)
    return save(products.catalog(lines), out)


PRODUCT_CATALOG_SQL = "WITH " + FEED_MESSAGES_CTE + f""",
exported AS ({INGEST_EXPORT_FILES_SQL}),
sold AS (
  SELECT * FROM (
    SELECT StockCode, Description, Quantity, UnitPrice, InvoiceDate FROM merged_lines
    UNION ALL
    SELECT StockCode, Description, Quantity, UnitPrice, InvoiceDate FROM exported
  ) WHERE Quantity > 0 AND regexp_matches(StockCode, '^[0-9]')
),
names AS (
  SELECT StockCode, Description AS Name,
         row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) AS place
  FROM sold WHERE Description <> '' GROUP BY StockCode, Description
),
prices AS (
  SELECT StockCode, UnitPrice AS Price,
         row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, UnitPrice DESC) AS place
  FROM sold WHERE UnitPrice > 0 GROUP BY StockCode, UnitPrice
),
spans AS (
  SELECT StockCode, min(InvoiceDate) AS FirstSold, max(InvoiceDate) AS LastSold, count(*) AS Lines FROM sold GROUP BY StockCode
)
SELECT s.StockCode, n.Name, p.Price, s.FirstSold, s.LastSold, s.Lines
FROM spans s
LEFT JOIN names n ON n.StockCode = s.StockCode AND n.place = 1
LEFT JOIN prices p ON p.StockCode = s.StockCode AND p.place = 1
"""


def trace_cancellations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cancelled units and the purchases they undo, partial cancellations included."""
    return save(products.trace_cancellations(ledger(spark, data_dir)), out)
