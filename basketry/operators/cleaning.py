"""Cleaning of raw invoice lines.

The rules, in order:

1. drop guest lines (no ``CustomerID``);
2. a missing ``Description`` becomes the empty string;
3. remove cancellations: every negative line, and every line with the same
   customer and product whose quantity is the opposite of a negative
   line's, whatever its date, price or invoice number;
4. drop lines whose price is exactly zero (negative and missing prices stay).

A zero-price cancellation still cancels because step 3 runs before step 4.
Rows are a bag: repeated rows keep their multiplicity, so set operators
that deduplicate (``subtract``, ``intersect``) are never used.

Cancellation matching is a three-key equi anti join against the distinct
cancellation keys.  The key table is pre-aggregated (distinct) before the
shuffle; Spark's adaptive execution broadcasts it when its measured size
is small and otherwise runs a sort-merge anti join, splitting a skewed key
(one wholesale account may hold a large share of all lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import if_small, materialize

CUSTOMER = "CustomerID"
PRODUCT = "StockCode"
QUANTITY = "Quantity"
PRICE = "UnitPrice"


def drop_null_keys(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``cols`` (default: the customer) is NULL."""
    for c in cols or [CUSTOMER]:
        df = df.filter(F.col(c).isNotNull())
    return df


def fill_missing_text(df: DataFrame, cols: list[str] | None = None, value: str = "") -> DataFrame:
    """Replace NULL in the text columns ``cols`` (default: Description) with ``value``."""
    return df.na.fill(value, subset=cols or ["Description"])


def negative_lines(df: DataFrame) -> DataFrame:
    """Lines with a negative quantity."""
    return df.filter(F.col(QUANTITY) < 0)


def cancellation_lines(df: DataFrame) -> DataFrame:
    """Customer, product and quantity of every negative line, most negative first."""
    return (
        negative_lines(df)
        .select(CUSTOMER, PRODUCT, QUANTITY)
        .orderBy(F.col(QUANTITY).asc(), F.col(CUSTOMER).asc(), F.col(PRODUCT).asc())
    )


def cancellation_keys(df: DataFrame) -> DataFrame:
    """Distinct (customer, product, quantity) that some negative line cancels."""
    return (
        negative_lines(df)
        .select(CUSTOMER, PRODUCT, (-F.col(QUANTITY)).alias(QUANTITY))
        .distinct()
    )


def cancellation_candidates(df: DataFrame) -> DataFrame:
    """Lines whose customer has some cancellation and whose product has some
    cancellation, the two tested independently.

    Both lists go to every task where they are small, so that the lines of a
    popular product aren't sorted in one task."""
    neg = negative_lines(df)
    customers = if_small(materialize(neg.select(CUSTOMER).distinct()))
    products = if_small(materialize(neg.select(PRODUCT).distinct()))
    return df.join(customers, CUSTOMER, "left_semi").join(products, PRODUCT, "left_semi").select(*df.columns)


def cancellation_counterparts(df: DataFrame) -> DataFrame:
    """Lines matched by a cancellation: same customer and product, opposite
    quantity.  Each line is returned once however many cancellations match."""
    return df.join(cancellation_keys(df), [CUSTOMER, PRODUCT, QUANTITY], "left_semi").select(*df.columns)


def remove_cancellations(df: DataFrame) -> DataFrame:
    """All lines except negative lines and their counterparts."""
    kept = df.filter(F.col(QUANTITY).isNull() | (F.col(QUANTITY) >= 0))
    return kept.join(cancellation_keys(df), [CUSTOMER, PRODUCT, QUANTITY], "left_anti").select(*df.columns)


def drop_zero_price(df: DataFrame) -> DataFrame:
    """Drop lines priced exactly zero; negative and missing prices stay."""
    return df.filter(~F.col(PRICE).eqNullSafe(0))


def prepare_lines(df: DataFrame) -> DataFrame:
    """Rules 1 and 2: guest lines dropped, missing descriptions filled."""
    return df.transform(drop_null_keys).transform(fill_missing_text)


def clean_transactions(df: DataFrame) -> DataFrame:
    """All four cleaning rules in order."""
    return df.transform(prepare_lines).transform(remove_cancellations).transform(drop_zero_price)
