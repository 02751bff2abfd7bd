"""Calendar features of an invoice timestamp, as native column expressions.

The timestamp is taken as written (``TIMESTAMP_NTZ``), so no session time
zone shifts it.  Names follow the enriched-lines schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month and day names, Monday first: the labels reports use.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(month: Column) -> Column:
    """Full English name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def day_name(day_of_week: Column) -> Column:
    """Full English name of a weekday number, Monday 0 to Sunday 6."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), day_of_week + 1)


def calendar_columns(ts: str = "InvoiceDate") -> dict[str, Column]:
    """The ten calendar features of ``ts``, by output column name."""
    t = F.col(ts)
    month = F.month(t)
    dow = F.weekday(t)
    return {
        "InvoiceDateDay": F.to_date(t),
        "InvoiceDateTime": F.date_format(t, "HH:mm:ss"),
        "InvoiceYear": F.year(t),
        "InvoiceMonth": month,
        "InvoiceMonthName": month_name(month),
        "InvoiceDay": F.dayofmonth(t),
        "InvoiceDayName": day_name(dow),
        "InvoiceDayOfWeek": dow,
        "InvoiceWeekOfYear": F.weekofyear(t),
        "InvoiceHour": F.hour(t),
    }


def line_total(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times unit price as a double; NULL when either is NULL."""
    return F.col(quantity).cast("double") * F.col(price).cast("double")


def add_calendar_features(df, ts: str = "InvoiceDate"):
    """``df`` with the ten calendar features of ``ts`` added in one projection."""
    return df.withColumns(calendar_columns(ts))


def add_line_total(df, name: str = "TotalValue"):
    """``df`` with the line total (Quantity x UnitPrice) added."""
    return df.withColumn(name, line_total())
