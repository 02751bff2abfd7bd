"""Products: what is bought together, what they are called and cost, and which purchases come back."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def product_lines(lines: DataFrame) -> DataFrame:
    """Lines of products; codes that don't start with a digit are charges."""
    return lines.filter(F.col("StockCode").rlike("^[0-9]"))


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct products (``items``) of each invoice, whoever the customer."""
    return product_lines(lines).groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items"))


def marks(found: DataFrame, codes: list[str]) -> DataFrame:
    """Which baskets hold which of ``codes``: one bit for each, some thousand baskets a row."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(codes, pa.string())
        for batch in batches:
            items = batch.column(0)
            place = pc.index_in(items.flatten().cast(pa.string()), known).to_numpy(zero_copy_only=False)
            basket = np.repeat(np.arange(len(items)), pc.list_value_length(items).to_numpy(zero_copy_only=False))
            held = np.zeros((len(codes), -(-len(items) // 64) * 64), bool)
            some = ~np.isnan(place)
            held[place[some].astype(int), basket[some]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])

    return found.select("items").mapInArrow(mark, "bits binary")


def count_together(marked: DataFrame, products: int, sets: np.ndarray) -> np.ndarray:
    """In how many baskets all products of each of ``sets`` (rows of places) are together."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(sets), np.int64)
        for frame in frames:
            for bits in frame["bits"]:
                held = np.frombuffer(bits, np.uint64).reshape(products, -1)
                for start in range(0, len(sets), 4096):
                    some = sets[start : start + 4096]
                    both = held[some[:, 0]]
                    for column in some.T[1:]:
                        both &= held[column]
                    total[start : start + 4096] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"place": some, "n": total[some]})

    counts = np.zeros(len(sets), np.int64)
    for r in marked.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[r.place] = r.n
    return counts


def one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one product more of which every part with one product less is in ``sets``."""
    known, after = set(sets), defaultdict(list)
    for own in sorted(sets):
        after[own[:-1]].append(own[-1])
    larger = ((*head, a, b) for head, last in after.items() for a, b in combinations(last, 2))
    return [own for own in larger if all(own[:i] + own[i + 1 :] in known for i in range(len(own) - 2))]


def frequent_sets(found: DataFrame, total: int, percent: int) -> DataFrame:
    """Every set of products in at least ``percent`` % of ``total`` baskets: sorted ``items`` and ``Baskets``.

    A set can only be frequent if all its parts are.  So the sets of each size are
    put together from those one smaller, and one pass over the baskets counts them.
    """
    least = max(-(-total * percent // 100), 1)
    single = found.select(F.explode("items").alias("code")).groupBy("code").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    counts = {r.code: r.n for r in single.collect()}
    codes = sorted(counts)
    rows, sets = [([code], counts[code]) for code in codes], one_larger([(i,) for i in range(len(codes))])
    marked = materialize(marks(found, codes)) if sets else None
    while sets:
        together = count_together(marked, len(codes), np.array(sets))
        often = [(own, int(n)) for own, n in zip(sets, together) if n >= least]
        rows += [([codes[i] for i in own], n) for own, n in often]
        sets = one_larger([own for own, _ in often])
    return found.sparkSession.createDataFrame(rows, "items array<string>, Baskets bigint").withColumn("items", F.array_sort("items"))


def association_rules(lines: DataFrame, support_percent: int = 1, confidence_percent: int = 50) -> DataFrame:
    """Rules from a set of products to one more that its baskets also hold.

    Both limits are inclusive and are compared in whole numbers.  A rule's
    products are a frequent set, and so is every part of it, so the counts
    that a rule needs are all among the frequent sets.
    """
    found = materialize(baskets(lines))
    total = found.count()
    if not total:
        return lines.sparkSession.createDataFrame([], RULES_SCHEMA)
    sets = materialize(frequent_sets(found, total, support_percent))
    rules = sets.filter(F.size("items") > 1).select("items", "Baskets", F.explode("items").alias("Consequent")).select(
        F.array_except("items", F.array("Consequent")).alias("Antecedent"), "Consequent", "Baskets"
    )
    antecedents = sets.select(F.col("items").alias("Antecedent"), F.col("Baskets").alias("Matching"))
    consequents = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("Consequent"), F.col("Baskets").alias("Holding"))
    rules = rules.join(antecedents, "Antecedent").filter(F.col("Baskets") * 100 >= F.col("Matching") * confidence_percent)
    confidence = F.col("Baskets") / F.col("Matching")
    return rules.join(consequents, "Consequent").select(
        "Antecedent", "Consequent", "Baskets", (F.col("Baskets") / total).alias("Support"), confidence.alias("Confidence"),
        (confidence / (F.col("Holding") / total)).alias("Lift"),
    )


RULES_SCHEMA = "Antecedent array<string>, Consequent string, Baskets bigint, Support double, Confidence double, Lift double"


def catalog(lines: DataFrame) -> DataFrame:
    """One row per product sold: usual name and price, first and last sale, number of lines.

    The name and the price are those that most lines carry.  Of equally
    frequent names the first in code point order counts, of prices the highest.
    """
    kinds = product_lines(lines).filter("Quantity > 0").groupBy("StockCode", "Description", "UnitPrice").agg(
        F.count(F.lit(1)).alias("n"), F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last")
    )
    named = F.when(F.col("Description") != "", F.col("Description"))
    priced = F.when((F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice"), F.col("UnitPrice"))
    # Every product has few kinds of lines, so both choices read the small table.
    name = kinds.groupBy("StockCode", named.alias("Name")).agg(F.sum("n").alias("n")).filter("Name is not null")
    price = kinds.groupBy("StockCode", priced.alias("Price")).agg(F.sum("n").alias("n")).filter("Price is not null")
    name = name.groupBy("StockCode").agg(F.min(F.struct(-F.col("n"), "Name")).alias("name"))
    price = price.groupBy("StockCode").agg(F.max(F.struct("n", "Price")).alias("price"))
    sold = kinds.groupBy("StockCode").agg(
        F.min("first").alias("FirstSold"), F.max("last").alias("LastSold"), F.sum("n").alias("Lines")
    )
    return sold.join(name, "StockCode", "left").join(price, "StockCode", "left").select(
        "StockCode", "name.Name", "price.Price", "FirstSold", "LastSold", "Lines"
    )


def trace_cancellations(lines: DataFrame) -> DataFrame:
    """Which purchases each cancellation takes its units from.

    A cancellation takes units of the same customer and product from the latest
    purchase first, at or before its own time, as far as earlier ones left any.
    Units without a purchase form a row without ``PurchasedAt``.  That is a stack
    of purchases: each customer and product is read once, in order of time.
    """
    units = F.when(F.col("Quantity") > 0, 1).otherwise(-1)
    events = lines.filter("CustomerID is not null and Quantity <> 0").groupBy(
        "CustomerID", "StockCode", "InvoiceDate", units.alias("sign")
    ).agg(F.sum("Quantity").alias("units"))
    cancelled = events.filter("sign < 0").select("CustomerID", "StockCode").distinct()
    events = events.join(cancelled, ["CustomerID", "StockCode"], "left_semi")
    ordered = events.repartition("CustomerID", "StockCode").sortWithinPartitions("CustomerID", "StockCode", "InvoiceDate", F.desc("sign"))

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, left = None, []  # purchases of ``key`` with units that haven't come back
        for frame in frames:
            found = []
            for customer, product, at, n in frame.itertuples(index=False, name=None):
                if key != (customer, product):
                    key, left = (customer, product), []
                if n > 0:
                    left.append((at, n))
                while n < 0:
                    bought, some = left.pop() if left else (None, -n)
                    taken = min(some, -n)
                    n += taken
                    found.append((customer, product, at, bought, taken))
                    if some > taken:
                        left.append((bought, some - taken))
            if found:
                yield pd.DataFrame(found, columns=["CustomerID", "StockCode", "CancelledAt", "PurchasedAt", "Units"])

    return ordered.select("CustomerID", "StockCode", "InvoiceDate", "units").mapInPandas(
        match, "CustomerID bigint, StockCode string, CancelledAt timestamp_ntz, PurchasedAt timestamp_ntz, Units bigint"
    )
