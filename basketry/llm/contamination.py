"""Benchmark passages in training documents, found with winnowed fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import ascii_lower, if_small, pick, without
from basketry.session import materialize

SPAN = 13
#: By least length of an item: words of a k-gram, k-grams of a sliding window.
#: Together they span that length, so any span that long holds a selected k-gram.
TIERS = {13: (7, 7), 7: (4, 4), 3: (2, 2), 1: (1, 1)}
#: Fingerprints sent to every task at once (some 300 bytes each); more take several passes.
ROUND = 250_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII; null has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def runs(text: Column) -> Column:
    """The :func:`words` in their own case, perhaps with an empty one at either end."""
    return F.split(F.coalesce(text, F.lit("")), NOT_WORD_ANY_CASE)


def count_words(text: Column) -> Column:
    """Number of :func:`words`."""
    found = runs(text)
    empty = lambda i: F.when(F.element_at(found, i) == "", 1).otherwise(0)
    return F.when(F.size(found) == 1, 1 - empty(1)).otherwise(F.size(found) - empty(1) - empty(-1)).cast("long")


def fingerprints(texts: DataFrame, k: int, window: int) -> DataFrame:
    """Rows of ``texts`` (with an array ``words``) for each selected k-gram: its hash ``gram``, and all ``grams``.

    Of every ``window`` consecutive k-grams the least hash is selected; each
    value comes once for a text.  Words that differ in case only are equal here.
    """
    def ahead(column: str, n: int, combine) -> Column:
        """``combine`` over every ``n`` consecutive elements, in order."""
        rest = lambda i: [F.get(column, i + j) for j in range(1, n)]
        whole = F.transform(column, lambda x, i: combine(x, *rest(i)) if n > 1 else x)
        return F.slice(whole, 1, F.greatest(F.size(column) - (n - 1), F.lit(0)))

    return (
        texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
        .withColumn("grams", ahead("hashes", k, F.xxhash64))
        .withColumn("least", ahead("grams", window, F.least))
        .select(*texts.columns, "grams", F.explode(F.array_distinct("least")).alias("gram"))
    )


def located(prints: DataFrame) -> DataFrame:
    """One row for each position ``at`` where a text has the ``gram``."""
    places = F.filter(F.transform("grams", lambda g, i: F.when(g == F.col("gram"), i)), lambda i: i.isNotNull())
    return prints.withColumn("at", F.explode(places)).drop("grams")


def around(k: int, reach: int) -> Column:
    """The words of a k-gram and ``reach`` words on both sides, null beyond the text's ends."""
    return F.array(*[F.get("words", F.col("at") + n) for n in range(-reach, k + reach)])


def shared_spans(docs: DataFrame, items: DataFrame, least: int, most: int) -> DataFrame:
    """Spans (doc_id, item_id, first, end) of words that documents share with items of ``least`` to ``most`` words.

    A span has at least 13 words, or all of a shorter item.
    """
    k, window = TIERS[least]
    reach = min(SPAN, most) - k
    tokens = lambda df: df.select("doc_id", words(F.col("text")).alias("words"))
    prints = located(fingerprints(items.filter(F.size("words").between(least, most)), k, window)).select(
        "gram", "item_id", F.least(F.size("words"), F.lit(SPAN)).alias("needed"), around(k, reach).alias("item_words")
    )
    rounds = -(-prints.count() // ROUND)
    found = []
    for n in range(rounds):
        part = prints.filter(F.pmod("gram", F.lit(rounds)) == n)
        suspects = materialize(
            fingerprints(docs.select("doc_id", runs(F.col("text")).alias("words")), k, window).select("doc_id", "gram")
            .join(F.broadcast(part.select("gram").distinct()), "gram", "left_semi").select("doc_id").distinct()
        )
        some = tokens(docs.join(if_small(suspects), "doc_id", "left_semi"))
        hits = located(fingerprints(some, k, window).join(F.broadcast(part), "gram"))
        equal = F.zip_with(around(k, reach), "item_words", lambda a, b: F.coalesce(a == b, F.lit(False)))
        hits = hits.select("doc_id", "item_id", "needed", "at", equal.alias("equal"))

        def run(side: Column) -> Column:
            stop = F.array_position(side, False)
            return F.when(stop == 0, reach).otherwise(stop - 1)

        left = run(F.reverse(F.slice("equal", 1, reach))) if reach else F.lit(0)
        right = run(F.slice("equal", reach + k + 1, reach)) if reach else F.lit(0)
        found.append(
            hits.filter(~F.array_contains(F.slice("equal", reach + 1, k), False))
            .select("doc_id", "item_id", "needed", (F.col("at") - left).alias("first"), (F.col("at") + k + right).alias("end"))
            .filter("end - first >= needed").drop("needed")
        )
    return reduce(DataFrame.unionAll, found) if found else None


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document lies in 13-word windows of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window; an item of fewer words is one window), ``n_items``
    and ``items`` (those with occurring windows, sorted as strings), and
    ``contaminated``: at least a twentieth of the words are hit.  A null or
    empty text has no words and is clean.  Repeated items count once.

    Both sides keep the least k-gram hash of every sliding window, so that
    any shared window yields a common fingerprint.  In the documents with a
    common one, each hit is then extended word by word to both sides.
    """
    docs = pick(docs, "doc_id", "text")
    items = pick(items, "item_id", "text").select("item_id", words(F.col("text")).alias("words")).distinct()
    limits = sorted(TIERS)
    spans = [shared_spans(docs, items, least, most) for least, most in zip(limits, [n - 1 for n in limits[1:]] + [2**30], strict=True)]
    total = docs.select("doc_id", count_words(F.col("text")).alias("n_words"))
    spans = [s for s in spans if s is not None]
    if not spans:
        hits = total.select("doc_id", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    else:
        covered = F.flatten(F.transform("spans", lambda s: F.sequence(s.first, s.end - 1)))
        hits = reduce(DataFrame.unionAll, spans).groupBy("doc_id").agg(
            F.collect_set(F.struct("first", "end")).alias("spans"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        ).select("doc_id", F.size(F.array_distinct(covered)).alias("n_hit"), "items")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return total.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`find_contamination` marks."""
    return without(docs, find_contamination(docs, items).filter("contaminated"))
