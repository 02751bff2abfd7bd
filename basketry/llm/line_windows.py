"""Removal of runs of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import pick

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without later occurrences of three consecutive lines: id, text, ``n_lines``, ``n_removed``.

    Lines end at ``\\n``.  Every three consecutive lines form a window; of
    equal windows anywhere in ``docs`` the first (smallest id, then smallest
    position) stays, and every line that a later one covers goes.  Windows
    of white space only don't count, and texts of fewer than three lines stay
    whole.  A null text stays null with no lines.  Rows that share an id are
    read as copies of one document and cleaned alike.

    Windows meet by a 128-bit hash of their lines.  Their counts are combined
    within tasks before the shuffle, so a window in every document is no
    burden for one task.
    """
    docs = pick(docs, id_col, text_col).toDF("id", "text")
    lines = F.split("text", "\n")
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    windows = (
        docs.filter(F.col("text").isNotNull()).select("id", lines.alias("lines")).filter(F.size("lines") >= WINDOW)
        .select("id", F.posexplode(F.transform(starts, lambda i: F.slice("lines", i + 1, WINDOW))).alias("at", "window"))
        .filter(F.array_join("window", "").rlike(r"\S"))
        .select("id", "at", F.xxhash64("window").alias("h1"), F.xxhash64(F.lit(1), F.reverse("window")).alias("h2"))
    )
    first = (
        windows.groupBy("h1", "h2").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    covered = (
        windows.join(first, ["h1", "h2"]).filter(F.struct("id", "at") != F.col("first"))
        .groupBy("id").agg(F.sort_array(F.collect_set("at")).alias("starts"))
    )
    # What is left lies between the end of one removed window and the start of the next.
    bounds = F.concat(F.array(F.lit(-WINDOW)), "starts", F.array(F.size("lines")))
    begin, end = (lambda i: F.get("bounds", i - 1) + WINDOW), (lambda i: F.get("bounds", i))
    between = F.transform(
        F.sequence(F.lit(1), F.size("bounds") - 1), lambda i: F.slice("lines", begin(i) + 1, F.greatest(end(i) - begin(i), F.lit(0)))
    )
    return (
        docs.join(covered, "id", "left")
        .select("id", "text", "starts", lines.alias("lines"))
        .select("*", bounds.alias("bounds"))
        .select("id", "text", "lines", F.flatten(F.when(F.col("starts").isNotNull(), between)).alias("kept"))
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(text_col),
            F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
            F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).alias("n_removed"),
        )
    )
