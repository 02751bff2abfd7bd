"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from basketry.llm.components import connected_components
from basketry.llm.text import brief_shuffles, if_small, tidy, whole_texts, without
from basketry.session import materialize

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Distinct words whose hashes a process remembers.
MEMO = 150_000
#: Sets on one side of a tile, and n-grams in them (8 bytes each), on average.
TILE, TILE_GRAMS = 2000, 2_000_000
#: Bits of a document's signature.
BITS = 1024
#: Shared keys that are sent to every task at once, at most (some 20 MB, held several times by the driver).
SENT_KEYS = 250_000
#: Sets up to this size are compared on single n-grams, larger ones on groups of them.
SMALL = 32


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (multiply and fold, twice)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words; fewer words make one run.

    Words are separated by ASCII white space, and A-Z is lower-cased.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(HASHES) > MEMO:
        HASHES.clear()
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total + hashes[i : len(words) - width + 1 + i])
    return np.unique(total)


def node_of(own: np.ndarray) -> int | None:
    """A number that stands for a set of n-grams; equal sets share it, and empty ones have none."""
    return xxh3_64_intdigest(own.tobytes()) - 2**63 if len(own) else None


def level(size: float, percent: int) -> int:
    """Into how many parts (as a power of two) sets of this size are split.

    A full part has up to 2.4 n-grams on average for a similarity of 80 %
    and 3.4 for 85 %, and half as many in sets of up to 100.  So there are
    always more parts than similar sets can differ in.
    """
    mean = 0.6 * percent / (100 - percent)
    return 64 if size <= SMALL else ceil(log2(size / (mean / 2 if size <= 100 else mean)))


def keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, of which any set that is similar enough has one too.

    Two such sets differ in at most ``most`` n-grams, so when both are split
    alike, by leading bits, at most that many parts differ.  Parts are ordered by size,
    largest first, then by hash.  The first part that both have is then among
    the first ``most + 1`` of each.
    """
    n, found = len(own), []
    most = (100 - percent) * n // percent
    for bits in {level(size, percent) for size in (n * percent / 100, n, n * 100 / percent)}:
        if bits == 64:
            parts, sizes = mix(own), np.ones(n, int)
        else:
            starts = np.flatnonzero(np.diff(own >> np.uint64(64 - bits), prepend=np.uint64(2**64 - 1)))
            parts, sizes = np.add.reduceat(mix(own), starts), np.diff(starts, append=n)
        if len(parts) <= most:
            raise ValueError(f"{n} n-gram hashes fall into only {len(parts)} parts")
        first = np.lexsort((parts, -sizes))[: most + 1]
        found.append(mix(parts[first] + np.uint64(bits)))
    return np.concatenate(found).view(np.int64)


def links(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Each set of a tile with links (``a``), one set that its links lead to (``b``) and how many documents it is linked with.

    A tile has ``node``, ``copies``, ``grams``, ``side`` and ``later``.  Where it has two sides,
    only sets of different sides are compared; two ``later`` sets never are.
    So each pair of sets meets in one tile.

    Different bits of two signatures are a lower bound on the n-grams in
    which the sets differ.  Pairs that pass it are intersected, as
    sorted arrays of the n-grams' ranks within the tile.
    """
    sizes = tile["grams"].str.len().to_numpy() // 8
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    nodes, copies, side, later = (tile[c].to_numpy()[order] for c in ("node", "copies", "side", "later"))
    grams = np.frombuffer(b"".join(tile["grams"].iloc[order]), np.uint64)
    starts = np.cumsum(sizes) - sizes
    marks = np.zeros((len(sizes), BITS), bool)
    marks[np.repeat(np.arange(len(sizes)), sizes), grams % np.uint64(BITS)] = True
    signatures = np.packbits(marks, axis=1).view(np.uint64)
    distinct, ranks = np.unique(grams, return_inverse=True)
    ranks, own = np.split(ranks.astype(np.int32), starts[1:]), np.zeros(len(distinct), bool)
    group, linked, two_sides = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), len(np.unique(side)) > 1
    for i, end in enumerate(np.searchsorted(sizes * percent, sizes * 100, "right")):
        others = np.arange(i + 1, end)
        others = others[~(later[others] & later[i]) & ((side[others] != side[i]) | (not two_sides))]
        differ = np.bitwise_count(signatures[others] ^ signatures[i]).sum(axis=1, dtype=np.int64)
        others = others[(100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])]
        if not len(others):
            continue
        own[ranks[i]] = True
        widths = sizes[others]
        common = np.add.reduceat(own[np.concatenate([ranks[j] for j in others])], np.cumsum(widths) - widths, dtype=np.int64)
        own[ranks[i]] = False
        others = others[100 * common >= percent * (sizes[i] + widths - common)]
        linked[i] += copies[others].sum()
        linked[others] += copies[i]
        joined = np.unique(group[np.append(others, i)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    some = linked > 0
    return pd.DataFrame({"a": nodes[some], "b": nodes[group[some]], "linked": linked[some]})


def neighbours(keyed: DataFrame) -> DataFrame:
    """Each ``node`` (``a``) with the smallest one (``b``) that shares a ``key`` with it.

    The smallest is found within tasks first, so no task gets all nodes of a common key.
    Many shared keys are joined with a shuffle, since keys are only numbers.
    """
    with brief_shuffles(keyed.sparkSession):
        shared = materialize(keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).filter("b < most").drop("most"))
    return keyed.join(if_small(shared, SENT_KEYS), "key").select(F.col("node").alias("a"), "b").filter("a != b").distinct()


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of each document.

    Two documents are linked when the sets of their ``n``-word shingles have
    a Jaccard similarity of at least ``percent`` (80 to 99); ``component_id`` is the
    smallest ``doc_id`` that links lead to, and ``n_links`` counts the other documents
    that one is linked with.  A text of fewer words has one
    shingle.  Null, empty and blank texts have none and stay alone.  Rows that share
    a ``doc_id`` are judged each by its own text.

    Documents with equal sets are compared as one.  Sets that share a key (see
    :func:`keys`) come into one pool, and a pool is cut into tiles of similar
    set sizes, so that every pair of similar sets meets in one tile and no
    task gets more than a tile.
    """
    if not 80 <= percent < 100:
        raise ValueError("the similarity must be from 80 to 99 percent")
    docs = whole_texts(docs, "doc_id", "text")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingles(text, n) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "n_shingles": list(map(len, found)),
                "node": pd.array([node_of(own) for own in found], "Int64"), "keys": [keys(own, percent) if len(own) else None for own in found],
            })
        HASHES.clear()

    described = materialize(docs.mapInPandas(tidy(describe), "doc_id long, n_shingles long, node long, keys array<long>"))
    nodes = described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")
    )
    pools = materialize(connected_components(neighbours(described.select("node", F.explode("keys").alias("key")))))

    pooled = nodes.join(pools, "node")
    blocks = pooled.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / TILE, F.sum("size") / TILE_GRAMS)).cast("int").alias("blocks"))
    band = F.floor(F.log("size") / -log(percent / 100)).cast("int")
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    members = (
        pooled.join(blocks, "root")
        .withColumn("band", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(None).cast("int"))).otherwise(F.array(band, band - 1))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "copies", "root", "band", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"),
            (block > other).alias("side"), F.coalesce(band > F.col("band"), F.lit(False)).alias("later"),
        )
    )

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingles(text, n) for text in frame["text"]]
            yield pd.DataFrame({"node": pd.array([node_of(own) for own in found], "Int64"), "grams": [own.tobytes() for own in found]})
        HASHES.clear()

    wanted = if_small(pooled.select(F.col("doc_id").alias("wanted")).distinct())
    grams = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").mapInPandas(tidy(sets), "node long, grams binary").groupBy("node").agg(F.first("grams").alias("grams"))
    with brief_shuffles(docs.sparkSession):
        found = materialize(members.join(grams, "node").groupBy("root", "band", "i", "j").applyInPandas(
            lambda tile: links(tile, percent), "a long, b long, linked long"
        ))
    roots = connected_components(found.select("a", "b"))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    classes = nodes.select("node", "doc_id", "copies").join(linked, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    judged = classes.join(least, "root").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return described.join(judged, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, for each group of near copies."""
    return without(docs, near_copies(docs, n, percent).filter("doc_id != component_id"))
