"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.near_copies import mix
from basketry.llm.text import brief_shuffles, if_small, pick
from basketry.session import materialize

#: Bytes of a trigger, which starts a phrase, and the mean length of phrases.
TRIGGER, PHRASE = 16, 64
#: String starts that are judged together, level by level.
BLOCKS = (128, 16, 1)
BASE = 0x9E3779B97F4A7C15
VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Hashes:
    """Hashes of any substrings of a text, from running totals (modulo 2**64)."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        if len(data) >= len(Hashes.powers):
            size = 1 << (len(data) + 1).bit_length()
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 2**64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(Hashes, name, np.cumprod(table))
        codes = VALUES[np.frombuffer(data, np.uint8)]
        self.totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[: len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.totals[end] - self.totals[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def blocks_of(hashes: Hashes, size: int, length: int) -> tuple[np.ndarray, ...]:
    """All starts of strings of ``length`` bytes in a text, in blocks: last place, width, first start, number.

    Blocks are laid out backwards from the next phrase, so equal strings have
    the same place in their blocks.  The place of a block's end doesn't depend on
    where the text or the phrase before begins or ends; only ``number`` starts
    from ``first`` on belong to it.  A string without a trigger is a block of its own.
    """
    places = size - TRIGGER + 1
    rolling = (hashes.totals[TRIGGER:] - hashes.totals[:places]) * hashes.inverse[:places]
    phrases = np.append(np.flatnonzero(rolling < np.uint64(2**64 // PHRASE)), size + length)
    start = np.arange(size - length + 1)
    following = np.repeat(phrases, np.diff(phrases, prepend=-1))[: len(start)]
    distance = following - start
    alone = distance > length - TRIGGER
    last = np.where(alone, start, start + distance % BLOCKS[0])
    first = np.flatnonzero(np.diff(last, prepend=-1))
    return last[first], np.where(alone[first], 1, BLOCKS[0]), first, np.diff(first, append=len(start))


def split(last: np.ndarray, width: int, first: np.ndarray, number: np.ndarray, into: int) -> tuple[np.ndarray, ...]:
    """Blocks of ``width`` starts, taken apart into blocks of ``into``."""
    ends = (last[:, None] - np.arange(0, width, into)).ravel()
    low = np.maximum(np.repeat(first, width // into), ends - into + 1)
    number = np.minimum(np.repeat(first + number, width // into), ends + 1) - low
    some = number > 0
    return ends[some], np.full(some.sum(), into), low[some], number[some]


def described(row: int, hashes: Hashes, size: int, length: int, blocks: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """Blocks with the hash of the bytes that all their strings share, and of all the bytes that they cover."""
    last, width, first, number = blocks
    begin, end = np.maximum(last - width + 1, 0), np.minimum(last + length, size)
    missing = (begin - last + width) * (length + 1) + last + length - end
    whole = mix(hashes.of(begin, end) + missing.astype(np.uint64))
    core = hashes.of(last, last - width + 1 + length)
    return [np.full(len(last), row), last, width, first, number, core.view(np.int64), whole.view(np.int64)]


def stacked(blocks: list[list[np.ndarray]]) -> pd.DataFrame:
    """The :func:`described` blocks of several texts as rows."""
    names = [c.split()[0] for c in BLOCK_ROWS.split(", ")]
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*blocks)), strict=True)) if blocks else {n: [] for n in names})


BLOCK_ROWS = "row long, last int, width int, first int, number int, core long, whole long"


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``row``, ``runs`` (``first``, ``number``): runs of starts of strings that also start elsewhere."""
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blocks = []
            for row, text in zip(frame["row"], frame["text"], strict=True):
                data = (text or "").encode()
                if len(data) >= length:
                    hashes = Hashes(data)
                    blocks.append(described(row, hashes, len(data), length, blocks_of(hashes, len(data), length)))
            yield stacked(blocks)

    def refine(into: int):
        def refined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                blocks = []
                for row, text, *asked in frame.itertuples(index=False):
                    data = text.encode()
                    last, first, number = (np.array(b, np.int64) for b in asked)
                    smaller = split(last, BLOCKS[BLOCKS.index(into) - 1], first, number, into)
                    blocks.append(described(row, Hashes(data), len(data), length, smaller))
                yield stacked(blocks)
        return refined

    found, rows = [], docs.mapInPandas(parse, BLOCK_ROWS)
    place = F.struct("row", "last")
    for into in (*BLOCKS[1:], None):
        again = rows.groupBy("core").agg(F.count("*").alias("alike")).filter("alike > 1")
        with brief_shuffles(docs.sparkSession):
            alike = materialize(rows.join(again, "core"))
        equal = alike.groupBy("core", "whole").agg(F.count("*").alias("equal"), F.min(place).alias("one"))
        judged = alike.join(equal, ["core", "whole"])
        found.append(judged.filter("equal > 1").select("row", "first", "number"))
        if into:
            unsettled = judged.filter((F.col("equal") < F.col("alike")) & ((F.col("equal") == 1) | (place == F.col("one"))))
            asked = unsettled.groupBy("row").agg(F.collect_set(F.struct("last", "first", "number")).alias("asked"))
            texts = docs.join(if_small(asked.select("row")), "row", "left_semi")
            rows = texts.join(asked, "row").select("row", "text", "asked.last", "asked.first", "asked.number").mapInPandas(refine(into), BLOCK_ROWS)
    return reduce(DataFrame.unionAll, found).groupBy("row").agg(F.collect_set(F.struct("first", "number")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the other bytes of the UTF-8 text.  Strings never cross documents; a
    second start in the same document counts, and so do overlapping ones.  All
    occurrences go, the first one too.  A null text counts as empty.  Rows that share a ``doc_id`` are
    separate documents, and a repeated row repeats all of its strings.  ``length`` is
    at least 144.

    A rolling hash starts phrases at the same places of equal strings (as in
    prefix-free parsing).  The string starts between two phrases are judged as
    a block: if the bytes that all of its strings share occur once in the corpus, none
    repeats; if all the bytes that they cover occur again, all do; only the other
    blocks are taken apart and judged again.
    """
    if length < BLOCKS[0] + TRIGGER:
        raise ValueError(f"strings need at least {BLOCKS[0] + TRIGGER} bytes")
    docs = pick(docs, "doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    runs = find_repeats(docs.drop("doc_id"), length)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, first, number in frame.itertuples(index=False):
                data = (text or "").encode()
                if first is None:
                    rows.append((doc_id, len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, np.add(first, number) + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(runs, "row", "left").select("doc_id", "text", "runs.first", "runs.number").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
