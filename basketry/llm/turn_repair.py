"""Repair of conversations whose turns are lost, repeated, cut or mislabelled.

A conversation is right if its roles are an optional system turn followed by
pairs of user and assistant.  The cheapest edits that make it so depend only on
each turn's role and fault, so a conversation is read as a string of such
symbols.  Frequent pairs of neighbouring symbols get a symbol of their own, again
and again (Re-Pair), and the costs of each are computed once for all conversations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.text import brief_shuffles, pick
from basketry.session import materialize

#: Symbols of turns: the role's initial (x: any other), in capitals if the text is cut, and a turn that must go.
GONE = "-"
FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
#: New symbols for each round, and the number of rounds.  They bound the driver's work, not the result.
PAIRS, ROUNDS = 200, 6
FIRST_RULE = 0x4E00

#: States of a conversation so far: nothing, a system turn, an open user turn, an answered one.
STATES = START, SYSTEM, ASKED, ANSWERED = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
NEXT = {START: "u", SYSTEM: "u", ASKED: "a", ANSWERED: "u"}
ROLES = {"u": "user", "a": "assistant"}

#: An audit is a text, or two audits one after the other.
Rope = str | tuple
#: The least cost, and its audit, from one state to another.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def leaves(rope: Rope) -> Iterator[str]:
    """Texts of ``rope`` from left to right."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            waiting += reversed(part)
        else:
            yield part


def less(one: Rope, other: Rope) -> bool:
    """Whether ``one`` comes before ``other``; parts that they share are not read."""
    a, b = [one], [other]
    while a and b:
        x, y = a.pop(), b.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            a += reversed(x) if isinstance(x, tuple) else [x]
            b += reversed(y) if isinstance(y, tuple) else [y]
            continue
        size = min(len(x), len(y))
        if x[:size] != y[:size]:
            return x < y
        a += [x[size:]] if len(x) > size else []
        b += [y[size:]] if len(y) > size else []
    return bool(b)


def better(one: tuple[int, Rope], other: tuple[int, Rope] | None) -> bool:
    return other is None or one[0] < other[0] or one[0] == other[0] and less(one[1], other[1])


def then(first: Matrix, second: Matrix) -> Matrix:
    """Costs of two stretches one after the other: the min-plus product.

    Equally cheap audits of one stretch differ before either ends, since only
    inserted turns could make one longer, and they cost.  So the least audits of
    the parts give the least audit of the whole.
    """
    found: Matrix = {}
    for (a, b), (cost, audit) in first.items():
        for (c, d), (more, rest) in second.items():
            if b == c:
                whole = (cost + more, (audit, rest) if audit and rest else audit or rest)
                if better(whole, found.get((a, d))):
                    found[a, d] = whole
    return found


def insertions() -> Matrix:
    """Costs of inserting turns, or none, between two others."""
    found: Matrix = {}
    for start in STATES:
        state, audit = start, ""
        while (start, state) not in found:
            found[start, state] = (2 * len(audit), audit)
            state, audit = STEPS[state, NEXT[state]], audit + "I"
    return found


INSERTIONS = insertions()


def turn_costs(symbol: str) -> Matrix:
    """Costs of one turn and of what is inserted before it."""
    edits: Matrix = {(state, state): (3, "D") for state in STATES}
    if symbol != GONE:
        cut = symbol.isupper()
        for state in STATES:
            edits[state, STEPS[state, NEXT[state]]] = (2 + cut, "R")
        for (state, role), following in STEPS.items():
            if role == symbol.lower():
                edits[state, following] = (0 + cut, "K")
    return then(INSERTIONS, edits)


class Grammar:
    """Rules that each stand for two neighbouring symbols, with their costs."""

    def __init__(self):
        self.rules: list[tuple[str, str]] = []
        self.costs: dict[str, Matrix] = {c: turn_costs(c) for c in "suaxSUAX" + GONE}

    def add(self, pairs: Iterable[str]) -> None:
        """New symbols for ``pairs``; their costs come from those of their parts."""
        for pair in pairs:
            symbol = chr(FIRST_RULE + len(self.rules))
            self.rules.append((pair, symbol))
            self.costs[symbol] = then(self.costs[pair[0]], self.costs[pair[1]])

    def shorten(self, symbols: str) -> str:
        return reduce(lambda s, rule: s.replace(*rule), self.rules, symbols)

    def repair(self, symbols: str) -> tuple[int, str]:
        """The least cost and the first of the cheapest audits of a conversation."""
        parts = [self.costs[s] for s in self.shorten(symbols)]
        while len(parts) > 1:
            parts = [then(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole = then(parts[0], INSERTIONS) if parts else INSERTIONS
        best = None
        for end in (START, ANSWERED):
            if (START, end) in whole and better(whole[START, end], best):
                best = whole[START, end]
        return best[0], "".join(leaves(best[1]))


SPACE = " \t\n\x0b\f\r"
#: Order of turns; those without a number come first.
ORDER = ["conv_id", "turn", "role", "digest"]


def readable(turns: DataFrame) -> DataFrame:
    """Turns with a text key for the conversation; a missing role or text is one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    columns = pick(turns, "conv_id", "turn", "role", "text").select(F.col("conv_id").cast("string"), "turn", role, text)
    return columns.withColumn("digest", F.md5("text"))


def by_conversation(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[str | None, Iterator[tuple]]]:
    """Rows of each conversation in turn, read as they come; ``conv_id`` is the first column."""
    rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
    return groupby(rows, key=itemgetter(0))


def in_frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    return (pd.DataFrame(some, columns=columns) for some in batched(rows, 1000))


def read_faults(turns: DataFrame) -> DataFrame:
    """Counts of each conversation's faults, and its ``symbols``, one for each turn."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    rows = readable(turns).select(
        "conv_id", "turn", "role", "digest", letter.alias("letter"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"),
    ).repartition("conv_id")
    kinds = rows.groupBy("conv_id", "turn", "role", "digest", "letter", "blank", "cut").agg(F.count(F.lit(1)).alias("copies"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    gap = F.col("turn") - F.lag("turn").over(Window.partitionBy("conv_id").orderBy(*ORDER[1:])) - 1
    kinds = kinds.withColumn("original", F.row_number().over(same) == 1).withColumn("gap", F.coalesce(F.greatest(gap, F.lit(0)), F.lit(0)))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def conversations() -> Iterator[tuple]:
            for conv_id, rows in by_conversation(frames):
                symbols, before, count = [], "", Counter()
                for _, letter, blank, cut, copies, original, gap in rows:
                    kept = original and not blank
                    symbols.append((letter.upper() if cut else letter) * kept + GONE * (copies - kept))
                    count["gaps"] += gap
                    count["blank"] += copies * blank
                    count["duplicate"] += (copies - kept) * (not blank)
                    count["truncated"] += kept and cut
                    count["illegal"] += copies - 1 + (before != "" and before + letter not in ("su", "ua", "au"))
                    before = letter
                yield conv_id, "".join(symbols), *(count[f] for f in FAULTS)

        return in_frames(conversations(), ["conv_id", "symbols", *FAULTS])

    return kinds.sortWithinPartitions(*ORDER).select("conv_id", "letter", "blank", "cut", "copies", "original", "gap").mapInPandas(
        read, "conv_id string, symbols string, " + ", ".join(f"{f} long" for f in FAULTS)
    )


def learn_rules(conversations: DataFrame) -> Grammar:
    """A grammar of the most frequent pairs of symbols in all conversations."""
    grammar = Grammar()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for frame in frames:
            for symbols in frame["symbols"]:
                found.update(map("".join, pairwise(grammar.shorten(symbols))))
        if found:
            yield pd.DataFrame({"pair": list(found), "times": list(found.values())})

    for _ in range(ROUNDS):
        pairs = conversations.select("symbols").mapInPandas(count, "pair string, times long").groupBy("pair").agg(F.sum("times").alias("times"))
        common = pairs.filter("times > 1").orderBy(F.desc("times"), "pair").limit(PAIRS).collect()
        if not common:
            break
        grammar.add(r.pair for r in common)
    return grammar


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    Turns are taken by number, those without one first, ties by role and then by
    a hash of the text.  Only a turn's first fault counts: ``blank``, ``duplicate``
    (an earlier turn has its role and text) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at its end).  ``gaps`` is how many numbers are missing, ``illegal`` how many
    neighbours have roles that can't follow each other.

    ``audit`` has a letter for each edit: K keeps a turn (cost 0), R gives it
    another role (2), D deletes it (3, and the only choice for blank and duplicate
    turns), I inserts an empty turn (2).  A truncated turn that stays costs 1 more.
    Of equally cheap audits the first in ASCII order counts.  ``conv_id`` is text.
    """
    with brief_shuffles(turns.sparkSession):
        conversations = materialize(read_faults(turns))
        grammar = learn_rules(conversations)

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {s: grammar.repair(s) for s in set(frame["symbols"])}
            cost, audit = zip(*map(found.get, frame["symbols"]), strict=True)
            yield frame[["conv_id", *FAULTS]].assign(cost=cost, audit=audit)

    schema = "conv_id string, " + ", ".join(f"{f} long" for f in FAULTS) + ", cost long, audit string"
    return conversations.mapInPandas(repair, schema)


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that ``audit`` leaves of ``turns`` (role, text)."""
    state = START
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit != "D":
            letter = role[0] if edit == "K" else NEXT[state]
            state = STEPS[state, letter]
            yield edit, role if edit == "K" else ROLES[letter], text


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id`` (text), ``position`` from 0, ``edit``, ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` for the same turns.  A conversation
    streams through one task, which holds its audit and a few turns at a time,
    and its rows come out together and in order.
    """
    first = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("kind"))
    rows = first.unionByName(readable(turns).withColumn("kind", F.lit(1)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:]).select("conv_id", "role", "text")

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def mended() -> Iterator[tuple]:
            for conv_id, rows in by_conversation(frames):
                _, _, audit = next(rows)
                for position, turn in enumerate(edited(audit, (row[1:] for row in rows))):
                    yield conv_id, position, *turn

        return in_frames(mended(), ["conv_id", "position", "edit", "role", "text"])

    return rows.mapInPandas(repair, "conv_id string, position long, edit string, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with ``repaired_sha256``, of the mended ``role:text`` lines.

    A conversation of which nothing stays has the digest of an empty text.
    """
    plans = materialize(plan_repairs(turns))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in by_conversation(frames):
                found, between = sha256(), ""
                for _, role, text in rows:
                    found.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv_id, found.hexdigest()

        return in_frames(digests(), ["conv_id", "repaired_sha256"])

    found = apply_repairs(turns, plans).select("conv_id", "role", "text").mapInPandas(digest, "conv_id string, repaired_sha256 string")
    same = plans["conv_id"].eqNullSafe(found["conv_id"])
    return plans.join(found, same, "left").select(plans["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
