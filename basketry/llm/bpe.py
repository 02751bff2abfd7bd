"""Byte-level BPE as a streaming transducer: text in, token ids out, and back."""

from __future__ import annotations

import codecs
import json
from functools import lru_cache
from hashlib import sha256
from itertools import batched
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from basketry.llm.text import tidy, whole_texts

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words whose ids a process remembers (some 250 bytes each).
MEMO = 250_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which a token can't change any more, whatever follows.

    New text at the right end can prevent or allow a merge (left, right) at
    the border of what is settled; then the border moves back by ``left``.
    The next such merge comes later in the list, and its right part starts
    with that ``left``.  The bound is the longest such chain, found from the
    last merge to the first.
    """
    furthest: dict[bytes, int] = {}
    longest = 0
    for left, right in reversed(merges):
        reach = len(left) + furthest.get(left, 0)
        longest = max(longest, reach)
        for n in range(1, len(right) + 1):
            if furthest.get(right[:n], 0) < reach:
                furthest[right[:n]] = reach
    return longest


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file."""

    def __init__(self, content: str):
        data = json.loads(content)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.ranks = {pair: n for n, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead(merges)

    def merge(self, piece: bytes) -> list[bytes]:
        """Apply the merges to ``piece``, the earliest in the list first, from left to right."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        get, never = self.ranks.get, len(self.ranks)
        ranks = [get(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = get((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = get((parts[i], parts[i + 1]), never)
        return parts

    def stream(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """Ids of one word that arrives in ``pieces``; memory doesn't grow with its length.

        A token is emitted once ``lookahead`` bytes have followed it.
        """
        waiting = b""
        for piece in pieces:
            waiting += piece
            if len(waiting) > 4 * self.lookahead:
                stable, at = len(waiting) - self.lookahead, 0
                for token in self.merge(waiting):
                    if at + len(token) > stable:
                        break
                    at += len(token)
                    yield self.ids[token]
                waiting = waiting[at:]
        for token in self.merge(waiting):
            yield self.ids[token]


class Encoder:
    """Encodes texts as the vocabulary's own tokenizer does, a few words at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(PATTERN)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.other_space = regex.compile(r"[\s\x1c-\x1f--[ \n]]", regex.V1)
        self.memo: dict[str, tuple[int, ...]] = {}

    def remember(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(text) <= 32:
            if len(self.memo) >= MEMO:
                self.memo.clear()
            self.memo[text] = ids
        return ids

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        data, step = word.encode(), 2 * self.vocabulary.lookahead
        return tuple(self.vocabulary.stream(data[i : i + step] for i in range(0, len(data), step)))

    def piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a text that starts where a word starts and ends where one ends."""
        words = self.words.findall(piece)
        if len(words) == 1:
            return self.remember(piece, self.word(piece))
        get = self.memo.get
        return self.remember(piece, tuple([i for w in words for i in get(w) or self.remember(w, self.word(w))]))

    def plain(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of a text without special tokens, in groups.

        A word never goes on from a character other than white space into a
        space, so a text can be taken apart there.  White space other than
        spaces and line ends is rare, and such a text is taken whole.
        """
        if self.other_space.search(text):
            yield self.piece(text)
            return
        memo, piece = self.memo, self.piece
        parts = text.replace("\n", " \n").split(" ")
        held = parts[0]
        for part in parts[1:]:
            following = part if part[:1] == "\n" else " " + part
            if held and held[-1] not in " \n":
                yield memo.get(held) or piece(held)
                held = following
            else:
                held += following
        if held:
            yield piece(held)

    def encode(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of ``text`` in groups, special tokens included."""
        for part in self.special.split(text) if self.special else [text]:
            if self.special and part in self.vocabulary.special:
                yield (self.vocabulary.special[part],)
            elif part:
                yield from self.plain(part)


def decode(vocabulary: Vocabulary, groups: Iterable[tuple[int, ...]]) -> Iterator[str]:
    """Text of token ids, group by group; a character cut by a token waits for its last byte."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    token = vocabulary.bytes
    for some in batched(groups, 1024):
        yield reader.decode(b"".join([token[i] for ids in some for i in ids]))
    yield reader.decode(b"", final=True)


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder for all tasks of a process."""
    return Encoder(Vocabulary(content))


def read_vocabulary(path: str) -> str:
    """A tokenizer file (JSON) on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` of each whole text.

    ``vocabulary`` is the content of a byte-level BPE file for the tokenizers
    library.  A null text counts as empty and has no tokens.  A special
    token's own text becomes that token.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = encoder(content.value)
        for frame in frames:
            for some in batched(zip(frame["doc_id"], frame["text"], strict=True), 256):
                ids = [np.fromiter((i for group in code.encode(text or "") for i in group), np.int32) for _, text in some]
                yield pd.DataFrame({"doc_id": [d for d, _ in some], "n_tokens": [len(i) for i in ids], "ids": ids})
        code.memo.clear()

    return whole_texts(docs, "doc_id", "text").mapInPandas(tidy(encode), "doc_id long, n_tokens long, ids array<int>")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of each text's token ids, and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256`` (UTF-8).  Texts are read as in
    :func:`encode_documents`, and neither ids nor texts leave the task.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = encoder(content.value)
        decimal = {i: str(i) for i in code.vocabulary.bytes}
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                groups = list(code.encode(text or ""))
                ids = [decimal[i] for group in groups for i in group]
                decoded = sha256()
                for part in decode(code.vocabulary, groups):
                    decoded.update(part.encode())
                rows.append((doc_id, len(ids), sha256(",".join(ids).encode()).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        code.memo.clear()

    return whole_texts(docs, "doc_id", "text").mapInPandas(
        tidy(digests), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
