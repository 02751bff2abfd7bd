"""Token counts of whole texts, huge ones in overlapping chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketry.llm.text import whole_texts

#: Characters that are encoded at once, and those that neighbouring chunks first share.
CHUNK = 1 << 15
OVERLAP = 256

#: An id with the offsets of its first character and of the one after its last.
Token = tuple[int, int, int]


def count_spliced(encode: Callable[[str], list[Token]], text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, of which about ``chunk`` characters are encoded at once.

    Byte-pair merging has a local proof: a row of tokens is the encoding of its
    text if each two neighbours are the encoding of theirs.  So where two
    overlapping chunks have a token in common, at the same place, the tokens of
    the one before it and those of the other from it on are what the whole text
    gives.  Without such a token the overlap doubles.  A chunk that is overlapped
    whole is replaced by a longer one, which must keep the token it was joined at;
    otherwise the text is encoded from its beginning up to there.
    """

    def tokens_of(start: int, end: int) -> list[Token]:
        return [(i, start + a, start + b) for i, a, b in encode(text[start:end])]

    start, end = 0, min(chunk, len(text))
    tokens = tokens_of(start, end)
    total, joint = 0, None  # tokens before the joint, and the token at which this chunk was joined
    while end < len(text):
        further, shared = min(end + chunk, len(text)), overlap
        while True:
            begin = max(start, end - shared)
            following = tokens_of(begin, further)
            since = joint[1] if joint else 0
            if begin > start:
                # The first token of a chunk also holds the space that is put before a text.
                stable = {t for t in tokens if t[1] >= since and begin < t[1] < t[2]}
                common = next((t for t in following if t in stable), None)
                if common:
                    total += sum(since <= a < common[1] for _, a, _ in tokens)
                    joint = common
                    break
                shared *= 2
            elif joint is None or joint in following:
                break
            else:
                start, total, joint, shared = 0, 0, None, end
        start, end, tokens = begin, further, following
    since = joint[1] if joint else 0
    return total + sum(a >= since for _, a, _ in tokens)


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    """One tokenizer for all tasks of a process."""
    return SentencePieceProcessor(model_proto=model)


def offsets(tokenizer: SentencePieceProcessor) -> Callable[[str], list[Token]]:
    """A function from a text to its tokens with their offsets."""

    def encode(text: str) -> list[Token]:
        found = tokenizer.encode_as_offset_mapping(text)
        return [(i, a, b) for i, (a, b) in zip(found["ids"], found["offsets"], strict=True)]

    return encode


def read_model(path: str) -> bytes:
    """A sentencepiece model on the machine that starts the job."""
    with open(path, "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``model`` is the content of a sentencepiece BPE model that leaves texts as
    they are.  A null text counts as empty and has no tokens; repeated rows and
    ids are counted each for itself.  Texts never leave their task, and what a
    task needs beside the text doesn't grow with its length.
    """
    content = docs.sparkSession.sparkContext.broadcast(model)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = processor(content.value)
        encode = offsets(tokenizer)
        size = lambda text: len(tokenizer.encode(text)) if len(text) <= CHUNK else count_spliced(encode, text)
        for frame in frames:
            yield frame[["doc_id", "n_bytes"]].assign(n_tokens=[size(t or "") for t in frame["text"]])

    return (
        whole_texts(docs, "doc_id", "text")
        .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .mapInPandas(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    )
