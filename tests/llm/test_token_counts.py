"""Token counts of spliced chunks against those of whole texts."""

from __future__ import annotations

import os
import random

import pytest

from basketry.llm import token_counts


@pytest.fixture(scope="module")
def model():
    return token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_spliced_counts_equal_whole_texts(model):
    tokenizer = token_counts.processor(model)
    random.seed(6)
    parts = ["a", "  ", "   ", "\n", "\t", "é", "'s", "12", "<s>", "日本", "🙂", "the", " the", "\0", "▁", "aaaa", "----", "ing", " "]
    for size in (0, 3, 40, 300) * 200:
        text = "".join(random.choices(parts, k=size)) + random.choice("a= ") * random.choice((0, 3, 200))
        for chunk, overlap in ((7, 3), (16, 4), (90, 8)):
            assert token_counts.count_spliced(token_counts.offsets(tokenizer), text, chunk, overlap) == len(tokenizer.encode(text))


def test_documents(spark, model):
    tokenizer = token_counts.processor(model)
    texts = [None, "", " ", "One two", "One two", "é" * 70_000, "long words " * 9_000]
    rows = [(7, t, "x") for t in texts]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id int, text string, n_bytes string"), model)
    assert sorted(map(tuple, found.collect())) == sorted((7, len((t or "").encode()), len(tokenizer.encode(t or ""))) for t in texts)
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id int, text string"), model).count() == 0
