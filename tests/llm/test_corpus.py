"""Corpus operators against plain readings of their rules, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter

import pandas as pd
import pytest

from basketry.llm import bpe, contamination, exact_copies, line_windows, near_copies, preferences, repeats, sharding, toxicity, url_rules

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, lang string, hashes int, size string"


def docs(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", i, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: edited copies, null, empty, blank, very long and repeated ones."""
    random.seed(11)
    words = [str(n) for n in range(300)] + ["É", "the", "The"]
    found = [None, "", " \n ", "One", "one", "É", "a " * 30_000, "a " * 30_000]
    for size in (3, 8, 30, 90, 300):
        base = random.choices(words, k=size)
        for edits in (0, 0, 1, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(size)] = random.choice(words)
            found.append(" ".join(copy))
    return found


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_all_pairs(spark, texts, monkeypatch, percent):
    monkeypatch.setattr(near_copies, "TILE", 5)
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root, linked = list(range(len(sets))), [0] * len(sets)
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            linked[a] += a != b and len(x & y) > 0 and 100 * len(x & y) >= percent * len(x | y)
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_copies.near_copies(docs(spark, texts), 4, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == {i: (len(s), root[i], linked[i]) for i, s in enumerate(sets)}


def test_near_copies_with_repeated_ids(spark):
    # Invented rows: id 1 has two texts and arrives twice, and one row has no id.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (None, "a b c d e f"), (3, None)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.n_links) for r in found) == Counter(
        [(1, 1, 2), (1, 1, 2), (1, 1, 1), (2, 1, 1), (None, 1, 2), (3, 3, 0)]
    )


def test_many_shared_keys_are_not_sent_to_every_task(spark):
    for keys, sent in ((1_000, True), (300_000, False)):
        keyed = spark.range(keys).selectExpr("id AS key", "explode(array(2 * id, 2 * id + 1)) AS node")
        found = near_copies.neighbours(keyed)
        assert ("strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()) == sent
        assert found.count() == found.filter("a = b + 1").count() == keys


def test_shuffled_keys_of_near_copies_are_released(spark, monkeypatch):
    name, seen, keep = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], near_copies.materialize
    monkeypatch.setattr(near_copies, "materialize", lambda df: seen.append(spark.conf.get(name, "false")) or keep(df))
    near_copies.neighbours(spark.createDataFrame([(3, 1), (2, 1)], "node long, key long"))
    assert seen == ["true"]


def test_neighbours_of_a_common_key_are_not_sorted_in_one_task(spark):
    found = near_copies.neighbours(spark.createDataFrame([(3, 1), (2, 1), (5, 1), (5, 2), (4, 2), (9, 3)], "node long, key long"))
    assert sorted(map(tuple, found.collect())) == [(3, 2), (5, 2), (5, 4)]
    assert "Window" not in found._jdf.queryExecution().toString()


def test_contamination_equals_window_search(spark, texts):
    items = [(1, texts[-1]), (1, texts[-1]), (2, "the"), (3, None), (4, ""), (5, "7 8 9 É 10 11 12 13"), (6, texts[-8])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = {}
    for doc_id, text in enumerate(texts):
        words, hit, of = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    of |= found
        expected[doc_id] = (len(words), len(hit), sorted(of), bool(hit) and 20 * len(hit) >= len(words))
    rows = contamination.find_contamination(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected


def test_repeats_equal_string_count(spark):
    random.seed(3)
    draw = lambda n: "".join(random.choices("abcdé ", k=n))
    shared = [draw(n) for n in (149, 150, 151, 290, 900)] + ["=" * 500]
    texts = [None, "", "x"] + [draw(random.choice([0, 30])) + "".join(random.choices(shared, k=k)) + draw(9) for k in (0, 1, 1, 2, 3) * 6]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 150] for d in data for i in range(len(d) - 149))
    expected = {}
    for n, d in enumerate(data):
        gone = {i + k for i in range(len(d) - 149) if count[d[i : i + 150]] > 1 for k in range(150)}
        expected[n] = (len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(d) if i not in gone))
    rows = repeats.remove_repeats(docs(spark, texts), 150).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_repeats_with_repeated_ids(spark):
    random.seed(8)
    draw = lambda n: "".join(random.choices("abcd", k=n))
    shared, twice = draw(200), draw(700)
    # Invented rows: id 1 has three texts, one of them twice.
    rows = [(1, draw(900) + shared), (1, "x"), (1, twice), (1, twice), (2, shared + draw(20)), (None, twice[300:] + draw(50))]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 150).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in found) == Counter(
        [(1, 1100, 200), (1, 1, 0), (1, 700, 700), (1, 700, 700), (2, 220, 200), (None, 450, 400)]
    )


def test_exact_copies_and_second_delivery(spark, texts, tmp_path):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    rows = exact_copies.mark_copies(docs(spark, texts), str(tmp_path)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected
    later = spark.createDataFrame([(1000, "ONE")], "doc_id long, text string")
    assert exact_copies.mark_copies(later, str(tmp_path)).first().group_size == 3


def test_one_row_stays_for_each_text(spark):
    # Invented rows: one arrived three times, and two ids have a second text.
    rows = [(1, "twice"), (1, "twice"), (1, "Twice"), (2, "copy"), (2, "alone"), (3, "copy"), (3, "other"), (None, ""), (None, None), (4, "x")]
    left = exact_copies.drop_copies(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int"))
    assert left.columns == ["doc_id", "text", "digest"]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (1, "Twice"), (2, "alone"), (3, "copy"), (3, "other"), (4, "x")]


def test_shards_are_gapless_and_smallest(spark, texts):
    rows = sharding.shard_plan(docs(spark, texts), 6).collect()
    assert len(rows) == len(texts)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id in (6, 7)}) == 1
    sizes = random.Random(2).choices(range(1, 50), k=12)
    ends = sharding.cut(sizes, 3)
    largest = max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends))
    assert largest == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(13) for b in range(a, 13))


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/y", "allow")]
    urls = {"http://A.com/x/1?q": "a.com/x/", "s://b.a.com/x/yz": "b.a.com/x/y", "http://ba.com/x/": "com/", "http://a.com": None,
            "a.com/x/": None, None: None, "": None, "http://org/a.com/x/": None}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")).collect()
    assert len(found) == 2 * len(urls)
    assert {r.url: r.rule for r in found} == urls
    assert {r.verdict for r in found if r.rule == "a.com/x/"} == {"block"}


def test_repeated_lines(spark):
    rows = line_windows.drop_repeated_lines(docs(spark, ["a\nb\nc\nd", "x\na\nb\nc\ny", None, "a\nb", "\n\n\n", "\n\n\n", ""])).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == ["a\nb\nc\nd", "x\ny", None, "a\nb", "\n\n\n", "\n\n\n", ""]


def test_repeated_lines_equal_a_scan(spark):
    random.seed(4)
    texts = [None, "", "\t\n \n\t", "\t\n \n\t"] + ["\n".join(random.choices(["a", "b", "", "\t", "é"], k=k)) for k in (2, 3, 5, 9, 30) * 4]
    seen, expected = set(), []
    for text in texts:
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).strip():
                gone |= {i, i + 1, i + 2} if window in seen else set()
                seen.add(window)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        expected.append((text and kept, 0 if text is None else len(lines), len(gone)))
    rows = line_windows.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_removed) for r in rows] == expected


def test_preferences(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "good"), (1, 70, None, None), (2, 0, "user", "same")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "bad"), (2, 0, "user", "same")]
    # Invented conversations.
    rows = preferences.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    first, later, same = rows.orderBy("conv_id", "block").collect()
    assert first.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert [tuple(s) for s in first.chosen] == [("<|im_start|>assistant\ngood<|im_end|>\n", True)]
    assert "bad" in first.rejected[0].text and later.block == 1 and not later.chosen[0].train
    assert same.chosen == same.rejected == []


def test_preferences_keep_turns_with_equal_numbers(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Invented conversations: one has a number twice, the other has no numbers.
    chosen = [(1, 0, "user", "Hi"), (1, 0, "assistant", None), (1, 0, "assistant", "Hello"), (1, 0, "user", "Hi"), (1, 1, "assistant", "good"),
              (2, None, "user", "b"), (2, None, "user", "a"), (2, None, None, "c")]
    rejected = [(i, t, r, "bad" if x in ("good", "b") else x) for i, t, r, x in chosen]
    rows = preferences.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert [(r.prompt, [s.text for s in r.chosen], [s.text for s in r.rejected]) for r in rows.orderBy("conv_id").collect()] == [
        (turn("assistant", "") + turn("assistant", "Hello") + turn("user", "Hi"), [turn("assistant", "good")], [turn("assistant", "bad")]),
        (turn("unknown", "c") + turn("user", "a"), [turn("user", "b")], [turn("user", "bad")]),
    ]


def test_tokens_equal_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, content = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    random.seed(5)
    parts = ["a", "  ", "\n", "\t", "é", "'s", "12", "\xa0", "<|endoftext|>", "日本", "🙂", "!", "the"]
    odd = ["".join(random.choices(parts, k=k)) for k in (1, 3, 9, 40) * 60] + ["".join(random.choices("abcdefgh", k=9000)), " " * 3000 + "x"]
    rows = bpe.encode_documents(docs(spark, texts + odd), content).collect()
    code = bpe.encoder(content)
    for r in rows:
        text = (texts + odd)[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(bpe.decode(code.vocabulary, [tuple(r.ids)])) == text


def test_toxicity_learns_a_word(spark):
    random.seed(9)
    words = [f"word{n}" for n in range(200)]
    # Invented texts, in which one invented word is toxic.
    toxic = [n % 3 == 0 for n in range(600)]
    texts = [" ".join(random.choices(words, k=20) + ["grumblefoo"] * t) for t in toxic] + [None, ""]
    labels = spark.createDataFrame([(n, int(t)) for n, t in enumerate(toxic[:400])] + [(600, None)], "doc_id long, toxic int")
    model, by_lang = toxicity.fit_toxicity(docs(spark, texts), labels)
    rows = toxicity.score_toxicity(docs(spark, texts), model, by_lang).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    right = [r.toxic == toxic[r.doc_id] for r in rows if 400 <= r.doc_id < 600]
    assert sum(right) >= 190


def test_toxicity_thresholds_use_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 50)
    # Invented texts; a tenth of them is in a rare language.
    rows = [(n, f"word{n % 7} " + "grumblefoo" * (n % 3 == 0), "fi" if n % 10 == 0 else "en") for n in range(900)]
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n, _, _ in rows], "doc_id long, toxic int")
    assert set(toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)[1]) == {"en", "fi"}


def test_toxicity_threshold_weighs_classes_by_their_labels():
    bins = pd.DataFrame({"score": [0.1, 0.5, 0.8, 0.9], "toxic": [0, 4, 0, 10], "clean": [90, 0, 5, 0]})
    assert toxicity.threshold(bins, Counter()) == 0.9
    assert toxicity.threshold(bins, Counter({1: 14})) == 0.5
    assert toxicity.threshold(bins.assign(toxic=[0, 0, 0, 9]), Counter()) is None


@pytest.mark.parametrize("operator", [
    near_copies.near_copies, repeats.remove_repeats, exact_copies.mark_copies, line_windows.drop_repeated_lines,
    lambda d: sharding.shard_plan(d, 4),
])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_toxicity_of_few_labels_and_of_one_class(spark):
    random.seed(12)
    words = [f"word{n}" for n in range(400)]
    # Invented texts, in which two invented words are toxic; 20 of 160 are.
    toxic = [n % 8 == 0 for n in range(400)]
    texts = [" ".join(random.choices(words, k=40) + random.choices(["grumblefoo", "snarkbar"], k=t)) for t in toxic]
    model = toxicity.TextCnn().fit(texts[:160], [int(t) for t in toxic[:160]])
    scorer = toxicity.Scorer(model)
    found = [scorer.score(t) >= toxicity.THRESHOLD for t in texts[160:]]
    assert sum(f and t for f, t in zip(found, toxic[160:])) >= 24 and sum(f and not t for f, t in zip(found, toxic[160:])) <= 6
    for only in (0, 1):
        labels = spark.createDataFrame([(n, only) for n in range(50)], "doc_id long, toxic int")
        assert toxicity.drop_toxic(docs(spark, texts[:60]), labels).count() == 60


def test_rare_languages_share_a_threshold(spark):
    rows = [(lang, n % 2, 0.2 + 0.3 * (n % 2)) for lang in ("fi", "sv", None) for n in range(12)] + [("en", n % 2, 0.4 + 0.5 * (n % 2)) for n in range(40)]
    found = toxicity.thresholds(spark.createDataFrame(rows, "lang string, toxic long, score double"), Counter())
    assert found == {None: 0.5, "en": 0.7}
