"""The text operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lacuna.llm import (byte_pairs, decontamination, exact_duplicates, near_duplicates, personal_data,
                        perspectives, sharding, toxicity)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


SENTENCES = ["the cat sat on the mat and looked at the rain", "a boat went down the long river to the sea",
             "we made bread with salt, flour and warm water", "she read the letter twice before she left town"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with copies, near copies, nulls, empty and long texts, and extra columns."""
    body = "\n".join(SENTENCES)
    long = " ".join(f"word{k % 977} thing{k % 31}" for k in range(8000))
    rows = [(1, body), (2, body.upper()), (3, body + "\none more line here"), (4, None), (5, ""), (6, "  \n\t"),
            (7, long), (8, "é€ 🙂 naïve"), (9, "x"), (10, "x"), (11, long + " end"), (12, "A" * 300)]
    return spark.createDataFrame([(i, t, "en", i * 1.5, "s") for i, t in rows],
                                 "doc_id long, text string, lang string, size double, shard string")


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {r["doc_id"]: r["text"] for r in odd_docs.collect()}


def lower(text):
    return (text or "").encode().lower().decode()


def test_encoding_equals_the_public_tokenizer():
    random.seed(5)
    pairs, public = byte_pairs.BytePairs.load(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    made = ["".join(random.choices("abt he\n\t'sl12é🙂ß.²½\x1c <|>", k=random.randrange(50))) for _ in range(2000)]
    made += ["", "a" * 3000, "<|endoftext|> hi<|endoftext|", "don't  stop   "]
    ids = pairs.encode_batch(made)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [
        e.ids for e in public.encode_batch(made, add_special_tokens=False)]
    assert [pairs.decode(x) for x in ids] == made


def test_encoded_documents_keep_every_row(spark, odd_docs, texts):
    rows = {r["doc_id"]: r["tokens"] for r in byte_pairs.encode_texts(odd_docs, VOCABULARY).collect()}
    pairs = byte_pairs.BytePairs.load(VOCABULARY)
    assert {k: pairs.decode(np.array(v, "<u4").tobytes()) for k, v in rows.items()} == {
        k: t or "" for k, t in texts.items()}
    assert byte_pairs.token_digests(odd_docs.limit(0), VOCABULARY).count() == 0


def test_exact_copies(odd_docs, texts):
    groups = {}
    for k, t in texts.items():
        groups.setdefault(lower(t), []).append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    got = {r["doc_id"]: (r["keep"], r["copies"], r["kept"]) for r in exact_duplicates.find_copies(odd_docs).collect()}
    assert got == want
    assert exact_duplicates.drop_copies(odd_docs).columns == odd_docs.columns


def test_repeated_rows_leave_one_and_full_tables_are_split(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (2, None), (2, "")], "doc_id long, text string")
    kept = [r for r in exact_duplicates.find_copies(rows).collect() if r["kept"]]
    assert sorted((r["keep"], r["copies"]) for r in kept) == [(1, 3), (2, 2)]
    table = exact_duplicates.ContentTable()
    monkeypatch.setattr(exact_duplicates, "TABLE_BYTES", 3)
    assert [table.add(c, 1) for c in (b"abcd", b"efgh", b"abcd")] == [True, False, True]


def test_one_of_equal_texts_stays_though_keys_repeat_or_are_null(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, "B", "x"), (2, "c", "x"), (2, "d", "x"),
            (3, "D", "x"), (None, "e", "x"), (4, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    left = exact_duplicates.drop_copies(docs).collect()
    assert sorted((r["doc_id"] or 0, lower(r["text"]), r["lang"]) for r in left) == [
        (0, "b", "x"), (0, "e", "x"), (1, "a", "x"), (2, "c", "x"), (3, "d", "x"), (4, "", "x")]


def test_near_groups_equal_all_pairs(spark, texts):
    random.seed(2)
    words = [f"w{k}" for k in range(400)]
    made = dict(texts)
    for k in range(100, 160):
        base = made.get(k - 1, " ".join(random.choices(words, k=300))).split() if k % 6 else random.choices(words, k=300)
        made[k] = " ".join([*base[:-1], random.choice(words)])
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    prints = {k: near_duplicates.fingerprint(t) & (1 << 64) - 1 for k, t in made.items()}
    group = {k: k for k in made}
    for _ in made:
        for a in made:
            for b in made:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r["component"] for r in near_duplicates.near_groups(docs).collect()}
    assert got == group and len(set(group.values())) < len(group)
    assert near_duplicates.near_groups(docs.limit(0)).count() == 0


def test_benchmark_windows_equal_brute_force(spark, odd_docs, texts):
    items = [(1, "cat sat on the MAT and looked at the rain, a"), (2, "salt flour"), (3, None), (None, "naïve"), (4, "..")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r["overlap"] for r in decontamination.find_passages(odd_docs, benchmark).collect()}
    for k, t in texts.items():
        words, hit, found = WORD.findall(lower(t)), set(), set()
        for item, passage in items:
            own = WORD.findall(lower(passage))
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows]
            hit |= {j for i in at for j in range(i, i + n)}
            found |= {str(item)} if at and item else set()
        assert {j for s in got[k]["spans"] for j in range(s["start"], s["end"])} == hit
        assert set(got[k]["items"]) == found and got[k]["n_words"] == len(words)
    assert decontamination.drop_contaminated(odd_docs, benchmark).columns == odd_docs.columns
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(odd_docs, benchmark).collect()}
    assert cut[8] == "é€ 🙂 " and cut[4] is None and cut[9] == "x"


def test_benchmark_beyond_the_limit_is_applied_in_blocks(spark, odd_docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, "salt flour"), (2, "long river"), (3, "naïve")], "item_id long, text string")
    whole = decontamination.find_passages(odd_docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BLOCK_LIMIT", 12)
    assert decontamination.find_passages(odd_docs, benchmark).orderBy("doc_id").collect() == whole


def test_personal_data_equals_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    random.seed(4)
    finder = personal_data.Finder()
    for alphabet in ("a@.b1- ", "1.2 3-+()", "0123456789.- +@a"):
        for _ in range(3000):
            text = "".join(random.choices(alphabet, k=random.randrange(45)))
            want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
            assert [s for s in finder.spans(text) if s[0] in patterns] == want
    # Invented credentials and account numbers.
    text = "see ftp://joe:pw@host.example and account no. 12345678"
    assert [(k, text[a:b]) for k, a, b in finder.spans(text) if k in ("login", "account")] == [
        ("login", "ftp://joe:pw@host.example"), ("account", "12345678")]


@pytest.mark.parametrize("text, number", [
    # Invented numbers, and the usual example of an IBAN.
    ("my Tax ID 123-45-6789 is new", "123-45-6789"), ("account 12345678 is mine and I like it", "12345678"),
    ("Account Number: 1234 5678 and more", "1234 5678"), ("pAsSpOrT X1234567 expired", "X1234567"),
    ("IBAN GB29 NWBK 6016 1331 9268 19 or cash", "GB29 NWBK 6016 1331 9268 19")])
def test_account_numbers_end_before_the_next_words(text, number):
    assert [text[a:b] for k, a, b in personal_data.Finder().spans(text) if k == "account"] == [number]


@pytest.mark.parametrize("text, secret", [
    # Invented credentials.
    ('set token = "04dbebab91ab85687d33" here', "04dbebab91ab85687d33"), ('TOKEN = "04dbebab91ab"!! A', "04dbebab91ab"),
    ("{'api_key': 'k-99-abcdef'}", "k-99-abcdef"), ("password: hunter2hunter, he said", "hunter2hunter"),
    ("the secret: everything is fine", None), ("a token of thanks", None), ("password=", None)])
def test_values_that_give_access(text, secret):
    assert [text[a:b] for k, a, b in personal_data.Finder().spans(text) if k == "secret"] == [secret] * bool(secret)


def test_every_token_of_the_documents_is_found(spark, sf001):
    docs = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "documents.parquet"))
    named = docs.where("text rlike '(?i)token = \"[0-9a-f]{40}\"'")
    found = personal_data.find_personal_data(named).where("exists(found, s -> s.kind = 'secret' and s.end - s.start = 40)")
    assert found.count() == named.count() == 143


def test_tagger_finds_toxic_words():
    random.seed(1)
    plain = ["river", "stone", "table", "green", "walks", "under", "light", "music", "paper", "seven"]
    make = lambda bad: " ".join(random.choices(plain, k=20) + [f"zorgl{random.choice('abcdef')}"] * bad + random.choices(plain, k=9))
    texts, toxic = [make(k % 3 == 0) for k in range(240)], [int(k % 3 == 0) for k in range(240)]
    tagger = toxicity.train(texts, toxic)
    new = ["river zorglb stone", "river stone", ""]
    data = np.frombuffer("".join(new).encode(), np.uint8)
    words = toxicity.Words(data, np.cumsum([0, *map(len, new)]))
    p = tagger.marginals(words)
    assert p[1] > 0.5 and max(p[0], p[2], p[3]) < 0.5
    scores = tagger.score(np.bincount(words.owners(), np.where(p > 0.05, p, 0), 3))
    assert scores[0] > 0.5 > scores[1] == scores[2]


def test_documents_without_labels_get_score_zero(odd_docs):
    rows = toxicity.tag_documents(odd_docs, None).collect()
    assert len(rows) == 12 and all(r["score"] == 0 and r["spans"] == [] for r in rows)


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs):
    docs = spark.createDataFrame([(k, "hot" if k < 70 else f"t{k // 2}") for k in range(200)], "doc_id long, text string")
    rows = sharding.shard_rows(docs, shards=7).toPandas()
    counts = rows.groupby("shard").size()
    assert len(rows) == 200 and counts.max() - counts.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    pairs = rows[rows["doc_id"] >= 70].groupby("text_crc32")["shard"].nunique()
    # Every text has copies and shards are full, so a few groups must be cut; chance would cut 6 of 7.
    assert (pairs > 1).mean() < 0.25
    assert sharding.shard_rows(odd_docs).count() == 12 and sharding.shard_rows(docs.limit(0)).count() == 0


def test_every_speaker_gets_a_view(spark):
    # An invented dialogue of three people, with a repeated and an unnumbered message.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 1, "ann", "Hi"), (1, 2, "bob", None),
         (1, None, None, "late"), (2, 0, "system", "alone")], "conv_id long, turn long, role string, text string")
    views = {r["speaker"]: r for r in perspectives.rotate_perspectives(turns).where("part = 0").collect()}
    assert set(views) == {"ann", "bob"}
    ann = views["ann"]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                           "<|im_start|>user name=bob\n<|im_end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["learned"]] == ["Hi<|im_end|>"]


def test_parts_are_bounded_and_repeated_replies_stay(spark):
    # Invented messages: without a turn number, without a dialogue, and many of one turn.
    rows = [(1, None, "ann", "yes")] * 1200 + [(1, None, "bob", f"b{k}") for k in range(300)]
    rows += [(None, k % 3, "ann", f"n{k % 400}") for k in range(1300)]
    rows += [(2, 10 * k, "ann", f"{k:04}") for k in range(1100)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    views = perspectives.rotate_perspectives(turns).where("speaker = 'ann'").orderBy("part").collect()
    sizes = {k: [r["messages"] for r in views if r["conv_id"] == k] for k in (1, None, 2)}
    assert sizes == {1: [512, 512, 476], None: [512, 512, 276], 2: [512, 512, 76]}
    said = lambda k: re.findall(r"\n(.*)<\|im_end", "".join(r["text"] for r in views if r["conv_id"] == k))
    assert said(1).count("yes") == 1200 and said(2) == [f"{k:04}" for k in range(1100)]
    assert sorted(said(None)) == sorted(f"n{k % 400}" for k in range(1300))
