"""The filtering stages lose no text: rows with repeated or null ids and clashing column names.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lacuna.llm import  near_duplicates

PASSAGE = "how many apples are left when seven of the twelve are eaten by the horse"
JUNK = "%%x#@!q&&$$ " * 30
SCHEMA = "doc_id long, text string, lang string, _row string, _overlap string, _removed string, extra struct<`a-b`:int>"


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices("the river ran down to a green valley where we sat".split(), k=60))


@pytest.fixture(scope="module")
def tables(spark):
    """Trusted documents 0 to 59, then rows that share an id, or have none, with other texts."""
    texts = [(k, prose(k)) for k in range(60)]
    texts += [(70, JUNK), (70, prose(70)), (None, JUNK), (None, prose(71)), (71, None), (71, "")]
    docs = spark.createDataFrame([(k, t, "en", "own", "own", "own", (1,)) for k, t in texts], SCHEMA)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int")
    return docs, labels


def rows(df):
    return sorted(((r["doc_id"] is None, r["doc_id"], r["text"] or "") for r in df.collect()), key=str)


def test_near_copies_go_alone(spark):
    base = " ".join(f"w{k}" for k in range(3000))
    texts = [(5, base + " end"), (5, "a text of its own about boats"), (None, "another text about bread"),
             (4, base), (None, None), (6, ""), (4, base)]
    docs = spark.createDataFrame([(k, t, "en", "own", "own", "own", (1,)) for k, t in texts], SCHEMA).repartition(3)
    assert near_duplicates.fingerprint(base) ^ near_duplicates.fingerprint(base + " end") in (0, *(1 << k for k in range(64)))
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns and rows(left) == sorted([
        (False, 4, base), (False, 5, "a text of its own about boats"), (True, None, "another text about bread"),
        (True, None, "")], key=str)


def test_pipeline_keeps_each_clean_text_once(spark, tables, tmp_path):
    docs, labels = tables
    more = spark.createDataFrame([(80, "We read: " + PASSAGE, "en"), (81, prose(1).upper(), "en")],
                                 "doc_id long, text string, lang string")
    docs = docs.select("doc_id", "text", "lang").unionByName(more)
    benchmark = spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()]
    # Equal texts keep the largest id, so 81 stays for 1; the empty texts of 71 are one.
    expected = [*(k for k in range(60) if k != 1), 70, None, 71, 81]
    assert sorted(ids, key=str) == sorted(expected, key=str)
