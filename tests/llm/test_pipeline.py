"""The stages of the corpus pipeline on made-up documents, with columns whose
names clash with those that the stages need for themselves."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as P

SCHEMA = "doc_id bigint, text string, _row string, row int, score double, _score int"


def test_one_of_each_group_keeps_clashing_columns(spark, data_root):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "a", 1, .5, 2), (1, text + " end", "b", 1, .5, 2), (None, text, "c", 1, .5, 2), (2, "other", None, None, None, None),
            (7, None, "d", 1, .5, 2), (8, "", "e", 1, .5, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = P.one_of_each_group(spark, docs, os.path.join(data_root, "sf0.001"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_row"]) for r in kept.collect() if r.doc_id) == [(1, "b"), (2, None), (7, "d"), (8, "e")]
    assert P.one_of_each_group(spark, docs.limit(0), "").count() == 0


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_good_quality_and_token_ids_keep_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "'x' as _score", "1 as score")
    good = P.good_quality(spark, docs, tables)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    assert {r["_score"] for r in good.select("_score").collect()} == {"x"}
    tokenizer = Tokenizer.from_file(P.tokenizer_file("word_bpe_49k.json"))
    for row in P.token_ids(spark, good.limit(20), tables).collect():
        assert row.ids == tokenizer.encode(row.text, add_special_tokens=False).ids


def test_whole_run(spark, tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = P.run(spark, tables).select("doc_id", "text", "ids").collect()
    assert 0 < len(found) < len(docs) and len({r.doc_id for r in found}) == len(found)
    assert all(docs[r.doc_id] == r.text and (r.ids or not r.text) for r in found)
