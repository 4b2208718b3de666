"""Stages of the corpus pipeline on small made-up documents, with column names that operators use themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from llm.rows import made_up_text, table
from statlake.llm import lines, mixing, neardup, passages, urls

INTERNAL = ("_removed", "_doc", "_row", "_lines", "_copies", "_copy", "_row_key", "_starts", "_ends", "_text_hash",
            "_readable", "_host", "_path", "_best", "score", "rejected", "lang_pred", "n_lines", "n_removed")


def labelled(docs, names=INTERNAL):
    """Every column says which document it belongs to."""
    return docs.withColumns({name: F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))) for name in names})


def assert_unharmed(found, names=INTERNAL):
    rows = found.collect()
    assert rows
    for r in rows:
        owner = "-" if r["doc_id"] is None else str(r["doc_id"])
        assert all(r[name] == name + owner for name in names)
    return rows


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_every_column(spark, number):
    docs = labelled(table(spark))
    found = pipeline.STAGES[number][1](spark, docs, "")
    assert found.columns == docs.columns
    assert_unharmed(found)
    empty = pipeline.STAGES[number][1](spark, docs.limit(0), "")
    assert empty.columns == docs.columns and empty.count() == 0


def test_operators_keep_columns_named_like_their_own(spark):
    own = [name for name in INTERNAL if name.startswith("_")]
    docs = labelled(table(spark), own)
    for operator in (lines.remove_repeated_lines, mixing.mix_documents, neardup.remove_near_duplicates,
                     passages.remove_repeated_passages):
        assert_unharmed(operator(docs), own)
    pages = docs.withColumn("_url", F.lit("http://a.example.net/x"))
    assert {r.verdict for r in assert_unharmed(urls.judge_urls(pages, spark.sql(urls.RULES_SQL), url="_url"), own)} == {"block"}


def test_stages_do_their_work_in_turn(spark):
    draw = random.Random(8)
    texts = [made_up_text(draw, 120).replace("\n", " ") for _ in range(12)]
    near = texts[0].split()
    near[60] = "changed"
    rows = [(i, t, "xx", "s", None, None, None) for i, t in enumerate([*texts, texts[1], " ".join(near), None, ""])]
    docs = table(spark, rows)
    known = pipeline.identify_languages(spark, docs, "")
    assert {r.doc_id for r in known.collect()} == set(range(14))
    assert {r.doc_id for r in pipeline.deduplicate_documents(spark, known, "").collect()} == set(range(12))
    left = {r.doc_id: r.text for r in pipeline.deduplicate_lines(spark, known, "").collect()}
    assert left[12] == "" and left[13] == "" and all(left[i].split() == texts[i].split() for i in range(12))
    packed = pipeline.pack_sequences(spark, known, "")
    assert {r.doc_id for r in packed.collect()} == set(range(14))
