"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last says where each piece of each
document lies in which sequence.

Null and empty texts have no language and go in the first stage, as do texts
in none that is known.  Repeated rows count once from the near-duplicates on.
Further columns are kept as they are, whatever their names.  Without documents
every stage gives an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.columns import set_aside
from statlake.llm.language import fit_languages, predict_languages
from statlake.llm.lines import remove_repeated_lines
from statlake.llm.mixing import mix_documents
from statlake.llm.neardup import remove_near_duplicates
from statlake.llm.packing import pack_documents
from statlake.session import checkpoint_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; the others keep their label, or get the one found."""
    apart, back = set_aside(docs, lambda c: c in ("lang_pred", "score", "rejected"))
    known = predict_languages(apart, fit_languages(docs)).where(~F.col("rejected"))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*apart.columns).withColumnsRenamed(back)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line nearly equals."""
    apart, back = set_aside(docs, lambda c: c in ("n_lines", "n_removed"))
    found = remove_repeated_lines(apart)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast("long"))
    return found.select(*apart.columns).withColumnsRenamed(back)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("deduplicate lines", deduplicate_lines),
    ("deduplicate documents", deduplicate_documents),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
