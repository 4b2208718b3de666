"""Identify a text's language by the nearest of several centroids per language.

A text becomes a vector of its three-byte sequences, hashed to a fixed number
of dimensions, weighted by TF-IDF and scaled to length one.  Training clusters
the vectors of each language by cosine; several centroids per language keep
prose, lists and mixed texts apart.  A text gets the language of its nearest
centroid, and is rejected where even that one is too far away.

Training uses a bounded sample: about ``sample`` labelled documents of each
language, chosen by hash.  Prediction reads every whole text once and shuffles
nothing.  A text that is null or has no letter is ``und``, with score 0, and
rejected.  A text too short to judge by distance is not rejected.  Repeated
rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.columns import keeps_columns
from statlake.llm.words import column_bytes, text_slices

BITS = 12
SAMPLE_PER_LANGUAGE = 600
CENTROIDS_PER_LANGUAGE = 4
MOST_DISTANT = 0.85
LEAST_GRAMS = 100
UNKNOWN = "und"
_ROWS_AT_ONCE = 256
_TEXT_AT_ONCE = 1 << 20  # bytes; a Python worker keeps a multiple of it for later tasks


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has one row of length one for each entry of ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def _letters() -> np.ndarray:
    """ASCII bytes that are no letters count as spaces."""
    table = np.arange(256, dtype=np.uint32)
    table[[i for i in range(128) if not chr(i).isalpha()]] = 32
    return table


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte sequences, in blocks of some hundred texts."""
    data, offsets = column_bytes(pc.utf8_lower(texts))
    codes = _letters()[data]
    grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) if len(codes) > 2 else codes[:0]
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    blank = (0x202020 * 0x9E3779B1 & 0xFFFFFFFF) >> 32 - BITS
    for first in range(0, len(texts), _ROWS_AT_ONCE):
        bounds = offsets[first:first + _ROWS_AT_ONCE + 1]
        rows = np.stack([np.bincount(slots[a:max(a, b - 2)], minlength=1 << BITS)
                         for a, b in zip(bounds, bounds[1:])]).astype(np.float32)
        rows[:, blank] = 0
        yield rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster_directions(rows: np.ndarray, clusters: int, passes: int = 100) -> np.ndarray:
    """Spherical k-means, started from rows far from each other; stops when settled."""
    chosen = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(clusters, len(rows)):
        chosen.append(rows[np.argmin((rows @ np.stack(chosen).T).max(axis=1))])
    centroids, member = np.stack(chosen), None
    for _ in range(passes):
        nearest = (rows @ centroids.T).argmax(axis=1)
        if member is not None and (nearest == member).all():
            break
        member = nearest
        centroids = np.stack([_unit(rows[member == k].mean(axis=0, keepdims=True))[0]
                              if (member == k).any() else centroids[k] for k in range(len(centroids))])
    return centroids


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE,
                  clusters: int = CENTROIDS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of ``doc_id``, ``text`` and ``lang``; null labels and texts are left out."""
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.ones(1 << BITS, np.float32), np.zeros((0, 1 << BITS), np.float32), [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)])
    chosen = labelled.where(draw < share[F.col("lang")])
    if chosen.isEmpty():
        chosen = labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", _TEXT_AT_ONCE):
            rows = np.concatenate(list(gram_counts(batch["text"])))
            yield pa.record_batch([batch["lang"], pa.array([row.tobytes() for row in rows])],
                                  names=["lang", "grams"])

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, having = 0, np.zeros(1 << BITS, np.float32)
        for batch in text_slices(batches, "text", _TEXT_AT_ONCE):
            for rows in gram_counts(batch["text"]):
                docs += len(rows)
                having += (rows > 0).sum(axis=0)
        yield pa.record_batch([pa.array([docs]), pa.array([having.tobytes()])], names=["docs", "having"])

    # Apart from the vectors, so that a task needs one Python worker, not two in a row.
    parts = chosen.mapInArrow(presence, "docs long, having binary").collect()
    vectors = chosen.mapInArrow(count, "lang string, grams binary")
    having = np.sum([np.frombuffer(r["having"], np.float32) for r in parts], axis=0)
    idf = np.log((1 + sum(r["docs"] for r in parts)) / (1 + having)).astype(np.float32) + 1

    def cluster(frame: pd.DataFrame) -> pd.DataFrame:
        rows = _unit(np.sqrt(np.stack([np.frombuffer(x, np.float32) for x in frame["grams"]])) * idf)
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centroid": [
            c.astype(np.float32).tobytes() for c in cluster_directions(rows, clusters)]})

    found = vectors.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary")
    found = sorted((r["lang"], bytes(r["centroid"])) for r in found.collect())
    return LanguageModel(idf, np.stack([np.frombuffer(c, np.float32) for _, c in found]), [lang for lang, _ in found])


@keeps_columns
def predict_languages(docs: DataFrame, model: LanguageModel, most_distant: float = MOST_DISTANT) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Input columns of those names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    docs = docs.drop(*added).withColumn("_readable", F.coalesce(F.expr("text rlike '\\\\p{L}'"), F.lit(False)))
    names = [c for c in docs.columns if c != "_readable"]
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", _TEXT_AT_ONCE):
            best, score, grams = [], [], []
            for rows in gram_counts(batch["text"]):
                near = _unit(np.sqrt(rows) * model.idf) @ model.centroids.T
                near = np.column_stack([near, np.full(len(near), -1.0)])
                best.append(near.argmax(axis=1))
                score.append(near.max(axis=1))
                grams.append(rows.sum(axis=1))
            readable = np.asarray(batch["_readable"].to_numpy(zero_copy_only=False), bool)
            best = np.where(readable, np.concatenate(best), len(languages) - 1)
            score = np.where(readable, np.clip(np.concatenate(score), 0, 1), 0).astype(float)
            rejected = ~readable | (1 - score > most_distant) & (np.concatenate(grams) >= LEAST_GRAMS)
            yield pa.record_batch([*[batch[c] for c in names], pa.array(languages[best], pa.string()),
                                   pa.array(score), pa.array(rejected)], names=[*names, *added])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.select(*names).dtypes)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from training; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    judged = docs.select("doc_id", "text", held_out().alias("held_out"))
    return predict_languages(judged, model).drop("text")
