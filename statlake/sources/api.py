"""Statistics API responses as DataFrames.

Responses land as text, one row per HTTP fetch.  Usability checks, fetch
selection and JSON decoding are native expressions (``json_array_length``,
``from_json``, ``inline``/``posexplode``), so bodies are parsed on executors
and the result is ordinary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SGS_SCHEMA = "array<struct<data:string,valor:string>>"
SIDRA_SCHEMA = "array<map<string,string>>"
WB_RECORDS_SCHEMA = "array<struct<date:string,value:string>>"


def is_json_content(content_type: Column) -> Column:
    return F.lower(content_type).contains("json")


def is_json_array(body: Column) -> Column:
    """True when the body is a complete JSON array: it parses as an array
    (truncated JSON fails) and, trimmed, starts with '[' and ends with ']'
    (Spark's parser would otherwise ignore text after the array)."""
    return (F.json_array_length(body).isNotNull() & body.rlike(r"^\s*\[")
            & body.rlike(r"\]\s*$"))


def usable(payloads: DataFrame, source: str, series_code: str | None = None,
           require_json_type: bool = True) -> DataFrame:
    """Fetches of one source (and series) that returned status 200, a JSON
    content type and a body that is a JSON array."""
    cond = (F.col("source") == source) & (F.col("http_status") == 200) & is_json_array(F.col("body"))
    if require_json_type:
        cond = cond & is_json_content(F.col("content_type"))
    if series_code is not None:
        cond = cond & (F.col("series_code") == series_code)
    return payloads.filter(cond)


def latest_per(df: DataFrame, *keys: str) -> DataFrame:
    """The latest fetch per key (``fetched_at``, then the larger ``payload_id``).

    Fetches of one request are few, so the window partitions stay small.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def sgs_elements(fetches: DataFrame) -> DataFrame:
    """One row per element of central-bank series bodies ``[{data, valor}]``:
    ``pos`` (0-based), raw ``data`` and ``valor`` texts; extra keys ignored."""
    parsed = fetches.withColumn("_arr", F.from_json("body", SGS_SCHEMA))
    return (parsed.filter(F.col("_arr").isNotNull())
                  .select(*[c for c in fetches.columns if c != "body"],
                          F.posexplode("_arr").alias("pos", "_e"))
                  .select(*[c for c in fetches.columns if c != "body"], "pos",
                          F.col("_e.data").alias("data"), F.col("_e.valor").alias("valor")))


def sidra_documents(fetches: DataFrame) -> DataFrame:
    """Statistics-office bodies as an array of string maps; rows whose body
    is not an array of objects are dropped."""
    parsed = fetches.withColumn("_arr", F.from_json("body", SIDRA_SCHEMA))
    return parsed.filter(F.col("_arr").isNotNull() & (F.size("_arr") > 0)
                         & F.col("_arr")[0].isNotNull())


def sidra_records(docs: DataFrame) -> DataFrame:
    """Data records (positions 1..n) with the label record (position 0)."""
    keep = [c for c in docs.columns if c not in ("body", "_arr")]
    return (docs.select(*keep, F.col("_arr")[0].alias("labels"),
                        F.posexplode("_arr").alias("pos", "record"))
                .filter(F.col("pos") > 0))


def wb_records(fetches: DataFrame) -> DataFrame:
    """Records of ``[metadata, records]`` envelopes (element 1 only)."""
    keep = [c for c in fetches.columns if c != "body"]
    recs = F.from_json(F.get_json_object("body", "$[1]"), WB_RECORDS_SCHEMA)
    return (fetches.select(*keep, F.inline(F.coalesce(recs, F.array().cast(WB_RECORDS_SCHEMA)))))
