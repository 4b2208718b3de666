"""Allow or block URLs by host and path rules, matched by digest.

A rule names a host and a path prefix.  It fits a URL on that host or any
subdomain whose path starts with the prefix; of several, the longest wins.
Each URL is expanded into all the rules it could fit: every suffix of its host
with every prefix of its path that is as long as some rule's path.  These
expressions meet the rules in an equi-join on the first digits of their
digests, and full digests confirm the match.  So the rule list may be as large
as the URL table, and neither is compared row by row with the other.

A null URL, and one without ``://``, has an empty host and path and fits no
rule.  Repeated rows and repeated or null ids are kept.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.columns import keeps_columns

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"
RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and the path without query and fragment; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def host_suffixes(host: Column) -> Column:
    """``a.b.c``, ``b.c`` and ``c`` for the host ``a.b.c``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


@keeps_columns
def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has host, path and verdict ('allow' or 'block'); where one rule
    is given both verdicts, 'block' holds.  Input columns of those four names
    are replaced.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("_rule_host"), F.col("path").alias("_rule_path"),
                         F.col("verdict").alias("_verdict")).dropna()
    digest = F.sha2(F.concat("_rule_host", "_rule_path"), 256)
    rules = rules.withColumns({"_rule_digest": digest, "_prefix": F.substring(digest, 1, PREFIX_DIGITS)})
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("_rule_path")))).first()[0]

    host, path = host_and_path(url)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url]
    parts = pages.select(*kept, host.alias("_host"), path.alias("_path"))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"),
                                    lambda n: n <= F.length("_path")),
                           lambda n: F.substring(F.col("_path"), F.lit(1), n))
    fitting = (parts.select("_host", "_path").where("_host != ''").distinct()
               .withColumn("_suffix", F.explode(host_suffixes(F.col("_host"))))
               .withColumn("_start", F.explode(prefixes))
               .withColumn("_digest", F.sha2(F.concat("_suffix", "_start"), 256))
               .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))
               .join(rules, "_prefix").where("_digest = _rule_digest AND _suffix = _rule_host"))
    rule = F.concat("_rule_host", "_rule_path")
    best = (fitting.groupBy("_host", "_path")
            .agg(F.max(F.struct(F.length(rule), F.length("_rule_host"), "_verdict", rule.alias("rule"))).alias("_best")))
    return (parts.join(best, ["_host", "_path"], "left")
            .select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
                    F.coalesce("_best._verdict", F.lit(default)).alias("verdict")))


def page_verdicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(RULES_SQL)).drop("url")
