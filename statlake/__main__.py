"""Command-line entry point.

    python -m statlake land        --downloads DIR --landed DIR
    python -m statlake refresh     --landed DIR --lake DIR
    python -m statlake incremental --landed DIR --lake DIR [--files-per-batch N]
    python -m statlake stream      --landed DIR --lake DIR --what benefits|series|revenue
    python -m statlake query NAME  --landed DIR [--out DIR]

With ``--master`` unset the session comes from the environment
(``spark-submit``); settings such as ``spark.checkpoint.dir`` are taken from
it as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    from statlake.session import SESSION_DEFAULTS, build_session
    if master:
        return build_session(master)
    b = SparkSession.builder.appName("statlake")
    for k, v in SESSION_DEFAULTS.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _query(name: str):
    from statlake.plans import (benefits, hdi, incremental, landed, models, panels, refresh,
                                series, sidra, star)
    from statlake.streaming import jobs
    for mod in (benefits, series, sidra, landed, hdi, panels, models, refresh, incremental, star, jobs):
        fn = getattr(mod, f"{name}_query", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="statlake")
    p.add_argument("command", choices=["land", "refresh", "incremental", "stream", "query"])
    p.add_argument("name", nargs="?")
    p.add_argument("--downloads", help="folder of downloaded archives, responses and pages")
    p.add_argument("--landed", required=True, help="folder of landed tables")
    p.add_argument("--lake", help="lake folder for bronze, silver and gold tables")
    p.add_argument("--out", help="folder to write a query result as Parquet")
    p.add_argument("--what", choices=["benefits", "series", "revenue"], default="benefits")
    p.add_argument("--files-per-batch", type=int, default=500)
    p.add_argument("--master")
    a = p.parse_args(argv)
    spark = _session(a.master)

    from statlake.lake import Lake
    if a.command == "land":
        from statlake.plans.landed import payload_validation_query
        from statlake.sources.files import land_downloads
        land_downloads(spark, a.downloads, a.landed)
        print("files and responses that cannot be used:")
        payload_validation_query(spark, a.landed).filter("NOT accepted").show(1000, truncate=False)
    elif a.command == "refresh":
        from statlake.plans.refresh import refresh_all
        refresh_all(spark, a.landed, Lake(a.lake)).show(truncate=False)
    elif a.command == "incremental":
        from statlake.plans.incremental import incremental_benefit_load
        n = incremental_benefit_load(spark, a.landed, Lake(a.lake), a.files_per_batch).count()
        print(f"gold rows added or replaced: {n}")
    elif a.command == "stream":
        from statlake.streaming import jobs
        run = {"benefits": jobs.stream_benefit_files, "series": jobs.stream_series_observations,
               "revenue": jobs.stream_revenue_archives}[a.what]
        run(spark, a.landed, Lake(a.lake))
    else:
        df = _query(a.name)(spark, a.landed)
        if a.out:
            df.write.mode("errorifexists").parquet(a.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
