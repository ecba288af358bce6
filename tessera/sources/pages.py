"""Landed source pages: choice of one response per run page, parsing, and the batch gate.

These are the inputs of every snapshot job. ``landed_pages`` keeps one successful response
per ``(run_id, page_no)``; ``run_gate`` gives each attempted run a verdict; only runs that
pass are read downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.envelope import STATUS_EMPTY, STATUS_OK


def landed_pages(pages: DataFrame) -> DataFrame:
    """One row per run page with an HTTP 200 response: the latest one, ties by highest page_id.

    The choice is made on the narrow key columns only. Superseded responses are removed with
    an anti join on ``page_id``; redundant landings are rare, so adaptive execution turns that
    join into a broadcast and the page bodies are never shuffled. When there are many, the
    join falls back to a sort-merge join on its own.
    """
    ok = pages.filter(F.col("http_status") == 200)
    order = Window.partitionBy("run_id", "page_no").orderBy(
        F.col("requested_at").desc(), F.col("page_id").desc())
    superseded = (ok.select("run_id", "page_no", "page_id", "requested_at")
                  .withColumn("rank", F.row_number().over(order))
                  .filter(F.col("rank") > 1)
                  .select("page_id"))
    return (ok.join(superseded, "page_id", "left_anti")
            .select("run_id", "page_no", "page_id", "requested_at", "body"))


def repeated_pages(pages: DataFrame) -> DataFrame:
    """Run pages fetched or landed more than once, with their landing counts and time span."""
    ok_body = F.when(F.col("http_status") == 200, F.col("body"))
    # Bodies are compared through a 256-bit digest so the aggregate holds no page text;
    # equal digests of different bodies are not a practical concern.
    digest = F.sha2(ok_body, 256)
    return (pages.groupBy("run_id", "page_no")
            .agg(F.count(F.lit(1)).alias("landings"),
                 F.count_if(F.col("http_status") == 200).alias("ok_landings"),
                 F.count_distinct(digest).alias("distinct_ok_bodies"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at"))
            .filter(F.col("landings") > 1))


def run_gate(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Verdict per attempted run: FAIL for no pages, a bad page, or zero records.

    The per-run totals are an aggregate over parsed pages (one small row per run), joined
    to the attempted runs.
    """
    per_run = (parsed.groupBy("run_id")
               .agg(F.count("feature_count").alias("pages"),  # null where a page's row goes on
                    F.sum("feature_count").alias("features"),
                    F.count_if(~F.col("parse_status").isin(STATUS_OK, STATUS_EMPTY))
                    .alias("bad_pages")))
    g = (runs.select("run_id").join(per_run, "run_id", "left")
         .select("run_id",
                 F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                 F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
                 F.coalesce("bad_pages", F.lit(0)).alias("bad_pages")))
    reason = (F.when(F.col("pages") == 0, F.lit("NO_PAGES"))
              .when(F.col("bad_pages") > 0, F.lit("BAD_PAGE"))
              .when(F.col("features") == 0, F.lit("NO_RECORDS")))
    return (g.withColumn("reason", reason)
            .select("run_id", "pages", "features",
                    F.when(F.col("reason").isNull(), F.lit("PASS")).otherwise(F.lit("FAIL"))
                    .alias("verdict"),
                    "reason"))


def run_manifest(gate: DataFrame, runs: DataFrame) -> DataFrame:
    """One manifest row per run that passed the gate."""
    passed = gate.filter(F.col("verdict") == "PASS").select("run_id", "features")
    return (runs.join(passed, "run_id")
            .select("run_id",
                    F.col("started_at").alias("ingest_timestamp_utc"),
                    F.col("features").alias("record_count"),
                    F.col("source_url").alias("source"),
                    F.col("scope").alias("states")))
