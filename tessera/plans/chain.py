"""The snapshot chain: raw landed pages to graded rows, assembled lazily.

``SnapshotChain`` wires the operators together once per job so each query or pipeline
asks for the layer it needs. Each property is a lazy DataFrame; nothing runs until an
action, and Catalyst sees the whole plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import grading
from tessera.sources import pages as pg
from tessera.sources.envelope import parse_pages, with_envelope_status
from tessera.session import cut_lineage
from tessera.sources.tables import read_table
from tessera.spec import SPEC, ProductSpec


def job_clock() -> dt.datetime:
    """One clock value per job, in UTC."""
    return dt.datetime.now(dt.timezone.utc)


class SnapshotChain:
    """Lazy layers of the snapshot pipeline over one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str, spec: ProductSpec = SPEC,
                 clock: dt.datetime | None = None, pages: DataFrame | None = None,
                 spread_by: tuple[str, ...] = (), extras: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.clock = clock or job_clock()
        self._pages = pages
        # Columns that small inputs are hashed on before parsing (see envelope.spread).
        self.spread_by = spread_by
        # Further fields that the parser returns with each element (see envelope.EXTRAS).
        self.extras = extras

    # raw inputs
    @cached_property
    def source_pages(self) -> DataFrame:
        if self._pages is not None:
            return self._pages
        return read_table(self.spark, self.root, "source_pages")

    @cached_property
    def ingest_runs(self) -> DataFrame:
        return read_table(self.spark, self.root, "ingest_runs")

    # bronze
    @cached_property
    def landed(self) -> DataFrame:
        return pg.landed_pages(self.source_pages)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_pages(self.landed, self.spread_by, self.extras)

    @cached_property
    def envelopes(self) -> DataFrame:
        """Status and feature count of each landed page, without the feature structs."""
        return with_envelope_status(self.landed.select("run_id", "page_no", "body"), self.spread_by).select(
            "run_id", "page_no", "parse_status", "feature_count")

    @cached_property
    def gate(self) -> DataFrame:
        """Verdict per attempted run, materialised once (one small row per run).

        Many layers read the run list; materialising it keeps every one of them from
        repeating the parse of all pages that the verdicts come from.
        """
        return cut_lineage(pg.run_gate(self.envelopes, self.ingest_runs))

    @cached_property
    def manifest(self) -> DataFrame:
        return pg.run_manifest(self.gate, self.ingest_runs)

    def restricted(self, run_ids: list[str]) -> "SnapshotChain":
        """The same chain over the given runs only.

        The run filter sits on the raw page scan, below the parser, so Parquet skips other
        runs' data (row-group statistics, or partition pruning for tables laid out by run).
        """
        pages = self.source_pages.filter(F.col("run_id").isin(*run_ids))
        chain = SnapshotChain(self.spark, self.root, self.spec, self.clock, pages=pages, extras=self.extras)
        chain.__dict__["ingest_runs"] = self.ingest_runs.filter(F.col("run_id").isin(*run_ids))
        return chain

    def newest_successful(self, n: int = 1, probe: int = 4) -> list[tuple[str, int]]:
        """The ``n`` newest successful runs as ``(run_id, record_count)``, newest first.

        Attempted runs (one row each, a small table) are probed newest first in growing
        groups; each probe gates only that group's pages, so finding the latest run reads
        the newest runs rather than the whole history.
        """
        run_ids = sorted((r[0] for r in self.ingest_runs.select("run_id").distinct().collect()
                          if r[0] is not None), reverse=True)
        found: list[tuple[str, int]] = []
        i = 0
        while i < len(run_ids) and len(found) < n:
            group = run_ids[i:i + probe]
            rows = (self.restricted(group).gate.filter(F.col("verdict") == "PASS")
                    .select("run_id", "features").collect())
            found += sorted(((r[0], r[1]) for r in rows), reverse=True)
            i += probe
            probe *= 2
        return found[:n]

    @cached_property
    def latest_run_id(self) -> str:
        found = self.newest_successful(1)
        if not found:
            raise RuntimeError("no successful run")
        return found[0][0]

    @cached_property
    def latest_chain(self) -> "SnapshotChain":
        """The chain restricted to the latest successful run."""
        return self.restricted([self.latest_run_id])

    @cached_property
    def latest(self) -> DataFrame:
        """One row (run_id, record_count) for the latest successful run; fails when none succeeded."""
        return self.latest_chain.manifest.select("run_id", "record_count")

    @cached_property
    def successful(self) -> DataFrame:
        return feat.successful_runs(self.gate)

    # flat rows
    @cached_property
    def elements(self) -> DataFrame:
        return feat.feature_elements(self.parsed, self.gate)

    @cached_property
    def in_scope(self) -> DataFrame:
        return feat.scope_filter(self.elements, self.spec)

    @cached_property
    def graded(self) -> DataFrame:
        return grading.graded(self.in_scope, self.spec)

    def of_latest(self, df: DataFrame, run_col: str = "run_id") -> DataFrame:
        """Rows of ``df`` that belong to the latest successful run."""
        return df.filter(F.col(run_col) == F.lit(self.latest_run_id))

    def silver(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return grading.silver_rows(self.graded, self.clock, self.spec, keep)

    def quarantine(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return grading.quarantine_rows(self.graded, self.clock, self.spec, keep)

    def valid(self) -> DataFrame:
        return grading.valid_rows(self.graded, self.spec)
