"""Scratch tables go when their block ends; kept ones belong to the block around it."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

from tessera.session import cut_lineage, passing_tables


def test_tables_last_as_long_as_their_block(spark):
    there = lambda files: all(Path(unquote(urlparse(f).path)).exists() for f in files)
    before = cut_lineage(spark.range(3)).inputFiles()
    with passing_tables(spark):
        with passing_tables(spark):
            inner = cut_lineage(spark.range(3)).inputFiles()
            kept = cut_lineage(spark.range(3), keep=True).inputFiles()
            last = cut_lineage(spark.range(3))
        assert inner and not there(inner)
        assert kept and there(kept)
        result = cut_lineage(spark.range(5), keep=True)
    assert not there(kept) and not there(last.inputFiles())
    assert there(before) and result.count() == 5
