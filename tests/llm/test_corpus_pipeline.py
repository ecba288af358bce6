"""All stages of the corpus pipeline on a small made-up corpus whose extra columns have awkward names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_all_columns(spark, prose, tmp_path):
    passage = prose(30, 999)
    texts = {i: prose(80, i) for i in range(120)}
    texts |= {200: texts[3], 201: texts[5] + " more", 202: prose(40, 202) + " " + passage, 203: passage, 204: "#%19~ZQX" * 90, 205: None, 206: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    names = ["size", "turn", "found", "shard", "slot"]
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in names})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(None, passage), ("b", prose(30, 998)), ("c", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in rows}
    assert rows[0].asDict().keys() == {*docs.columns}
    assert not {200, 201, 203, 204} & kept.keys() and len(kept.keys() & set(range(120))) >= 100
    assert passage not in kept[202].text and kept[202].n_chars == len(kept[202].text)
    assert all(r.turn == f"turn {r.doc_id}" and r.found == f"found {r.doc_id}" and r.size == f"size {r.doc_id}" for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
