"""Benchmark passages in training texts, found through an FM-index per block of documents.

Benchmark items are cut into phrases of ten consecutive words (a shorter item is one phrase).
Each block of documents is indexed, all phrases are searched in the index backwards, and their
occurrences are merged into spans to remove. Words that no phrase holds end a sequence in the
index, and sequences shorter than the shortest phrase are left out, since no phrase fits there.

Phrases are sent to the tasks in sets of bounded size, so a benchmark of any size works.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.fm_index import FMIndex
from tessera.llm.words import words

#: Words in a phrase.
WINDOW = 10
#: Words of benchmark items that are sent to the tasks at a time.
SET = 1_000_000
#: Words of documents in one index, as far as a single document is not longer.
BLOCK = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = ("n_words long, spans array<struct<start:int,end:int>>, cuts array<struct<start:int,end:int>>, "
         "items array<string>")


def phrase_sets(items: DataFrame, id: str, text: str) -> Iterator[dict]:
    """Sets of phrases: a word list, and per phrase length its distinct phrases with their items."""
    def built(some: list[tuple[str, list[bytes]]]) -> dict:
        number = {w: i for i, w in enumerate(sorted({w for _, ws in some for w in ws}), 1)}
        holders: dict[tuple, set] = {}
        for item, ws in some:
            n = [number[w] for w in ws]
            for i in range(max(1, len(n) - WINDOW + 1)):
                holders.setdefault(tuple(n[i:i + WINDOW]), set()).add(item)
        lengths = sorted({len(p) for p in holders})
        groups = [[p for p in holders if len(p) == m] for m in lengths]
        return {"number": number, "least": min(lengths),
                "groups": [(np.array(g), [sorted(holders[p]) for p in g]) for g in groups]}

    some, size = [], 0
    for row in items.select(F.coalesce(F.col(id).cast("string"), F.lit("")), text).toLocalIterator():
        found = words(row[1])
        if found:
            some.append((row[0], found))
            size += len(found)
        if size >= SET:
            yield built(some)
            some, size = [], 0
    if some:
        yield built(some)


def search_block(numbers: list[np.ndarray], phrases: dict) -> tuple[list[np.ndarray], list[set]]:
    """Which words of each document are hit, and the items it holds."""
    sizes = np.array([len(n) + 1 for n in numbers])
    starts = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum(), np.int64)
    for at, n in zip(starts, numbers, strict=True):
        text[at:at + len(n)] = n
    edge = np.diff(np.concatenate([[0], (text > 0).astype(np.int8), [0]]))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long = end - begin >= phrases["least"]
    begin, size = begin[long], (end - begin)[long] + 1
    # The kept sequences, each with the separator behind it, and where they come from.
    source = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
    depth, items = np.zeros(len(text) + 1, np.int64), [set() for _ in numbers]
    if len(source):
        index = FMIndex(text[source])
        for group, holders in phrases["groups"]:
            phrase, place = index.find(group)
            at = source[place]
            np.add.at(depth, at, 1)
            np.add.at(depth, at + group.shape[1], -1)
            document = np.searchsorted(starts, at, side="right") - 1
            for pair in np.unique(document * len(group) + phrase).tolist():
                items[pair // len(group)].update(holders[pair % len(group)])
    hit = np.cumsum(depth) > 0
    return [hit[at:at + len(n)] for at, n in zip(starts, numbers, strict=True)], items


def runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True))


def searcher(spark, phrases: dict):
    shared = spark.sparkContext.broadcast(phrases)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        known, out, block, size = shared.value["number"], [], [], 0
        texts = texts.tolist()
        for at, text in enumerate(texts):
            found = words(text)
            block.append(np.fromiter((known.get(w, 0) for w in found), np.int64, len(found)))
            size += len(found)
            if size >= BLOCK or at == len(texts) - 1:
                first = at + 1 - len(block)
                for n, (hit, items) in enumerate(zip(*search_block(block, shared.value), strict=True)):
                    spans, cuts = runs(hit), []
                    if spans:
                        places = [m.span() for m in WORD.finditer(texts[first + n])]
                        cuts = [(places[a][0], places[b - 1][1]) for a, b in spans]
                    out.append((len(hit), spans, cuts, sorted(items)))
                block, size = [], 0
        return pd.DataFrame(out, columns=["n_words", "spans", "cuts", "items"])

    return search


def merged(spans: Column) -> Column:
    """Overlapping or touching ``(start, end)`` spans joined, in order."""
    def join(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        wider = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when(last["end"] >= s["start"], wider).otherwise(
            F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), join)


def contamination(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """``docs`` plus ``found``: ``n_words``, hit word ``spans``, the same as code point ``cuts``, and ``items``.

    ``items`` holds the ids, as sorted strings, of benchmark items of which a phrase occurs; a null
    id counts as an empty one. A null text has no words. Without benchmark words, nothing is hit.
    """
    sets = [searcher(docs.sparkSession, p)(text) for p in phrase_sets(items, item_id, item_text)]
    if not sets:
        sets = [searcher(docs.sparkSession, {"number": {}, "least": 1, "groups": []})(text)]
    if len(sets) == 1:
        return docs.withColumn("found", sets[0])
    parts = docs.withColumns({f"_set{i}": s for i, s in enumerate(sets)})
    all_of = lambda field: F.concat(*(F.col(f"_set{i}.{field}") for i in range(len(sets))))
    found = F.struct(F.col("_set0.n_words"), merged(all_of("spans")).alias("spans"), merged(all_of("cuts")).alias("cuts"),
                     F.array_sort(F.array_distinct(all_of("items"))).alias("items"))
    return parts.withColumn("found", found).select(*docs.columns, "found")


def without_spans(text: str, cuts: Column) -> Column:
    """``text`` without the given code point spans, which must be in order and apart."""
    state = F.aggregate(cuts, F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")), lambda s, c: F.struct(
        F.concat(s["kept"], F.substring(text, s["at"] + 1, c["start"] - s["at"])).alias("kept"), c["end"].alias("at")))
    return F.when(F.size(cuts) > 0, F.concat(state["kept"], F.substring(text, state["at"] + 1, F.length(text)))).otherwise(F.col(text))
