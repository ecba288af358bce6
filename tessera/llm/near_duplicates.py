"""Near-duplicate documents through MinHash signatures made with darts.

Each distinct shingle of a text throws darts at hashed times, however often the text repeats it. A
coordinate of the signature catches each dart, and the earliest dart per coordinate is the
signature. The darts depend on the shingle alone, so two texts agree in a coordinate with a
probability equal to the share of distinct shingles that they have in common. Only darts up to a
time that is likely to fill all coordinates are thrown, whatever the text's length.

Bands of the signature are joined to find candidates. Equal texts are reduced to one first. In
each bucket, members are compared with one leader, which joins most copies. Then all members of
different classes that still share a bucket are compared, crowded buckets in slices, so that no
pair is left out. Signatures settle the clear cases, and an exact comparison of shingles the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.batches import parts
from tessera.llm.words import mix, shingles
from tessera.operators.graph import connected
from tessera.operators.skew import lookup
from tessera.session import cut_lineage, passing_tables

#: Bands and coordinates per band: at a similarity of 0.8, a pair shares a band with 0.9999.
BANDS, ROWS = 24, 5
SIZE = BANDS * ROWS
#: Estimates outside these bounds are over four standard deviations away from 0.8.
UNLIKE, ALIKE = 0.62, 0.94
#: Texts whose darts are thrown together.
BATCH = 1000
#: Members in a slice of a crowded bucket; two slices meet in a task.
SLICE = 500
SKETCH = [T.StructField("signature", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]


def throw(shingle: np.ndarray, owner: np.ndarray, n: int, until: np.ndarray) -> np.ndarray:
    """Signatures of ``n`` texts from the darts up to each text's time; all ones where none fell."""
    seed, time, end = mix(shingle), np.zeros(len(shingle)), until[owner]
    signature = np.full(n * SIZE, np.iinfo(np.uint64).max, np.uint64)
    while len(seed):
        seed = seed + np.uint64(0xE7037ED1A0B428DB)
        dart = mix(seed)
        time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
        open_ = time <= end
        seed, time, end, owner, dart = (x[open_] for x in (seed, time, end, owner, dart))
        # The upper half of a time's bits orders it; the lower half tells darts apart.
        mark = (time.view(np.uint64) & np.uint64(0xFFFFFFFF00000000)) | (dart & np.uint64(0xFFFFFFFF))
        slot = owner * SIZE + ((mix(dart + np.uint64(1)) & np.uint64(0xFFFFFFFF)) % np.uint64(SIZE)).astype(np.int64)
        np.minimum.at(signature, slot, mark)
    return signature.reshape(n, SIZE)


def signatures(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row of 32-bit coordinates for each text's (shingles, counts); texts without shingles give zeros."""
    out = np.zeros((len(parts), SIZE), np.uint32)
    open_ = [i for i, (s, _) in enumerate(parts) if len(s)]
    darts = SIZE * (np.log(SIZE) + 3)
    while open_:
        size = np.array([len(parts[i][0]) for i in open_])
        owner = np.repeat(np.arange(len(open_)), size)
        marks = throw(np.concatenate([parts[i][0] for i in open_]), owner, len(open_), darts / size)
        full = (marks != np.iinfo(np.uint64).max).all(axis=1)
        out[np.array(open_)[full]] = (mix(marks[full]) >> np.uint64(32)).astype(np.uint32)
        open_ = [i for i, f in zip(open_, full, strict=True) if not f]
        darts *= 2
    return out


def sketches_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with ``signature`` and band hashes in place of ``text``; no bands for a text without words.

    They come in small frames, so that a task holds few texts and signatures at a time.
    """
    some = (b.slice(at, BATCH) for b in batches for at in range(0, len(b), BATCH))
    for b in parts(some, "text"):
        found = [shingles(t) for t in b["text"].to_pylist()]
        rows = signatures(found)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
        for i in range(ROWS):
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, i::ROWS])
        has = np.array([len(s) > 0 for s, _ in found])
        ends = np.append(0, np.cumsum(has * BANDS)).astype(np.int32)
        made = {"signature": pa.array([r.tobytes() for r in rows], pa.binary()),
                "bands": pa.ListArray.from_arrays(ends, band[has].view(np.int64).ravel())}
        yield pa.RecordBatch.from_pydict({name: b[name] for name in b.schema.names if name != "text"} | made)


@F.pandas_udf(T.DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal coordinates."""
    return pd.Series([float((np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)).mean())
                      for x, y in zip(a, b, strict=True)], dtype=float)


@F.pandas_udf(T.DoubleType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared among all distinct shingles of two texts."""
    def one(x: str, y: str) -> float:
        p, q = shingles(x)[0], shingles(y)[0]
        both = len(np.intersect1d(p, q, assume_unique=True))
        return both / max(1, len(p) + len(q) - both)
    return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs(a, b)`` of a written table plus ``_a`` and ``_b``, the ``column`` of ``table(id, column)`` for each end."""
    total, out = pairs.count(), pairs
    for end, other in (("a", "b"), ("b", "a")):
        counts = pairs.groupBy(end).agg(F.count(F.lit(1)).alias("_n"))
        found = table.join(counts, table["id"] == counts[end]).select(end, F.col(column).alias(f"_{end}"), "_n")
        out = lookup(out, found, end, "_n", other, total).drop("_n")
    return out


def similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are at least ``least`` alike."""
    both = with_both(pairs, sketches, "signature")
    rated = cut_lineage(both.select("a", "b", agreement("_a", "_b").alias("about")).filter(F.col("about") >= least - 0.8 + UNLIKE))
    clear = F.col("about") >= max(ALIKE, least)
    read = with_both(rated.filter(~clear).select("a", "b"), texts, "text")
    return rated.filter(clear).select("a", "b").union(read.filter(overlap("_a", "_b") >= least).select("a", "b"))


def with_partners(signatures: np.ndarray, classes: np.ndarray, slices: np.ndarray, band: int, about: float) -> np.ndarray:
    """Which members of a bucket seem alike to one of another class with which they share no band before ``band``."""
    found = np.zeros(len(signatures), bool)
    one = slices.min() == slices.max()
    for i in range(len(signatures) - 1):
        other = i + 1 + np.flatnonzero((classes[i + 1:] != classes[i]) & (one | (slices[i + 1:] != slices[i])))
        same = signatures[other] == signatures[i]
        near = same.mean(axis=1) >= about
        near[near] = same[near].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
        found[other[near]] = True
        found[i] |= near.any()
    return found


def joining(parts: list[np.ndarray], classes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of texts at least ``least`` alike that join all classes which any such pair joins.

    Each text is compared with all of other classes. Those just reached come first: a text that
    links many is found early, and what it joins needs no more comparisons.
    """
    size = np.array([len(p) for p in parts])
    start = np.cumsum(size) - size
    codes = np.unique(np.concatenate(parts), return_inverse=True)[1]
    classes, open_, held = classes.copy(), np.ones(len(parts), bool), np.zeros(codes.max() + 1, bool)
    links, turn = [], list(range(len(parts)))
    while turn:
        i = turn.pop()
        if not open_[i]:
            continue
        open_[i] = False
        other = open_ & (classes != classes[i])
        if not other.any():
            continue
        own = codes[start[i]:start[i] + size[i]]
        held[own] = True
        both = np.add.reduceat(held[codes], start, dtype=np.int64)
        held[own] = False
        for j in np.flatnonzero(other & (both / (size + size[i] - both) >= least)):
            if classes[j] != classes[i]:
                links.append((i, int(j)))
                classes[classes == classes[j]] = classes[i]
            turn.append(int(j))
    return links


def all_other_links(crowded: DataFrame, labels: DataFrame, sketches: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` that join classes of ``labels(node, label)`` wherever two members of a bucket are alike.

    ``crowded(id, band, no, leader)`` holds the buckets, whose members were compared with the leader.
    """
    rows = (crowded.filter("id <> leader").join(labels, F.col("id") == F.col("node"), "left")
            .select("id", "band", "no", F.coalesce("label", "id").alias("class")))
    rows = cut_lineage(rows)
    mixed = cut_lineage(rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), (F.min("class") < F.max("class")).alias("mixed")))
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("id"), slices).cast("int")
    meets = F.transform(F.sequence(F.lit(0), slices - 1), lambda j: F.struct(F.least("slice", j).alias("low"), F.greatest("slice", j).alias("high")))
    dealt = (lookup(rows, mixed, "band", "n", "id").filter("mixed").withColumn("slice", own)
             .select("id", "class", "no", "slice", "band", F.explode(meets).alias("meet"))
             .select("id", "class", "no", "slice", F.xxhash64("band", "meet").alias("part")))
    about = least - 0.8 + UNLIKE

    def unlike_left_out(part: pd.DataFrame) -> pd.DataFrame:
        signature = np.frombuffer(b"".join(part["signature"]), np.uint32).reshape(-1, SIZE)
        found = with_partners(signature, pd.factorize(part["class"])[0], part["slice"].to_numpy(), part["no"].iloc[0], about)
        return part.loc[found, ["part", "id", "class"]]

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        found = joining([shingles(t)[0] for t in part["text"]], pd.factorize(part["class"])[0], least)
        ids = part["id"].to_numpy()
        return pd.DataFrame([sorted((ids[i], ids[j])) for i, j in found], columns=["a", "b"])

    def in_parts(frame: DataFrame, do: Callable[[pd.DataFrame], pd.DataFrame], columns: dict[str, str]) -> DataFrame:
        return frame.groupBy("part").applyInPandas(do, ", ".join(f"{name} {kind}" for name, kind in columns.items()))

    kind = dict(crowded.dtypes)["id"]
    near = cut_lineage(in_parts(dealt.join(sketches, "id"), unlike_left_out, {"part": "long", "id": kind, "class": kind}))
    return in_parts(near.join(texts, "id"), compared, {"a": kind, "b": kind}).distinct()


def classes_of_copies(made: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``key, n, links, class_id`` for each distinct text of ``made(id, key, signature, bands)``."""
    copies = cut_lineage(made.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    firsts = copies.select(F.col("first").alias("id"))
    filed = made.join(firsts, "id", "left_semi").select("id", F.posexplode("bands").alias("no", "band"))
    shared = cut_lineage(filed.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    crowded = cut_lineage(lookup(filed, shared, "band", "n", "id").filter("n > 1").select("id", "band", "no", "leader", "n"))
    # Only texts that share a bucket are compared; they are set apart once.
    compared = cut_lineage(crowded.select("id").distinct()).hint("merge")
    sketches = cut_lineage(made.select("id", "signature").join(compared, "id", "left_semi"))
    needed = cut_lineage(texts.join(compared, "id", "left_semi"))

    pairs = cut_lineage(crowded.filter("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())
    links = cut_lineage(similar(pairs, sketches, needed, least))
    edges = lambda of: of.select(F.col("a").alias("u"), F.col("b").alias("v"))
    with passing_tables(made.sparkSession):
        labels = cut_lineage(connected(edges(links)), keep=True)
    more = cut_lineage(all_other_links(crowded.filter("n > 2"), labels, sketches, needed, least))
    if not more.isEmpty():
        links = links.union(more)
        # Classes found so far are stars already, so only the new links need passes.
        with passing_tables(made.sparkSession):
            labels = cut_lineage(connected(edges(more).union(labels)), keep=True)

    degree = links.select(F.col("a").alias("first")).union(links.select("b")).groupBy("first").agg(F.count(F.lit(1)).alias("links"))
    classes = copies.join(degree, "first", "left").join(labels.withColumnRenamed("node", "first"), "first", "left")
    return classes.select("key", "n", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("label", "first").alias("class_id"))


def near_duplicate_classes(docs: DataFrame, id: str, text: str, least: float = 0.8) -> DataFrame:
    """``id, class_id, links``: for each document, the smallest id of its class.

    Documents of a class are linked by pairs of texts that share at least ``least`` of their
    distinct runs of five words. ``links`` counts the pairs found for a document's text. Equal
    texts are one class, also without words; a document with a null text is its own.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    key = F.struct(F.xxhash64("text"), F.crc32("text"), F.length("text"))
    keyed = texts.filter(F.col("text").isNotNull()).select("id", F.xxhash64(key).alias("key"), "text")
    made = cut_lineage(keyed.mapInArrow(sketches_of, T.StructType([*keyed.schema.fields[:2], *SKETCH])))
    with passing_tables(docs.sparkSession):
        classes = cut_lineage(classes_of_copies(made, texts, least), keep=True)
    found = lookup(made.select("id", "key"), classes, "key", "n", "id").select("id", "class_id", "links")
    alone = texts.filter(F.col("text").isNull()).select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return found.union(alone).withColumnRenamed("id", id)
