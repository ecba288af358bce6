"""Quality of documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of runs of characters, or of words. Its counts
are a partitioned table that grows with the trusted texts and is never gathered. Documents are
dealt into blocks of bounded size by hash. A block asks the table once for each distinct run that
it holds, by a join, so a run that is frequent everywhere costs one row per block, and works out
the probabilities of its texts from the answers.

A document is kept when its perplexity is no further from the usual than that of nearly all
trusted documents of its language, measured by quantiles. There are two models, each of half of
the trusted documents, and every document is read by the one that has not learned from it. So
the bounds hold for new documents, and trusted ones are judged like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.functions.batches import parts
from tessera.session import cut_lineage

#: For each kind of token, how many the longest runs have, and the base in which a run's tokens are
#: the digits of its key. Characters are bytes of UTF-8, so their keys are exact; words are hashes.
UNITS = {"characters": (5, 256), "words": (2, 0x9E3779B97F4A7C15)}
#: Values that no character has, before and after each text.
BEGIN, END = 255, 254
#: Bytes of text in a block, about, and bytes of it whose runs are worked out at a time.
BLOCK, PART = 96_000_000, 1_000_000
#: Trusted documents up to which their ids are broadcast; beyond, texts are shuffled to meet them.
BROADCAST_IDS = 2_000_000
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
#: What the table of counts holds for a run: how often it occurs, and what follows it: all
#: occurrences, and how many different tokens follow once, twice, and more often.
COUNTS = ["n", "total", "once", "twice", "more"]


class Runs:
    """The distinct longest runs of some texts, one ending at each token and at each text's end.

    ``run[k]`` are the keys of the last ``k + 1`` tokens of each, and ``before[k]`` of the ``k`` tokens
    before its last. ``n`` counts each run, ``where`` finds the run of every token, and ``size`` is the
    number of tokens of each text. Keys also depend on the model that a text belongs to.
    """

    def __init__(self, texts: list[str | None], models: np.ndarray, unit: str) -> None:
        order, base = UNITS[unit]
        kind = np.uint8 if unit == "characters" else np.uint64
        begin, end = np.full(order - 1, BEGIN, kind), np.array([END], kind)
        pieces = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            pieces += [begin, np.frombuffer(raw, kind) if unit == "characters" else
                       np.array([xxhash.xxh3_64_intdigest(w) for w in WORD.findall(raw)], kind), end]
        tokens = np.concatenate(pieces)
        self.size = np.array([len(p) + 1 for p in pieces[1::3]])
        model = np.repeat(models.astype(np.uint64), self.size)
        at = np.arange(len(model)) + np.repeat(np.arange(1, len(texts) + 1) * (order - 1), self.size)

        # The longest runs end at every token; the oldest token is the highest digit.
        ends = len(tokens) - order + 1
        longest = tokens[:ends].astype(np.uint64)
        for j in range(1, order):
            longest *= np.uint64(base)
            longest += tokens[j:ends + j]
        longest = longest[at - (order - 1)] + (model << np.uint64(40))
        # Sorted, equal runs are neighbours, and places of similar ones in a table of counts are near each other.
        place = places_in_order(longest, 41 if unit == "characters" else 64)
        longest = longest[place]
        first = np.append(True, longest[1:] != longest[:-1])
        self.where = np.empty(len(place), np.int64)
        self.where[place] = np.cumsum(first) - 1
        self.n = np.diff(np.append(np.flatnonzero(first), len(place)))
        at, model = at[place[first]], model[place[first]]  # any occurrence serves
        self.model = model.astype(np.int64)
        run = before = np.zeros(len(at), np.uint64)
        self.run, self.before = [], []
        for k in range(order):
            token = tokens[at - k].astype(np.uint64)
            run = run + token * np.uint64(pow(base, k, 2**64))
            if k:
                before = before + token * np.uint64(pow(base, k - 1, 2**64))
            self.run.append((run + ((model + np.uint64(2 * k + 2)) << np.uint64(56))).view(np.int64))
            self.before.append((before + ((model + np.uint64(2 * k)) << np.uint64(56))).view(np.int64))


def places_in_order(keys: np.ndarray, bits: int) -> np.ndarray:
    """The places of ``keys``, each below ``2**bits``, from the smallest key to the largest.

    Where a key leaves room for its place, both are sorted as one number, which is several times faster.
    """
    room = 64 - bits
    if not room or len(keys) > 2**room:
        return np.argsort(keys)
    both = np.sort(keys << np.uint64(room) | np.arange(len(keys), dtype=np.uint64))
    return (both & np.uint64(2**room - 1)).astype(np.int64)


def learn(trusted: DataFrame, unit: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Counts of ``trusted(text, half)`` by run, the discounts of each model and length, and the models' vocabularies.

    The longest runs count their occurrences, and shorter ones the different tokens before them.
    The discounts for runs counted once, twice, and more often follow from how many runs have
    counts of one to four.
    """
    order, _ = UNITS[unit]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, "text", PART):
            found = Runs(b["text"].to_pylist(), b["half"].to_numpy(), unit)
            keys = {f"{name}{k}": keys[k] for k in range(order) for name, keys in (("run", found.run), ("before", found.before))}
            yield pa.RecordBatch.from_pydict({"model": found.model, "n": found.n} | keys)

    fields = ", ".join(f"run{k} long, before{k} long" for k in range(order))
    seen = trusted.select("text", "half").mapInArrow(count, f"model long, n long, {fields}")
    counted, n, tables = F.sum("n"), F.col("n"), []
    discounts, vocabulary = np.zeros((2, order, 4)), np.ones(2)
    for k in reversed(range(order)):
        rest = ["model", f"before{k}", *(f"{c}{j}" for j in range(k) for c in ("run", "before"))]
        seen = seen.groupBy(f"run{k}").agg(counted.alias("n"), *(F.first(c).alias(c) for c in rest))
        seen, counted = cut_lineage(seen), F.count("*")
        tables.append(seen.select(F.col(f"run{k}").alias("run"), "n", *(F.lit(0).cast("long").alias(c) for c in COUNTS[1:])))
        tables.append(seen.groupBy(F.col(f"before{k}").alias("run")).agg(
            F.lit(0).cast("long").alias("n"), F.sum("n").alias("total"),
            F.count_if(n == 1).alias("once"), F.count_if(n == 2).alias("twice"), F.count_if(n > 2).alias("more")))
        for model, size, *few in seen.groupBy("model").agg(F.count("*"), *(F.count_if(n == i) for i in (1, 2, 3, 4))).collect():
            n1, n2, n3, n4 = (max(1, i) for i in few)
            y = n1 / (n1 + 2 * n2)
            discounts[model, k] = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])
            vocabulary[model] = size + 1  # the last length is a single token; one more stands for unknown ones
    counts = tables[0]
    for table in tables[1:]:
        counts = counts.unionByName(table)
    return counts.groupBy("run").agg(*(F.sum(c).alias(c) for c in COUNTS)), discounts, vocabulary


def runs_of(batches: Iterable[pa.RecordBatch], unit: str) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """The runs of ``text`` and the model that reads it, for about ``PART`` bytes at a time."""
    for b in parts(batches, "text", PART):
        yield b, Runs(b["text"].to_pylist(), 1 - b["half"].to_numpy(), unit)


def distinct_runs(batches: Iterable[pa.RecordBatch], unit: str) -> np.ndarray:
    """All keys, in order, that the probabilities of these texts depend on."""
    keys, known, fresh, size = np.empty(0, np.int64), pd.Index([], np.int64), [], 0
    for _, found in runs_of(batches, unit):
        # A longest run that was met before brings no shorter ones.
        new = known.get_indexer(found.run[-1]) < 0
        fresh += [k[new] for k in (*found.run, *found.before)]
        size += int(new.sum())
        if size > len(keys) // 8:
            keys, fresh, size = pd.unique(np.concatenate([keys, *fresh])), [], 0
            known = pd.Index(keys)
    return np.unique(np.concatenate([keys, *fresh]))


def score(docs: DataFrame, trusted: DataFrame, unit: str = "characters") -> DataFrame:
    """``docs(text, half, ...)`` without the text, plus ``perplexity`` per token. Null counts as empty.

    ``trusted(text, half)`` trains two models, of texts with ``half`` 0 and 1. A document is read
    by the model of the other half. With ``words`` the model also sees whether words follow each other
    as in trusted texts, but most runs are rare then, so blocks ask for many more of them.
    """
    counts, discounts, vocabulary = learn(trusted, unit)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.withColumn("_block", F.pmod(F.xxhash64(*docs.columns), F.lit(size // BLOCK + 1)))
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def ask(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = distinct_runs(batches, unit)
        yield pa.RecordBatch.from_pydict({"_block": np.full(len(asked), key[0].as_py(), np.int64), "run": asked})

    def read(block: pa.Table, answers: pa.Table) -> pa.Table:
        known = answers["run"].to_numpy()
        order = np.argsort(known)
        known = np.append(known[order], 0)
        # One more row of zeros stands for runs that the model has not seen.
        n, total, *follow = (np.append(answers[c].to_numpy()[order], 0) for c in COUNTS)

        def find(keys: np.ndarray) -> np.ndarray:
            at = np.searchsorted(known[:-1], keys)
            return np.where(known[at] == keys, at, len(known) - 1)

        done = []
        for b, found in runs_of(block.to_batches(), unit):
            p = 1 / vocabulary[found.model]
            for k, (run, before) in enumerate(zip(found.run, found.before, strict=True)):
                at, context = find(run), find(before)
                free = sum(discounts[found.model, k, i + 1] * f[context] for i, f in enumerate(follow))
                own = n[at] - discounts[found.model, k, np.minimum(n[at], 3)]
                p = np.where(total[context] > 0, (own + free * p) / np.maximum(total[context], 1), p)
            mean = np.add.reduceat(np.log(p)[found.where], np.cumsum(found.size) - found.size) / found.size
            done.append(pa.table([*(b[f.name] for f in kept), pa.array(np.exp(-mean))], names=[*(f.name for f in kept), "perplexity"]))
        return pa.concat_tables(done)

    asked = blocks.groupBy("_block").applyInArrow(ask, "_block long, run long")
    answers = asked.join(counts, "run").select("_block", "run", *COUNTS)
    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
        read, StructType([*kept, StructField("perplexity", DoubleType())]))


def judge_quality(docs: DataFrame, id: str, text: str, language: str, trusted_ids: DataFrame,
                  tail: float = 0.001, room: float = 1.5, unit: str = "characters") -> DataFrame:
    """``id, language, perplexity, deviation, low, high, keep`` for every document.

    ``trusted_ids(id)`` names the documents to learn from; a hash of the id deals all documents into
    halves. Rows that repeat an id are judged one by one. A null language counts as an empty one, and
    comes back as such. ``unit`` names the tokens of the model, see ``UNITS``. A document's deviation is the distance
    of its log perplexity from the median of its language, times the square root of its length,
    as short texts vary more. It is kept between ``room`` times the ``tail`` and ``1 - tail``
    quantiles of trusted documents of its language (of all, where it has none). Without trusted
    texts all are kept.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(language, F.lit("")).alias("language"))
    rows = (rows.withColumn("half", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int"))
            .withColumn("size", F.sqrt(F.coalesce(F.length("text"), F.lit(0)) + 1.0)))
    good = trusted_ids.select("id").distinct()
    few = good.hint("broadcast" if good.count() <= BROADCAST_IDS else "merge")
    scored = cut_lineage(score(rows, rows.select("id", "text", "half").join(few, "id", "left_semi"), unit))
    trusted = scored.join(good, "id", "left_semi")

    def measured(frame: DataFrame, column: Column, at: list[float], name: str) -> DataFrame:
        """``frame`` with quantiles of trusted documents of the same language, or of all."""
        bounds = F.percentile_approx(column, at, 10_000)
        return (frame.crossJoin(F.broadcast(trusted.agg(bounds.alias("_all"))))
                .join(F.broadcast(trusted.groupBy("language").agg(bounds.alias("_own"))), "language", "left")
                .withColumn(name, F.coalesce("_own", "_all")).drop("_own", "_all"))

    off = (F.log("perplexity") - F.get("middle", F.lit(0))) * F.col("size")
    scored = measured(scored, F.log("perplexity"), [0.5], "middle").withColumn("deviation", off)
    trusted = scored.join(good, "id", "left_semi")
    judged = measured(scored, F.col("deviation"), [tail, 1 - tail], "bounds")
    low, high = (F.get("bounds", F.lit(i)) * room for i in (0, 1))
    keep = F.coalesce(F.col("deviation").between(low, high), F.lit(True))
    return judged.select(F.col("id").alias(id), F.col("language").alias(language), "perplexity", "deviation",
                         low.alias("low"), high.alias("high"), keep.alias("keep"))
