"""Phrases whose words occur together more often than apart, per language.

Phrases are counted word by word: a phrase can only occur often if both phrases of one word less
inside it do. So tasks count only such phrases of their own texts, and Spark adds the counts up.
Which phrases are frequent is known to the tasks from a table of bits of fixed size, one bit
for all phrases of the same hash. It may let rare phrases pass, but stops no frequent one.

A phrase is judged by cutting it in two: the counts of frequent phrases are read once in the
order of the first parts and once in the order of the last parts, and merged in step with the
cuts sorted the same way, so no lookup table is ever held in memory. The same cuts tell each
phrase how often it is part of a longer one.

Letters A-Z count as small ones. Words are parted by spaces and tabs; punctuation and line
breaks end a phrase. Null texts have no words, and a null language is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.batches import parts
from tessera.llm.words import mix
from tessera.session import cut_lineage

BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes(b + 32 if 65 <= b <= 90 else 10 if b in BREAKS else 32 if b == 9 else b for b in range(256))
TOKEN = re.compile(rb"[^ \n]+|\n")
#: Bits that tell which phrases are frequent; a multiple of the bits in a row of Spark's bitmaps.
BITS, ROW = 1 << 26, 1 << 15


def phrase_counter(size: int, frequent: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts ``language, phrase, slot, n`` of batches of ``language, text``, for phrases of ``size`` words.

    ``slot`` is the place of the phrase's bit, and ``frequent`` holds the bits of phrases of one
    word less. Among single words, an empty phrase without a slot stands for all of them.
    """
    def counted(language: str, texts: list[str | None]) -> tuple[pa.Array, pa.Array, np.ndarray]:
        data = "\n".join(t or "" for t in texts).encode().translate(FOLD)
        number = {b"\n": 0}
        ids = np.array([number.setdefault(w, len(number)) for w in TOKEN.findall(data)], np.int64)
        words = pa.array(list(number), pa.binary()).cast(pa.string())
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
        # Phrases of one more word each time; ``at`` is where they begin, ``slot`` where their bits are.
        at = np.flatnonzero(ids)
        state = mix(hashes[ids[at]] + np.uint64(xxhash.xxh3_64_intdigest(language)))
        for i in range(1, size):
            known = np.zeros(len(ids) + 1, bool)
            slot = (state % np.uint64(BITS)).astype(np.int64)
            known[at] = frequent.value[slot >> 3] >> (slot & 7) & 1 if i == size - 1 else True
            longer = known[at] & known[at + 1]
            at, state = at[longer], state[longer]
            state = mix(state * np.uint64(31) + hashes[ids[at + i]])
        code = np.zeros(len(at), np.int64)
        for i in range(size):
            if i > 1:  # keeps the numbers small
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(number) + ids[at + i]
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        phrase = pc.binary_join_element_wise(*(words.take(pa.array(ids[at[first] + i])) for i in range(size)), " ")
        slot = pa.array((state[first] % np.uint64(BITS)).astype(np.int64))
        if size > 1:
            return phrase, slot, n
        return pa.concat_arrays([phrase, pa.array([""])]), pa.concat_arrays([slot, pa.nulls(1, pa.int64())]), np.append(n, len(at))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, "text"):
            for language in b["language"].unique():
                texts = b["text"].filter(pc.equal(b["language"], language)).to_pylist()
                phrase, slot, n = counted(language.as_py(), texts)
                yield pa.RecordBatch.from_arrays([pa.repeat(language, len(n)), phrase, slot, pa.array(n, pa.int64())],
                                                 names=["language", "phrase", "slot", "n"])

    return run


def frequent_bits(counts: DataFrame) -> np.ndarray:
    """The bits of the phrases in ``counts``, in a table of ``BITS`` bits."""
    place = F.col("slot") + 1
    rows = (counts.filter("slot IS NOT NULL").groupBy(F.bitmap_bucket_number(place).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((BITS // ROW, ROW // 8), np.uint8)
    for r in rows:
        bits[r["row"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame, text: str, language: str, longest: int, least: int) -> DataFrame:
    """``language, phrase, words, n`` for phrases of up to ``longest`` words that occur ``least`` times.

    A row with an empty phrase holds the number of all words of the language.
    """
    rows = docs.select(F.coalesce(language, F.lit("und")).alias("language"), F.col(text).alias("text"))
    levels, frequent = [], None
    for size in range(1, longest + 1):
        counts = rows.mapInArrow(phrase_counter(size, frequent), "language string, phrase string, slot long, n long")
        levels.append(cut_lineage(counts.groupBy("language", "phrase").agg(F.max("slot").alias("slot"), F.sum("n").alias("n"))
                                  .filter((F.col("n") >= least) | (F.col("phrase") == ""))))
        if size < longest:
            frequent = docs.sparkSession.sparkContext.broadcast(frequent_bits(levels[-1]))
    return reduce(DataFrame.union, (c.select("language", "phrase", F.when(F.col("phrase") == "", 0).otherwise(size).alias("words"), "n")
                                    for size, c in enumerate(levels, 1)))


def collocations(docs: DataFrame, text: str, language: str, longest: int = 3, least: int = 10,
                 inside: int = 50, top: int = 2000) -> DataFrame:
    """``language, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r`` occurrences, scores the whole
    part of ``1000000 * a * a / (l * r)``; its lowest-scoring cut counts, the first of equals. It is
    left out where at least ``inside`` percent of its occurrences lie in one longer phrase. ``n``
    is the number of all words of the language. Equal scores are ordered by ``a``, then by phrase.
    """
    counts = phrase_counts(docs, text, language, longest, least)
    cuts = (counts.filter("words > 1").withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring_index(phrase, ' ', k - words)")))
    part = lambda name, n: counts.select("language", F.col("phrase").alias(name), F.col("n").alias(n)).hint("merge")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    judged = (cuts.join(part("head", "l"), ["language", "head"]).join(part("tail", "r"), ["language", "tail"])
              .groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase occurs in no longer phrase more often than in those of one more word.
    longer = (cuts.filter("k = words - 1 AND k > 1").select("language", F.col("head").alias("phrase"), "a")
              .union(cuts.filter("k = 1 AND words > 2").select("language", "tail", "a"))
              .groupBy("language", "phrase").agg(F.max("a").alias("_longer")))
    kept = (judged.join(longer.hint("merge"), ["language", "phrase"], "left")
            .filter(F.coalesce(F.col("_longer") * 100 < F.col("a") * inside, F.lit(True))))
    order = Window.partitionBy("language").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    total = counts.filter("words = 0").select("language", "n")  # one row per language
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(F.broadcast(total), "language")
            .select("language", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
