"""Tokens of two tokenizers over the same texts, aligned by the bytes they cover.

Every token ends at some byte of its text. The places where tokens of both kinds end are found
by intersecting the two sets of ends; they cut the text into groups, each with the tokens of
both kinds that spell the same bytes. Within a group, tokens that overlap are linked.

How often two ids are linked in the whole corpus tells which ids correspond. Those counts are a
distributed table; only its most frequent pairs, at most ``1 / SHARE``, are broadcast.

Both tokenizers read a text with a space before it. A text that is null or empty, or that one
of them doesn't spell exactly, has no tokens.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField
from tokenizers import Tokenizer

from tessera.llm.batches import with_column
from tessera.llm.pieces import Pieces, Spelling, ranges
from tessera.session import cut_lineage

#: How such tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of this length is too much for the faster of two libraries.
LONG = 100_000
#: Pairs that make up more than this share of all documents' pairs are looked up without a shuffle.
SHARE = 1e-5
ALIGNED = ("struct<n_left:int, n_right:int, n_groups:int, groups:string, "
           "links:array<struct<left:int, right:int, n:int>>>")


class ByteLevel:
    """A byte-level BPE tokenizer, read from its JSON file. Special tokens count as plain text."""

    def __init__(self, file: str):
        self.json = Path(file).read_text(encoding="utf-8")
        model = json.loads(self.json)["model"]
        ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if ids != sorted(ids):
            raise ValueError(f"{file}: ids must follow the order of merges")
        # Printable bytes stand for themselves in the vocabulary, the others for letters from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        read = {i: bytes(byte[c] for c in t) for t, i in model["vocab"].items() if all(c in byte for c in t)}
        special = {t["id"] for t in json.loads(self.json)["added_tokens"]}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={b: i for i, b in read.items() if i not in special})
        self.spelling = Spelling([read.get(i, b"") for i in range(max(read) + 1)])

    @cached_property
    def slow(self) -> Tokenizer:
        made = Tokenizer.from_str(self.json)
        made.encode_special_tokens = True
        return made

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin, with the end of the last."""
        def ids(text: str) -> list[int]:
            if len(text) > LONG and re.search(rf"\s{{{LONG}}}", text):
                return self.slow.encode(text, add_special_tokens=False).ids
            return self.fast.encode_ordinary(text)

        found = [np.array(ids(" " + t) if t else [], np.int64) for t in texts]
        return np.concatenate([np.empty(0, np.int64), *found]), np.cumsum([0, *map(len, found)])


def shared_ends(left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """How many left and how many right tokens lie before each byte where both kinds end."""
    at_left, at_right = (dict(zip(ends.tolist(), count(1), strict=False)) for ends in (left, right))
    both = sorted(at_left.keys() & at_right.keys())
    return [at_left[e] for e in both], [at_right[e] for e in both]


def overlaps(left: np.ndarray, right: np.ndarray, cut_left: np.ndarray, cut_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that overlap, given the ends of all tokens and the cuts between groups.

    A group of m and n tokens has m + n - 1 links: from one end on, each link moves to the next
    token on the side whose token ends first.
    """
    m, n = np.diff(cut_left, prepend=0), np.diff(cut_right, prepend=0)
    links = m + n - 1
    group, step = np.repeat(np.arange(len(m)), links), ranges(np.zeros(len(m), np.int64), links)
    a = (cut_left - m)[group] + np.minimum(step, m[group] - 1)
    b = (cut_right - n)[group] + np.minimum(step, n[group] - 1)
    begin = np.cumsum(links) - links
    for g in np.flatnonzero((m > 1) & (n > 1)).tolist():
        i, j = cut_left[g] - m[g], cut_right[g] - n[g]
        for k in range(begin[g], begin[g] + links[g]):
            a[k], b[k] = i, j
            if left[i] < right[j]:
                i += 1
            else:
                j += 1
    return a, b


def align(docs: DataFrame, text: str, left_file: str, right_file: str, into: str = "aligned") -> DataFrame:
    """``docs`` plus ``aligned``: numbers of tokens and groups, the groups, and distinct links with their counts.

    Groups are written as ``1,2|7;3|8,9``: left ids, then right ids, in the order of the text.
    ``left_file`` is the JSON file of a byte-level BPE tokenizer, ``right_file`` a SentencePiece
    model. A column named like ``into`` is replaced.
    """
    models = docs.sparkSession.sparkContext.broadcast((ByteLevel(left_file), Pieces(right_file)))

    def aligned(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        coded = [(m.spelling, *m.encode(rows)) for m in models.value]
        made = []
        for i, t in enumerate(rows):
            (a, b) = ((spelling, ids[ends[i]:ends[i + 1]]) for spelling, ids, ends in coded)
            exact = bool(t) and all(s.join(ids) == b" " + t.encode() for s, ids in (a, b))
            made.append(_aligned(*a, *b) if exact else _aligned(a[0], a[1][:0], b[0], b[1][:0]))
        return _packed(made)

    return with_column(docs, text, StructField(into, DataType.fromDDL(ALIGNED), False), aligned)


def _aligned(spell_left: Spelling, left: np.ndarray, spell_right: Spelling, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids of both kinds, the cuts between their groups, and distinct linked ids with their counts."""
    ends = np.cumsum(spell_left.size[left]), np.cumsum(spell_right.size[right])
    cuts = tuple(np.array(c, np.int64) for c in shared_ends(*ends))
    a, b = overlaps(*ends, *cuts)
    pair, n = np.unique(left[a] << 32 | right[b], return_counts=True)
    return left, right, *cuts, pair, n


def _packed(made: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """Arrow structs of the results of all texts of a batch."""
    left, right, cut_left, cut_right, pair, n = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*made, strict=True))
    ends = lambda column: np.cumsum([0, *(len(m[column]) for m in made)])
    ints = lambda x: pa.array(x, pa.int32())

    def grouped(ids: np.ndarray, cuts: np.ndarray, column: int) -> pa.Array:
        before = np.repeat(ends(column)[:-1], np.diff(ends(column + 2)))
        return pc.binary_join(pa.ListArray.from_arrays(ints(np.append(0, cuts + before)), ints(ids).cast(pa.string())), ",")

    each = pc.binary_join_element_wise(grouped(left, cut_left, 0), grouped(right, cut_right, 1), "|")
    groups = pc.binary_join(pa.ListArray.from_arrays(ints(ends(2)), each), ";")
    links = pa.StructArray.from_arrays([ints(pair >> 32), ints(pair & 0xFFFFFFFF), ints(n)], ["left", "right", "n"])
    return pa.StructArray.from_arrays(
        [*(ints(np.diff(ends(i))) for i in range(3)), groups, pa.ListArray.from_arrays(ints(ends(4)), links)],
        ["n_left", "n_right", "n_groups", "groups", "links"])


def link_table(links: DataFrame) -> DataFrame:
    """``left, right, count, holders, best`` for every pair of ids among ``links(left, right, n)``.

    ``count`` is how often the two are linked, ``holders`` in how many rows; ``best`` tells
    whether no other left id is linked with the right id more often.
    """
    pairs = cut_lineage(links.groupBy("left", "right").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("holders")))
    top = pairs.groupBy("right").agg(F.max("count").alias("_top"))  # at most one row per id of a vocabulary
    return pairs.join(F.broadcast(top), "right").select("left", "right", "count", "holders", (F.col("count") == F.col("_top")).alias("best"))


def with_link_counts(rows: DataFrame, links: str = "links") -> DataFrame:
    """``rows`` plus ``n_links``, ``n_best`` and ``count_sum`` of their links, by counts over all rows.

    ``n_best`` counts links whose left id is the most frequent partner of the right one;
    ``count_sum`` adds up the corpus-wide counts of all links.
    """
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    each = rows.select("_row", F.inline(links))
    table = cut_lineage(link_table(each.drop("_row")))
    total = table.agg(F.sum("holders")).first()[0] or 0
    often = F.col("holders") > total * SHARE
    facts = F.struct("count", "best").alias("_found")
    marked = each.join(F.broadcast(table.filter(often).select("left", "right", facts)), ["left", "right"], "left")
    rare = (marked.filter("_found IS NULL").drop("_found")
            .join(table.filter(~often).select("left", "right", facts).hint("merge"), ["left", "right"]))
    sums = (marked.filter("_found IS NOT NULL").unionByName(rare).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("_found.best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("_found.count")).alias("count_sum")))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (rows.join(sums, "_row", "left")
            .select(*(c for c in rows.columns if c != "_row"), none("n_links"), none("n_best"), none("count_sum")))
