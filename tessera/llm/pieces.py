"""Texts as SentencePiece ids and back, for byte-pair models with byte fallback.

Encoding merges the best pair of neighbouring symbols in a word until no pair is a piece. All
distinct words of a batch of texts are merged together in rounds over flat arrays: each round
finds the best rank of a pair in every word, merges all its places from the left, and drops
words that have no pair left. The ids are those of the sentencepiece library.

The model is read once, where the job is planned, and its tables are sent to the tasks. Null
texts have no ids, like empty ones.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from sentencepiece import SentencePieceProcessor

from tessera.llm.batches import with_column

SPACE = "▁"
#: A word, its leading spaces included. No piece of most models reaches beyond one.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
NONE = np.iinfo(np.int32).max
#: Size of the table of pairs, many times the number of pairs.
PLACES = 1 << 19


class Spelling:
    """The bytes of every id, for many ids at a time."""

    def __init__(self, read: list[bytes]):
        self.size = np.array([len(b) for b in read])
        self.begin = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(read), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return self.bytes[ranges(self.begin[ids], self.size[ids])].tobytes()


class Pieces:
    """The tables of one model, and encoding and decoding by them."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(len(model))]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(names))]
        number = {p: i for i, (p, s) in enumerate(zip(names, special, strict=True)) if not s}
        letters = sorted({c for p in number for c in p})
        probe = " a  ﬁ\té "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{model_file}: only models that leave texts as they are can be used")
        if sum(map(model.is_byte, range(len(names)))) != 256 or any(c not in number for c in letters):
            raise ValueError(f"{model_file}: only models with pieces for all bytes and letters can be used")
        self.total = len(names)
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.letters = np.array([ord(c) for c in letters], np.uint32)
        self.letter = np.array([number[c] for c in letters])
        self.word = WORD if all(len(WORD.findall(p)) == 1 for p in number) else re.compile("(?s).+")
        scores = sorted({-model.get_score(i) for i in number.values()})
        rank = {s: r for r, s in enumerate(scores)}
        followers: dict[int, list[tuple[int, int, int]]] = {}
        for p, i in number.items():
            for k in range(1, len(p)):
                if p[:k] in number and p[k:] in number:
                    followers.setdefault(number[p[:k]], []).append((number[p[k:]], rank[-model.get_score(i)], i))
        # The pair of ids a and b lies at place row[a] + b, if that place belongs to a. Rows are
        # laid over each other where they leave gaps.
        self.row = np.zeros(len(names), np.int64)
        self.owner = np.full(PLACES + len(names), -1, np.int32)
        self.ranks, self.merged = np.full(len(self.owner), NONE), np.zeros(len(self.owner), np.int32)
        tries = np.random.default_rng(0)
        for a, found in sorted(followers.items(), key=lambda f: -len(f[1])):
            b, ranks, merged = np.array(found).T
            at = b
            while (self.owner[at] >= 0).any():
                self.row[a] = tries.integers(PLACES)
                at = self.row[a] + b
            self.owner[at], self.ranks[at], self.merged[at] = a, ranks, merged
        # Letters that stand side by side in a piece. Between any others, a word can be cut.
        self.beside = np.array(sorted({number[a] * len(names) + number[b] for p in number for a, b in pairwise(p)}))
        # What each id reads as: control ids as nothing, the unknown id as the library shows it.
        read = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                else " ⁇ ".encode() if model.is_unknown(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.spelling = Spelling(read)
        self.spaced = np.array([n.startswith(SPACE) for n in names])

    def _merge(self, symbol: np.ndarray, word: np.ndarray, single: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols and their words. With ``single``, a word merges one pair a round.

        Merging all places of the best pair at once gives the same, unless a merge makes a pair
        that does not rank behind it. Words where this happens are merged again, one pair a round.
        """
        first = symbol, word
        done, again = [], []
        before = np.full(word[-1] + 1 if len(word) else 0, -1)
        while len(symbol):
            at = self.row[symbol[:-1]] + symbol[1:]
            rank = np.append(np.where((self.owner[at] == symbol[:-1]) & (word[:-1] == word[1:]), self.ranks[at], NONE), NONE)
            start = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, start)
            again.append(word[start[best <= before[word[start]]]])
            before[word[start]] = best
            length = np.diff(start, append=len(word))
            hit = np.flatnonzero((rank == np.repeat(best, length)) & (rank < NONE))
            if single:
                hit = hit[np.diff(word[hit], prepend=-1) > 0]
            # Of overlapping places, every other one from the left.
            turn = np.arange(len(hit))
            joint = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, turn, 0))
            hit = hit[(turn - joint) % 2 == 0]
            symbol = symbol.copy()
            symbol[hit] = self.merged[at[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            live = np.repeat(best < NONE, length)
            done.append((symbol[~live], word[~live]))
            symbol, word = symbol[keep & live], word[keep & live]
        if not done:
            return first
        symbol, word = (np.concatenate(x) for x in zip(*done, strict=True))
        redo = np.unique(np.concatenate(again))
        if len(redo) and not single:
            slow = self._merge(*(x[np.isin(first[1], redo)] for x in first), single=True)
            fast = ~np.isin(word, redo)
            symbol, word = np.append(symbol[fast], slow[0]), np.append(word[fast], slow[1])
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin, with the end of the last."""
        number: dict[str, int] = {}
        used = [[number.setdefault(w, len(number)) for w in self.word.findall(SPACE + t.replace(" ", SPACE))] if t else []
                for t in texts]
        code = np.frombuffer("".join(number).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, code), len(self.letters) - 1)
        known = self.letters[at] == code
        width = np.where(known, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
        symbol = np.repeat(self.letter[at], width)
        rest = code[~known].tobytes().decode("utf-32-le").encode()
        symbol[~np.repeat(known, width)] = self.byte[np.frombuffer(rest, np.uint8)]
        word = np.repeat(np.repeat(np.arange(len(number)), [len(w) for w in number]), width)
        key = symbol[:-1] * self.total + symbol[1:]
        cut = (self.beside[np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)] != key) | (np.diff(word) > 0)
        part = np.cumsum(np.append(0, cut)[:len(symbol)])
        symbol, merged = self._merge(symbol, part)
        size = np.bincount(word[np.searchsorted(part, merged)], minlength=len(number))
        begin = np.cumsum(size) - size
        each = np.fromiter((w for ws in used for w in ws), np.int64)
        ends = np.cumsum(np.append(0, size[each]))
        return symbol[ranges(begin[each], size[each])], ends[np.cumsum([0, *map(len, used)])]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids in a row, given where each text's ids begin, with the end of the last."""
        size = self.spelling.size[ids]
        data = self.spelling.join(ids)
        at = np.append(0, np.cumsum(size))[ends]
        real = np.append(np.flatnonzero(size), len(ids))
        first = real[np.searchsorted(real, ends[:-1])]
        cut = (first < ends[1:]) & np.append(self.spaced[ids], False)[first]
        return [_readable(data[a + c:b]) for a, b, c in zip(at[:-1].tolist(), at[1:].tolist(), cut.tolist(), strict=True)]


def ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them, in a row."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)


def _readable(data: bytes) -> str:
    """Text of UTF-8 bytes; every byte that is not part of a character becomes U+FFFD."""
    out = ""
    while True:
        try:
            return out + data.decode()
        except UnicodeDecodeError as e:
            out += data[:e.start].decode() + "�" * (e.end - e.start)
            data = data[e.end:]


def encode(docs: DataFrame, text: str, model_file: str, into: str = "ids") -> DataFrame:
    """``docs`` plus the ids of each text, without begin or end ids."""
    model = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def ids(texts: pa.Array) -> pa.Array:
        found, ends = model.value.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    return with_column(docs, text, StructField(into, ArrayType(IntegerType(), False), False), ids)


def decode(rows: DataFrame, ids: str, model_file: str, into: str = "text") -> DataFrame:
    """``rows`` plus the text that each list of ids stands for. Null reads as empty."""
    model = rows.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def texts(lists: pa.Array) -> pa.Array:
        size = np.asarray(lists.value_lengths().fill_null(0), np.int64)
        return pa.array(model.value.decode(np.asarray(lists.flatten()), np.append(0, np.cumsum(size))), pa.string())

    return with_column(rows, ids, StructField(into, StringType(), False), texts)
