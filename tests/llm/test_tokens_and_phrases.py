"""Token and phrase operators against the tokenizer libraries and plain counting. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment, phrases, pieces, queries

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
LETTERS = [*map(chr, range(128)), *"▁▁   éß中文😀⁇� 　​ﬁ"]


def odd_texts(n: int) -> list[str | None]:
    r = random.Random(7)
    texts = ["".join(r.choice(LETTERS) for _ in range(r.randint(1, 40))) for _ in range(n)]
    texts += ["".join(r.choice("abeth n") for _ in range(r.randint(1, 60))) for _ in range(n)]
    return [*texts, *(" " * n for n in range(40)), *("a" * n for n in range(40)), None, "", "<s><0x41></s><|endoftext|>", "word " * 20_000]


def test_pieces_equal_those_of_the_library(spark):
    library, own = SentencePieceProcessor(model_file=PIECES), pieces.Pieces(PIECES)
    texts = odd_texts(4000)
    ids, ends = own.encode(texts)
    want = library.encode([t or "" for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == want
    assert own.decode(ids, ends) == library.decode(want)
    broken = [[b + 3 for b in word.encode()[:n]] for word in ("é", "中", "😀x") for n in range(1, 5)]
    ends = np.cumsum([0, *map(len, broken)])
    assert own.decode(np.array([i for b in broken for i in b]), ends) == library.decode(broken)
    assert own.encode([]) [0].size == 0 and own.encode([None, ""])[1].tolist() == [0, 0, 0]


def test_pieces_keep_other_columns_and_replace_their_own(spark):
    rows = spark.createDataFrame([(1, "Made up  text.", "x", 5), (1, None, "y", 6), (None, "", None, None)], "id long, text string, word string, ids long")
    coded = pieces.encode(rows, "text", PIECES)
    assert coded.columns == ["id", "text", "word", "ids"]
    back = pieces.decode(coded, "ids", PIECES, into="again").collect()
    assert [(r.id, r.word, r.again) for r in back] == [(1, "x", "Made up  text."), (1, "y", ""), (None, None, "")]
    assert pieces.encode(rows.limit(0), "text", PIECES).count() == 0


def test_byte_level_tokens_equal_those_of_the_library():
    library = Tokenizer.from_file(BPE)
    library.encode_special_tokens = True
    texts = [*odd_texts(500), "x" + " " * 1_200_000 + "y"]
    own = alignment.ByteLevel(BPE)
    ids, ends = own.encode(texts)
    for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == (library.encode(" " + t, add_special_tokens=False).ids if t else [])


def spans(sizes: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends, strict=False))


def test_aligned_tokens_match_a_plain_comparison_of_byte_ranges(spark):
    texts = odd_texts(60)
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    found = {r.doc_id: r.aligned for r in alignment.align(table, "text", BPE, PIECES).collect()}
    left, right = alignment.ByteLevel(BPE), pieces.Pieces(PIECES)
    corpus, links = Counter(), {}
    for i, t in enumerate(texts):
        a, b = left.encode([t])[0], right.encode([t])[0]
        if not t or right.spelling.join(b) != b" " + t.encode():
            a = b = a[:0]
        x, y = spans(left.spelling.size[a]), spans(right.spelling.size[b])
        both = sorted({e for _, e in x} & {e for _, e in y})
        inside = lambda ids, at, p, e: ",".join(str(n) for n, s in zip(ids, at, strict=True) if p < s[1] <= e)
        if len(a) < 1000:
            assert found[i].groups == ";".join(f"{inside(a, x, p, e)}|{inside(b, y, p, e)}" for p, e in zip([0, *both], both, strict=False))
        assert (found[i].n_left, found[i].n_right, found[i].n_groups) == (len(a), len(b), len(both))
        if len(a) < 1000:
            links[i] = Counter((int(m), int(n)) for m, s in zip(a, x, strict=True) for n, u in zip(b, y, strict=True) if s[0] < u[1] and u[0] < s[1])
            assert {(k.left, k.right): k.n for k in found[i].links} == links[i]
        else:
            links[i] = Counter({(k.left, k.right): k.n for k in found[i].links})
        corpus.update(links[i])
    top = {}
    for (_, n), c in corpus.items():
        top[n] = max(c, top.get(n, 0))
    rows = alignment.align(table, "text", BPE, PIECES).selectExpr("doc_id", "aligned.links AS links")
    for share in (alignment.SHARE, 0.01):  # with the second, most pairs take the way of rare ones
        alignment.SHARE, before = share, alignment.SHARE
        try:
            got = alignment.with_link_counts(rows).collect()
        finally:
            alignment.SHARE = before
        assert len(got) == len(texts)
        for r in got:
            own = links[r.doc_id]
            assert (r.n_links, r.n_best, r.count_sum) == (own.total(), sum(n for k, n in own.items() if corpus[k] == top[k[1]]),
                                                          sum(n * corpus[k] for k, n in own.items()))


def plain_phrases(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    seen: dict[str, Counter] = {}
    for text, language in rows:
        c = seen.setdefault(language or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            c.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for language, c in seen.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 50 * c[p[i:j]]}
        scored = []
        for p in often.keys() - inner:
            s, k = min((10**6 * c[p]**2 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-s, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        total = sum(a for p, a in c.items() if len(p) == 1)
        out += [(language, i, p.decode(), -a, m, r, total, -s) for i, (s, a, p, m, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_match_plain_counting(spark, prose, longest):
    r = random.Random(3)
    rows = [(prose(40, i % 60).replace(" ba", r.choice([", ba", " BA", "\tba", "\nÉ ba", "  ba"])), r.choice(["en", "fr", None])) for i in range(500)]
    rows += [("of the of the of the", "en")] * 30 + [(None, "en"), ("", "de"), (" .,\t", "it")]
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS phrase", "2 AS n").repartition(4)
    got = phrases.collocations(table, "text", "lang", longest=longest, top=300)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, longest, 10, 300)
    assert phrases.collocations(table.limit(0), "text", "lang").count() == 0


def test_query_digests(spark, tmp_path):
    texts = ["Made up text, twice.", "Made up text, twice.", None, "a▁b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    library = SentencePieceProcessor(model_file=PIECES)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.doc_id: r for r in queries.piece_round_trip(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "")
        assert tuple(got[i])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    aligned = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert tuple(aligned[2])[1:] == tuple(aligned[3])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert aligned[0].n_links == aligned[0].n_a + aligned[0].n_b - aligned[0].n_groups
    assert aligned[0].count_sum >= 2 * aligned[0].n_links and len(aligned[0].groups_sha256) == 64
