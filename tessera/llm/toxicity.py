"""Toxicity scores by weak supervision.

Words and word beginnings that go with toxic documents are dealt to many small voters, which
vote when a text holds one of their entries. A generative model estimates from the votes alone
how accurate each voter is and how strongly voters agree beyond that; voters that repeat each
other share one voice. Its posterior labels train a linear classifier, which scores all texts.

The classifier is fitted on at most ``LABELLED`` labelled documents, chosen by a hash of the id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import shingles, words
from tessera.session import cut_lineage

LABELLED, ENTRIES, VOTERS = 20_000, 512, 16
#: Bytes in the beginning of a word.
STEM = 4


def entries(text: str | None) -> set[bytes]:
    """Distinct words of a text, and beginnings of its longer words, marked by a star."""
    found = set(words(text))
    return found | {w[:STEM] + b"*" for w in found if len(w) > STEM}


@F.pandas_udf(T.ArrayType(T.StringType()))
def entry_names(texts: pd.Series) -> pd.Series:
    return pd.Series([[e.decode("latin-1") for e in entries(t)] for t in texts], dtype=object)


@F.pandas_udf(T.LongType())
def family(texts: pd.Series) -> pd.Series:
    return pd.Series([int(s[0] >> np.uint64(1)) if len(s := shingles(t)[0]) else -1 for t in texts], dtype="int64")


def lexicon(train: DataFrame) -> list[str]:
    """Entries that occur mostly in toxic texts, and there more than chance allows, strongest first.

    The test is the likelihood ratio of a 2 x 2 table, and its limit rises with the number of
    entries that occur as often. Texts with the same smallest shingle, which near copies mostly
    share, count once.
    """
    once = (train.groupBy(family("text")).agg(F.min_by("text", "id").alias("text"), F.min_by("toxic", "id").alias("toxic"))
            .withColumn("e", entry_names("text")))
    toxic, total = once.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if not toxic or toxic == total:
        return []
    seen = once.select("toxic", F.explode("e").alias("e")).groupBy("e").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n"))
    part = lambda k, of: k * F.log(F.greatest(k, F.lit(1e-9)) / of)
    base = toxic / total
    g = lambda k, n: part(k, n * base) + part(n - k, n * (1 - base))
    ratio = 2 * (g(F.col("a"), F.col("n")) + g(toxic - F.col("a"), total - F.col("n")))
    rated = cut_lineage(seen.withColumn("g", F.when(F.col("a") * 2 > F.col("n"), ratio).otherwise(0)))
    # One row per frequency, so at most one for each training text.
    as_often = rated.groupBy("n").count().select("n", F.sum("count").over(Window.orderBy(F.desc("n"))).alias("tried"))
    strong = rated.join(F.broadcast(as_often), "n").filter(F.col("g") > 2 * F.log("tried") + 1)
    return [r.e for r in strong.orderBy(F.desc("g"), "e").limit(ENTRIES).collect()]


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior chance of a toxic text for each row of 0/1 votes.

    Accuracies are the vote rates in either class. Correlations are what is left between two
    voters within the classes, and a voter's evidence is divided by the voices that repeat it.
    """
    posterior = np.where(votes.any(axis=1), 0.9, 0.1 * prior)
    for _ in range(rounds):
        rates = [(w @ votes + 0.5 * r) / (w.sum() + 1) for w, r in ((posterior, 0.5), (1 - posterior, 0.01))]
        rates = [np.clip(r, 1e-4, 1 - 1e-4) for r in rates]
        rest = votes - (posterior[:, None] * rates[0] + (1 - posterior[:, None]) * rates[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        repeated = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeated, 1)
        voice = 1 / repeated.sum(axis=1)
        evidence = votes * (np.log(rates[0] / rates[1]) * voice) + (1 - votes) * (np.log((1 - rates[0]) / (1 - rates[1])) * voice)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence.sum(axis=1), -30, 30)))
    return posterior


def linear(held: np.ndarray, labels: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one for the constant."""
    x = np.hstack([held, np.ones((len(held), 1))])
    w, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    shrink[-1] = 1e-3
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(shrink), x.T @ (labels - p) - shrink * w)
    return w


def train_classifier(docs: DataFrame, id: str, text: str, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Entry weights and the constant, from ``labels(id, toxic)`` with 1 for toxic and 0 for clean."""
    known = labels.filter(F.col("toxic").isNotNull())
    share = min(1.0, LABELLED / max(1, known.count()))
    some = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    train = cut_lineage(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(some), "id"))
    names = lexicon(train)
    toxic, total = train.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    prior = (toxic + 0.5) / (total + 1)
    if not names:
        return {}, float(np.log(prior / (1 - prior)))
    listed = F.array(*map(F.lit, names))
    rows = train.select(F.transform(F.array_intersect(entry_names("text"), listed),
                                    lambda e: F.array_position(listed, e)).alias("at")).toPandas()["at"]
    held = np.zeros((len(rows), len(names)))
    for i, at in enumerate(rows):
        held[i, np.asarray(at, dtype=int) - 1] = 1
    # Whole words and beginnings vote apart, so that a voter does not hold an entry twice.
    voter = [i % (VOTERS // 2) + (VOTERS // 2) * name.endswith("*") for i, name in enumerate(names)]
    votes = np.stack([held[:, np.array(voter) == v].any(axis=1) for v in sorted(set(voter))], axis=1).astype(float)
    weights = linear(held, label_model(votes, prior))
    return {n.encode("latin-1"): float(w) for n, w in zip(names, weights, strict=False)}, float(weights[-1])


def toxicity(text: str, weights: dict[bytes, float], constant: float) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        total = np.array([sum(weights[e] for e in sorted(entries(t) & known)) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(total + constant, -30, 30))))

    return score(text)
