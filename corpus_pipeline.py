"""A training corpus in five stages: quality, near duplicates, benchmark passages, mix, shards.

``STAGES`` lists the stages. Each takes the documents that the one before kept, and all but the
last return the columns of ``documents``. ``run`` applies them, writing each result to the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_model, mixing, near_duplicates, packing
from tessera.llm.queries import SHARDS, source_weights, table
from tessera.session import cut_lineage


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that read unlike documents labelled good."""
    good = table(spark, root, "labels").filter("quality = 1").select(F.col("doc_id").alias("id"))
    judged = language_model.judge_quality(docs, "doc_id", "text", "lang", good)
    return without(docs, judged.filter(~F.col("keep")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near duplicates, the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs, "doc_id", "text")
    return without(docs, classes.filter("doc_id <> class_id"))


def whole(docs: DataFrame) -> Column:
    """A document's columns as one, so that added columns can't clash with them."""
    return F.struct(*docs.columns).alias("_doc")


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; documents of which nothing is left go."""
    found = decontamination.contamination(docs.select("text", whole(docs)), "text", table(spark, root, "benchmark"), "item_id", "text")
    cut = F.coalesce(F.size("found.cuts") > 0, F.lit(False))
    found = found.withColumn("_cut", cut).withColumn("_text", decontamination.without_spans("text", F.col("found.cuts")))
    new = {"text": F.col("_text"), "n_chars": F.when(F.col("_cut"), F.length("_text")).otherwise(F.col("_doc.n_chars"))}
    return (found.filter(~F.col("_cut") | F.col("_text").rlike(r"[^\s\p{Punct}]"))
            .select(*(new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns)))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and drops documents so that sources have their shares of words, in training order.

    A pass that takes less than half of a document's words leaves it out. Documents without an id
    or without words are never taken.
    """
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    turns = (mixing.mix(sized, "doc_id", "source", "size", source_weights(docs))
             .select("doc_id", "size", F.explode("turns").alias("turn")).filter(F.col("turn.words") * 2 >= F.col("size")))
    return docs.select("doc_id", whole(docs)).join(turns, "doc_id").orderBy("turn.position", "doc_id").select("_doc.*")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds ``shard`` and ``slot``: shards of nearly equal bytes, equal texts together. Columns of these names are replaced."""
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("n_chars"))
    docs = docs.drop("shard", "slot")
    rows = docs.withColumn("_row", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.isnull("doc_id").alias("none"), copy.alias("copy")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    placed = packing.pack(rows.select("_row", size.alias("size"), F.md5("text").alias("same")), "_row", "size", "same", shards=SHARDS)
    return rows.join(placed.select("_row", "shard", "slot"), "_row").select(*docs.columns, "shard", "slot")


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
