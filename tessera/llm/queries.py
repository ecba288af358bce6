"""The text operators applied to the tables of a corpus folder.

Each function takes a session and a folder that holds ``documents.parquet`` and the other
tables, and returns one row per document, page, conversation or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import (alignment, chat, credentials, decontamination, hosts, language_model, mixing,
                         near_duplicates, neighbours, packing, phrases, pieces, toxicity)

SHARDS = 40
#: Relative weights of sources in name order, repeating, and how their rate changes over a run:
#: heavy sources lead at first, light ones towards the end.
SOURCE_WEIGHTS = [(5.0, 1.5, 0.5), (2.0, 1.0, 1.0), (1.0, 0.5, 1.5)]
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    return neighbours.search(table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    sized = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.md5("text").alias("same"))
    placed = packing.pack(sized, "doc_id", "size", "same", shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.contamination(table(spark, root, "documents").select("doc_id", "text"), "text",
                                          table(spark, root, "benchmark"), "item_id", "text")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the reply examples of each conversation hold, read back from them, as digests."""
    examples = chat.reply_examples(conversations, "conv_id", "turn", "role", "text")
    back = chat.read_back(examples, "conv_id")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the labels, by a hash of the id, is held out."""
    docs = table(spark, root, "documents")
    held_out = lambda id: F.crc32(F.col(id).cast("string")) % 4 == 2
    labels = table(spark, root, "labels").filter(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "toxic")
    score = toxicity.toxicity("text", *toxicity.train_classifier(docs, "doc_id", "text", labels))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id, and the document's links."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"), "doc_id", "text")


def leaked_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, and how many of them look live: in one source and few documents."""
    docs = table(spark, root, "documents").withColumn("repository", F.col("doc_id"))
    found = credentials.find_credentials(docs, "doc_id", "text", "source", "repository")
    rows = docs.select("doc_id").join(found, "doc_id", "left").withColumn(
        "found", F.coalesce("found", F.filter("found", lambda s: F.lit(False)), F.array()))
    fixed = F.filter("found", lambda s: s["kind_no"] < len(credentials.PATTERNS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *(count(p[0]) for p in credentials.PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"),
                       listed("found").alias("spans"), F.size(F.filter("found", lambda s: s["live"])).alias("n_live"))


def source_weights(docs: DataFrame) -> DataFrame:
    """``source, weight, begin, end`` for every source of ``docs``, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    at = F.get(F.array(*(F.struct(*(F.lit(x).alias(n) for x, n in zip(w, ("weight", "begin", "end"), strict=True)))
                         for w in SOURCE_WEIGHTS)), F.pmod(order, F.lit(len(SOURCE_WEIGHTS))))
    return docs.select("source").distinct().withColumn("_w", at).select("source", "_w.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix takes of each document, in training order; untaken ones come last."""
    docs = table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(docs, "doc_id", "source", "size", source_weights(docs))
    position = F.get("turns", F.lit(0))["position"]
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", position.alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's share of pages with 50 words of text."""
    visible = F.regexp_replace("html", r"(?s)<(script|style)[^>]*>.*?</\1>|<[^>]*>", " ")
    good = F.when(F.col("html").isNotNull(), F.regexp_count(visible, F.lit(r"\S+")) >= 50)
    return hosts.judge_urls(table(spark, root, "pages"), "page_id", "url", good, URL_RULES)


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of documents labelled good, and whether to keep it."""
    good = table(spark, root, "labels").filter("quality = 1").select(F.col("doc_id").alias("id"))
    return language_model.judge_quality(table(spark, root, "documents"), "doc_id", "text", "lang", good)


def aligned_tokens(spark: SparkSession, root: str, left: str | None = None, right: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer correspond in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = alignment.align(docs, "text", left or tokenizer("byte_bpe_50k.json"), right or tokenizer("piece_bpe_32k.model"))
    whole = lambda name: F.col(f"aligned.{name}").cast("long")
    rows = found.select("doc_id", whole("n_left").alias("n_a"), whole("n_right").alias("n_b"), whole("n_groups").alias("n_groups"),
                        F.when(F.col("aligned.n_groups") > 0, F.sha2("aligned.groups", 256)).otherwise("").alias("groups_sha256"),
                        F.col("aligned.links").alias("links"))
    return alignment.with_link_counts(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these read as, in digests."""
    model = model or tokenizer("piece_bpe_32k.model")
    coded = pieces.encode(table(spark, root, "documents").select("doc_id", "text"), "text", model).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return pieces.decode(coded, "ids", model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stick together most, with their counts."""
    found = phrases.collocations(table(spark, root, "documents"), "text", "lang")
    return found.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
