"""Credentials in texts, told apart by how many owners hold the same value.

Patterns give candidates with their places. The values are counted over the whole corpus by
distinct owners and repositories: a value that several owners or many repositories hold was
copied from an example or a manual, one that a single owner holds in a few looks live. Key-like
strings that no fixed pattern explains are reported only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import lookup
from tessera.session import cut_lineage

#: Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
]
#: A long run of letters and digits with at least one of each kind: small, capital, digit.
KEY_LIKE = ("key", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{32,}+", 0, 32)
#: A value in more repositories than this is an example, even if they all have one owner.
FEW = 10
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:bigint>>"


def spans(text: str, number: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of the matches of ``pattern`` in ``text`` (code points, end exclusive), from left to right.

    The text between matches comes from ``split``, so adding up lengths gives every start.
    """
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.coalesce(F.length(m["all"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"),
                                 F.lit(kind).alias("kind"), F.xxhash64(m["value"]).alias("value")))
        kept = F.when(F.length(m["value"]) >= least, F.concat(state["found"], found)).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    none = F.from_json(F.lit("[]"), SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.col(text).rlike(pattern), F.aggregate(matches, start, add, lambda s: s["found"])).otherwise(none)


def find_credentials(docs: DataFrame, id: str, text: str, owner: str, repository: str) -> DataFrame:
    """``id, found``: for each document with credentials, an array of its spans by place.

    A span has ``start, kind_no, end, kind, value`` (a hash), ``owners``, ``repositories`` and
    ``live`` (held by one owner in at most ``FEW`` repositories; a null owner counts as one). Null texts hold nothing.
    """
    fixed = F.concat(*(spans(text, n, *p) for n, p in enumerate(PATTERNS)))
    held = docs.select(F.col(id).alias("_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"),
                       F.col(repository).alias("_repository"), fixed.alias("_fixed"),
                       spans(text, len(PATTERNS), *KEY_LIKE).alias("_keys"))
    apart = F.filter("_keys", lambda k: ~F.exists("_fixed", lambda f: (f["start"] < k["end"]) & (k["start"] < f["end"])))
    rows = cut_lineage(held.select("_id", "_owner", "_repository", F.explode(F.concat("_fixed", apart)).alias("s"))
                       .select("_id", "_owner", "_repository", "s.*"))
    # Distinct owners and repositories first, so that a value held everywhere is counted in parts.
    count = lambda column, name: (
        rows.groupBy("value", column).agg(F.count(F.lit(1)).alias("n")).groupBy("value")
        .agg(F.count(F.lit(1)).alias(name), F.sum("n").alias("n")))
    held_by = count("_owner", "owners").join(count("_repository", "repositories").drop("n"), "value")
    judged = lookup(rows, cut_lineage(held_by), "value", "n", "_id").withColumn("live", (F.col("owners") == 1) & (F.col("repositories") <= FEW))
    told = F.struct("start", "kind_no", "end", "kind", "value", "owners", "repositories", "live")
    return (judged.filter(F.col("live") | (F.col("kind_no") < len(PATTERNS)))
            .groupBy(F.col("_id").alias(id)).agg(F.array_sort(F.collect_list(told)).alias("found")))
