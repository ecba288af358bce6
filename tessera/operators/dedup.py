"""Key deduplication for publishing, and name-based duplicate detection."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessera.spec import SPEC, ProductSpec

DEDUP_COLUMNS = ["chapter_id", "object_id", "chapter_name", "city", "state", "longitude", "latitude",
                 "dq_status", "dq_warnings", "published_timestamp", "data_product"]


def dedup_by_key(silver: DataFrame, clock: dt.datetime, spec: ProductSpec = SPEC) -> DataFrame:
    """One row per non-null key: OK before WARNING, then the highest object_id (null last).

    A ``max_by`` aggregate per key, combined on the map side, so a key holding a large
    share of the rows is reduced within each task before the shuffle. Null keys pass through.
    """
    values = [c for c in DEDUP_COLUMNS if c not in ("published_timestamp", "data_product")]
    row = F.struct(*values)
    preference = F.struct((F.col("dq_status") == spec.status_ok).alias("ok"), F.col("object_id"))
    keyed = (silver.filter(F.col("chapter_id").isNotNull()).groupBy("chapter_id")
             .agg(F.max_by(row, preference).alias("r")).select("r.*"))
    unkeyed = silver.filter(F.col("chapter_id").isNull()).select(*values)
    return (keyed.unionByName(unkeyed)
            .withColumns({"published_timestamp": F.lit(clock).cast("timestamp"),
                          "data_product": F.lit(spec.product)})
            .select(*DEDUP_COLUMNS))


def normalize_name(name: str | None) -> str | None:
    """NFKC, case folding, white-space runs to one space, trimmed. Accents are kept."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pandas_udf(StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def name_duplicates(silver: DataFrame) -> DataFrame:
    """Normalised names held by more than one distinct key."""
    rows = (silver.filter(F.col("chapter_name").isNotNull() & F.col("chapter_id").isNotNull())
            .select("chapter_id", normalized_name("chapter_name").alias("norm_name")))
    per_name = rows.groupBy("norm_name").agg(F.count(F.lit(1)).alias("rows"))
    keys = (rows.select("norm_name", "chapter_id").distinct().groupBy("norm_name")
            .agg(F.array_sort(F.collect_list("chapter_id")).alias("chapter_ids"))
            .filter(F.size("chapter_ids") > 1))
    return keys.join(per_name, "norm_name").select("norm_name", "chapter_ids", "rows")
