"""Report queries over the change feed, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators import changefeed as cf
from tessera.operators import episodes
from tessera.plans.chain import SnapshotChain
from tessera.sources.tables import read_table


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return cf.dedup_edits(read_table(spark, root, "chapter_edits"))


def edit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per edit: redelivered copies removed."""
    return _edits(spark, root)


def chapter_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest known-op edit per object; deleted objects have no row."""
    return cf.current_state(cf.flat_edits(_edits(spark, root)))


def chapter_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each object's values from add and update edits."""
    return cf.history_scd2(cf.flat_edits(_edits(spark, root)))


def late_edits(spark: SparkSession, root: str) -> DataFrame:
    """Edits received more than an hour after they were made."""
    return cf.late_edits(_edits(spark, root))


def editor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Editor work sessions split by more than thirty minutes of inactivity."""
    return cf.editor_sessions(cf.flat_edits(_edits(spark, root)))


def hot_objects_topk(spark: SparkSession, root: str) -> DataFrame:
    """The ten most edited objects."""
    return cf.hot_objects_topk(_edits(spark, root))


def edit_sequence_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Edits with an unknown op or that contradict the object's previous op."""
    return cf.sequence_anomalies(cf.flat_edits(_edits(spark, root)))


def chapter_census(spark: SparkSession, root: str) -> DataFrame:
    """Active chapters per day and state, with gains and losses."""
    return episodes.census(cf.flat_edits(_edits(spark, root)))


def defect_repair_times(spark: SparkSession, root: str) -> DataFrame:
    """How long each defect that an edit brought lasted until a later edit ended it."""
    return episodes.defect_episodes(cf.flat_edits(_edits(spark, root)))


def value_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The edit that set each value of the current state."""
    return episodes.value_provenance(cf.flat_edits(_edits(spark, root)))


def edit_publication_delay(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """The first publish of ``version`` that could carry each edit to consumers, and the delay."""
    c = SnapshotChain(spark, root)
    runs = c.ingest_runs.join(c.successful, "run_id", "left_semi").select("run_id", "started_at")
    publishes = read_table(spark, root, "publish_events").filter(F.col("version") == version).join(runs, "run_id")
    return episodes.publication_delay(_edits(spark, root), publishes.select("publish_id", "run_id", "started_at", "published_at"))


# Expected-result SQL (DuckDB dialect) stating what each change-feed query returns, over a view
# named chapter_edits. The tests run these and compare results with the Spark queries.
_EDITS = ("WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(trim(op, ' ')) AS nop "
          "FROM chapter_edits ORDER BY edit_id)")
_VALUES = ("attributes.ChapterID AS chapter_id, attributes.University_Chapter AS chapter_name, "
           "attributes.City AS city, attributes.State AS state, geometry.x AS longitude, "
           "geometry.y AS latitude")

EDIT_DEDUP_SQL = "SELECT DISTINCT ON (edit_id) * FROM chapter_edits ORDER BY edit_id"

CURRENT_STATE_SQL = f"""{_EDITS},
n AS (SELECT object_id, count(*) AS edits FROM e GROUP BY object_id),
k AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY edited_at DESC, edit_id DESC) AS rn
      FROM e WHERE nop IN ('add', 'update', 'delete'))
SELECT k.object_id, {_VALUES}, edit_id AS last_edit_id, edited_at AS last_edited_at, n.edits
FROM k JOIN n USING (object_id) WHERE rn = 1 AND nop <> 'delete'"""

HISTORY_SCD2_SQL = f"""{_EDITS},
k AS (SELECT *, lead(edited_at) OVER (PARTITION BY object_id ORDER BY edited_at, edit_id) AS valid_to
      FROM e WHERE nop IN ('add', 'update', 'delete'))
SELECT object_id, edit_id, {_VALUES}, edited_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM k WHERE nop <> 'delete'"""

LATE_EDITS_SQL = f"""{_EDITS}
SELECT edit_id, object_id, edited_at, received_at,
       (epoch_us(received_at) - epoch_us(edited_at)) / 1e6 AS delay_seconds
FROM e WHERE epoch_us(received_at) - epoch_us(edited_at) > 3600000000"""

EDITOR_SESSIONS_SQL = f"""{_EDITS},
g AS (SELECT *, lag(edited_at) OVER (PARTITION BY editor ORDER BY edited_at, edit_id) AS prev
      FROM e WHERE editor IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(edited_at) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY editor ORDER BY edited_at, edit_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT editor, min(edited_at) AS session_start, max(edited_at) AS session_end,
       count(*) AS edits, count(DISTINCT object_id) AS objects
FROM s GROUP BY editor, sid"""

HOT_OBJECTS_TOPK_SQL = f"""{_EDITS},
c AS (SELECT object_id, count(*) AS edits FROM e GROUP BY object_id),
t AS (SELECT count(*) AS total FROM e)
SELECT CAST(row_number() OVER (ORDER BY edits DESC, object_id) AS INTEGER) AS rank,
       object_id, edits, edits / total AS share
FROM c, t ORDER BY rank LIMIT 10"""

SEQUENCE_ANOMALIES_SQL = f"""{_EDITS},
k AS (SELECT *, lag(nop) OVER (PARTITION BY object_id ORDER BY edited_at, edit_id) AS prev
      FROM e WHERE nop IN ('add', 'update', 'delete')),
f AS (SELECT edit_id, object_id, op,
             CASE WHEN nop = 'add' AND prev IS NOT NULL AND prev <> 'delete' THEN 'ADD_EXISTING'
                  WHEN nop IN ('update', 'delete') AND (prev IS NULL OR prev = 'delete')
                  THEN 'MISSING_TARGET' END AS anomaly
      FROM k)
SELECT * FROM f WHERE anomaly IS NOT NULL
UNION ALL
SELECT edit_id, object_id, op, 'UNKNOWN_OP' FROM e WHERE nop NOT IN ('add', 'update', 'delete')"""


def edit_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of edit time: in-scope add and update edits graded by the snapshot rules.

    The daily share of edits that would be quarantined shows whether the editing tools
    drift in quality between snapshots.
    """
    graded = cf.edit_outcomes(cf.flat_edits(_edits(spark, root)), keep=("edited_at",))
    o = F.col("outcome")
    return (graded.groupBy(utc_date("edited_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("edits"), F.count_if(o == "OK").alias("ok"),
                 F.count_if(o == "WARNING").alias("warning"), F.count_if(o == "QUARANTINE").alias("quarantined"))
            .withColumn("quarantine_rate", F.col("quarantined") / F.col("edits")))


EDIT_QUALITY_DAILY_SQL = f"""{_EDITS},
g AS (SELECT CAST(timezone('UTC', edited_at) AS DATE) AS day,
             CASE WHEN NOT (coalesce(geometry.x BETWEEN -180 AND 180 AND NOT isnan(geometry.x), false)
                            AND coalesce(geometry.y BETWEEN -90 AND 90 AND NOT isnan(geometry.y), false))
                  THEN 'QUARANTINE'
                  WHEN attributes.City IS NULL OR lower(trim(attributes.City, ' ')) IN ('', 'unknown')
                  THEN 'WARNING' ELSE 'OK' END AS outcome
      FROM e WHERE nop IN ('add', 'update') AND attributes.State IN ('CA', 'OR', 'WA'))
SELECT day, count(*) AS edits, count(*) FILTER (WHERE outcome = 'OK') AS ok,
       count(*) FILTER (WHERE outcome = 'WARNING') AS warning,
       count(*) FILTER (WHERE outcome = 'QUARANTINE') AS quarantined,
       count(*) FILTER (WHERE outcome = 'QUARANTINE') / count(*) AS quarantine_rate
FROM g GROUP BY day"""
