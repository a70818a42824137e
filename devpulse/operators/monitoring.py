"""Load monitoring over the raw landing tables.

Record keys are read with ``get_json_object`` (a streaming extract of one
path) instead of parsing whole documents, so these reports stay cheap on
large payloads and never fail on a malformed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Entity -> JSON path of its record key, whether the key is numeric, and the
# JSON path of the event time used by watermarks.
RECORD_KEYS = {
    "pull_requests": ("$.id", True, "$.updated_at"),
    "commits": ("$.sha", False, "$.commit.committer.date"),
    "issues": ("$.id", True, "$.updated_at"),
}
TABLE_NAMES = {
    "pull_requests": "raw_data_pull_requests",
    "commits": "raw_data_commits",
    "issues": "raw_data_issues",
}


def record_key(entity: str) -> F.Column:
    """The record key as text: decimal for numeric ids, the sha as written."""
    path, numeric, _ = RECORD_KEYS[entity]
    text = F.get_json_object("contents", path)
    return text.try_cast("bigint").cast("string") if numeric else text


def event_time(entity: str) -> F.Column:
    return F.get_json_object("contents", RECORD_KEYS[entity][2]).try_cast("timestamp_ntz")


def validate_raw(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows with ``reason``: NULL when the row can be staged, else why not."""
    path = RECORD_KEYS[entity][0]
    one_document = F.json_array_length(F.concat(F.lit("["), F.col("contents"), F.lit("]"))).eqNullSafe(1)
    reason = (
        F.when(F.col("contents").isNull(), F.lit("null_contents"))
        .when(F.json_object_keys("contents").isNull() | ~one_document, F.lit("malformed_json"))
        .when(F.get_json_object("contents", path).isNull(), F.lit("missing_key"))
    )
    return raw.select(F.lit(entity).alias("source"), "contents", "_extracted_at", reason.alias("reason"))


def split_valid(raw: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(rows that pass on to staging, failing rows for the quarantine table)."""
    checked = validate_raw(raw, entity)
    passing = checked.where(F.col("reason").isNull()).select("contents", "_extracted_at")
    failing = checked.where(F.col("reason").isNotNull())
    return passing, failing


def raw_row_counts(raws: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("contents").isNull()).alias("null_contents"),
        ).select(F.lit(TABLE_NAMES[e]).alias("table_name"), "row_count", "null_contents")
        for e, df in raws.items()
    ]
    return _union(parts)


def _keyed(raws: dict[str, DataFrame], with_event: bool = False) -> DataFrame:
    parts = []
    for e, df in raws.items():
        cols = [
            F.lit(e).alias("entity"),
            F.lit(TABLE_NAMES[e]).alias("table_name"),
            F.when(F.col("contents").isNotNull(), record_key(e)).alias("record_key"),
            "contents",
            "_extracted_at",
        ]
        if with_event:
            cols.append(event_time(e).alias("event_time"))
        parts.append(df.select(*cols))
    return _union(parts)


def landing_batches(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows, empty payloads, distinct and new records per raw table and landing day."""
    rows = _keyed(raws).withColumn("landing_date", F.col("_extracted_at").cast("date"))
    day = ["table_name", "landing_date"]
    stats = rows.groupBy(*day).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("contents").isNull()).alias("null_contents"),
    )
    keyed = rows.where(F.col("record_key").isNotNull()).select(*day, "record_key").distinct()
    records = keyed.groupBy(*day).agg(F.count(F.lit(1)).alias("records"))
    first = keyed.groupBy("table_name", "record_key").agg(F.min("landing_date").alias("landing_date"))
    new = first.groupBy(*day).agg(F.count(F.lit(1)).alias("new_records"))
    out = stats.join(records, day, "left").join(new, day, "left")
    return out.select(
        *day, "rows", "null_contents",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("new_records", F.lit(0)).cast("bigint").alias("new_records"),
    )


def duplicate_landings(raws: dict[str, DataFrame]) -> DataFrame:
    """Records landed more than once, with landings and distinct versions."""
    rows = _keyed(raws).where(F.col("record_key").isNotNull())
    return (
        rows.groupBy("entity", "record_key")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("contents").alias("versions"),
            F.min("_extracted_at").alias("first_extracted_at"),
            F.max("_extracted_at").alias("last_extracted_at"),
        )
        .where(F.col("landings") > 1)
    )


def login_renames(activity: DataFrame) -> DataFrame:
    """Accounts seen under two or more logins (case-sensitive)."""
    a = activity.where(F.col("author_id").isNotNull() & F.col("author_login").isNotNull())
    dated = F.when(F.col("activity_at").isNotNull(), F.struct("activity_at", "author_login"))
    per_login = a.groupBy("author_id", "author_login").agg(
        F.min(dated).alias("_first"), F.max(dated).alias("_last")
    )
    per_id = per_login.groupBy("author_id").agg(
        F.array_sort(F.collect_list("author_login")).alias("logins"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_id.where(F.size("logins") >= 2).select(
        "author_id", "logins",
        F.size("logins").cast("bigint").alias("login_count"),
        F.col("_first.author_login").alias("first_seen_login"),
        F.col("_last.author_login").alias("last_seen_login"),
    )


def late_arrivals(raws: dict[str, DataFrame]) -> DataFrame:
    """First landings whose event time is below what earlier load days already reached."""
    rows = _keyed(raws, with_event=True).where(
        F.col("contents").isNotNull() & F.col("record_key").isNotNull() & F.col("event_time").isNotNull()
    ).select("entity", "record_key", "_extracted_at", "event_time", F.col("_extracted_at").cast("date").alias("_day"))
    rk = ["entity", "record_key"]
    first_at = rows.groupBy(*rk).agg(F.min("_extracted_at").alias("_extracted_at"))
    firsts = (
        rows.join(first_at, [*rk, "_extracted_at"], "left_semi")
        .groupBy(*rk, "_extracted_at", "_day")
        .agg(F.max("event_time").alias("event_time"))
    )
    per_day = rows.groupBy("entity", "_day").agg(F.max("event_time").alias("_day_max"))
    earlier = Window.partitionBy("entity").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("entity", "_day", F.max("_day_max").over(earlier).alias("watermark"))
    j = firsts.join(marks, ["entity", "_day"], "inner").where(F.col("event_time") < F.col("watermark"))
    return j.select(
        "entity", "record_key",
        F.col("_extracted_at").alias("extracted_at"),
        "event_time", "watermark",
        F.timestamp_diff("HOUR", F.col("event_time"), F.col("watermark")).cast("bigint").alias("lag_hours"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the monitoring reports over the raw tables.
def _keyed_sql() -> str:
    parts = []
    for e, (path, numeric, _) in RECORD_KEYS.items():
        key = f"contents->>'{path}'"
        key = f"CAST(TRY_CAST({key} AS BIGINT) AS VARCHAR)" if numeric else key
        parts.append(
            f"SELECT '{e}' AS entity, '{TABLE_NAMES[e]}' AS table_name, "
            f"CASE WHEN contents IS NOT NULL THEN {key} END AS record_key, contents, _extracted_at FROM {TABLE_NAMES[e]}"
        )
    return "WITH keyed AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"


RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) - count(contents) AS null_contents FROM {t}"
    for t in TABLE_NAMES.values()
)

DUPLICATE_LANDINGS_SQL = _keyed_sql() + """
SELECT entity, record_key, count(*) AS landings, count(DISTINCT contents) AS versions,
  min(_extracted_at) AS first_extracted_at, max(_extracted_at) AS last_extracted_at
FROM keyed WHERE record_key IS NOT NULL GROUP BY entity, record_key HAVING count(*) > 1"""

LANDING_BATCHES_SQL = _keyed_sql() + """
, days AS (
  SELECT table_name, CAST(_extracted_at AS DATE) AS landing_date, count(*) AS rows,
    count(*) - count(contents) AS null_contents, count(DISTINCT record_key) AS records
  FROM keyed GROUP BY 1, 2
), firsts AS (
  SELECT table_name, landing_date, count(*) AS new_records FROM (
    SELECT table_name, record_key, min(CAST(_extracted_at AS DATE)) AS landing_date
    FROM keyed WHERE record_key IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2
)
SELECT d.table_name, d.landing_date, d.rows, d.null_contents, d.records, coalesce(f.new_records, 0) AS new_records
FROM days d LEFT JOIN firsts f USING (table_name, landing_date)"""


def _activity_sql(body: str) -> str:
    from devpulse.operators.latest import latest_sql

    return latest_sql(body)


LOGIN_RENAMES_SQL = _activity_sql("""
SELECT * FROM (WITH a AS (
  SELECT author_id, author_login, activity_at FROM activity_union WHERE author_id IS NOT NULL AND author_login IS NOT NULL
)
SELECT author_id, list_sort(list(DISTINCT author_login)) AS logins, count(DISTINCT author_login) AS login_count,
  arg_min(author_login, struct_pack(t := activity_at, l := author_login)) FILTER (WHERE activity_at IS NOT NULL) AS first_seen_login,
  arg_max(author_login, struct_pack(t := activity_at, l := author_login)) FILTER (WHERE activity_at IS NOT NULL) AS last_seen_login
FROM a GROUP BY author_id HAVING count(DISTINCT author_login) >= 2)""")

LATE_ARRIVALS_SQL = _keyed_sql().replace("WITH keyed AS (", "WITH keyed0 AS (", 1) + """
, keyed AS (
  SELECT k.entity, k.record_key, k._extracted_at, CAST(k._extracted_at AS DATE) AS d,
    TRY_CAST(CASE WHEN k.entity = 'commits' THEN k.contents->>'$.commit.committer.date' ELSE k.contents->>'$.updated_at' END AS TIMESTAMP) AS event_time
  FROM keyed0 k WHERE k.contents IS NOT NULL AND k.record_key IS NOT NULL
), valid AS (SELECT * FROM keyed WHERE event_time IS NOT NULL),
firsts AS (
  SELECT v.entity, v.record_key, v._extracted_at, v.d, max(v.event_time) AS event_time
  FROM valid v JOIN (SELECT entity, record_key, min(_extracted_at) AS f FROM valid GROUP BY 1, 2) m
    ON v.entity = m.entity AND v.record_key = m.record_key AND v._extracted_at = m.f
  GROUP BY 1, 2, 3, 4
), per_day AS (SELECT entity, d, max(event_time) AS day_max FROM valid GROUP BY 1, 2),
marks AS (
  SELECT entity, d, max(day_max) OVER (PARTITION BY entity ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM per_day
)
SELECT f.entity, f.record_key, f._extracted_at AS extracted_at, f.event_time, m.watermark,
  CAST(floor(epoch(m.watermark - f.event_time) / 3600) AS BIGINT) AS lag_hours
FROM firsts f JOIN marks m ON f.entity = m.entity AND f.d = m.d
WHERE f.event_time < m.watermark"""


def _validate_sql() -> str:
    parts = []
    for e, (path, _, _) in RECORD_KEYS.items():
        parts.append(
            f"SELECT '{e}' AS source, contents, _extracted_at, CASE "
            "WHEN contents IS NULL THEN 'null_contents' "
            "WHEN NOT coalesce(json_valid(contents), false) THEN 'malformed_json' "
            "WHEN json_type(contents) <> 'OBJECT' THEN 'malformed_json' "
            f"WHEN contents->>'{path}' IS NULL THEN 'missing_key' END AS reason FROM {TABLE_NAMES[e]}"
        )
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE reason IS NOT NULL"


RAW_JSON_VALIDATE_SQL = _validate_sql()
