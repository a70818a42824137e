"""Declarative data checks on staging and marts.

Each check returns its violations; no rows means a pass. ``check_suite`` runs
all declared checks and reports every one with its failure count, even after
another has failed.

Cost: per model, every not-null and accepted-values check is one aggregation
pass, and all unique checks of the model share one shuffle of
(column, value) pairs with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import count_where

# The declared checks: model -> unique columns, not-null columns, accepted values.
UNIQUE = {
    "stg_pull_requests": ["pr_id", "pr_number"],
    "stg_commits": ["commit_sha"],
    "stg_issues": ["issue_id", "issue_number"],
    "dim_contributors": ["author_id"],
    "fact_pull_requests": ["pr_id", "pr_number"],
    "fact_commits": ["commit_sha"],
}
NOT_NULL = {
    "stg_pull_requests": ["pr_id", "pr_number", "pr_state", "author_id", "created_at"],
    "stg_commits": ["commit_sha", "commit_author_date", "commit_message"],
    "stg_issues": ["issue_id", "issue_number", "author_id"],
    "dim_contributors": ["author_id", "author_login"],
    "fact_pull_requests": ["pr_id", "pr_number", "author_id", "created_at"],
    "fact_commits": ["commit_sha", "commit_author_date"],
}
ACCEPTED = {
    "stg_pull_requests": {"pr_state": ["open", "closed"]},
    "stg_issues": {"issue_state": ["open", "closed"]},
    "dim_contributors": {"user_type": ["user", "non-user"]},
}
# Child model, column, parent model, parent column.
RELATIONSHIPS = [("fact_pull_requests", "author_id", "dim_contributors", "author_id")]

MODEL_ORDER = [
    "stg_pull_requests", "stg_commits", "stg_issues",
    "dim_contributors", "fact_pull_requests", "fact_commits",
]


def declared_checks() -> list[tuple[str, str, str]]:
    """(model, column_name, check_name) of every declared check, in declaration order."""
    out = []
    for m in MODEL_ORDER:
        out += [(m, c, "unique") for c in UNIQUE.get(m, [])]
        out += [(m, c, "not_null") for c in NOT_NULL.get(m, [])]
        out += [(m, c, "accepted_values") for c in ACCEPTED.get(m, {})]
        out += [(child, c, "relationships") for child, c, _, _ in RELATIONSHIPS if child == m]
    return out


def declared_columns(model: str) -> list[str]:
    """The columns of a model that some declared check reads."""
    return list(dict.fromkeys(column for name, column, _ in declared_checks() if name == model))


def duplicate_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, occurrences) for non-NULL values held by more than one row."""
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")
    return (
        pairs.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for each column, zeros included, in one pass."""
    agg = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    )
    return agg.select(stacked.alias("p")).select("p.*")


def rejected_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """(value, rows) of distinct non-NULL values outside the accepted list."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (repeats kept)."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


def check_unique_keys(models: dict[str, DataFrame]) -> DataFrame:
    """Every duplicated value of a declared unique column, with its count."""
    parts = [
        duplicate_values(models[m], cols).select(F.lit(m).alias("model"), "column_name", "value", "occurrences")
        for m, cols in UNIQUE.items()
    ]
    return _union(parts)


def check_not_null_columns(models: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared not-null column."""
    parts = [
        null_counts(models[m], cols).select(F.lit(m).alias("model"), "column_name", "null_rows")
        for m, cols in NOT_NULL.items()
    ]
    return _union(parts)


def check_accepted_values(models: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists, with how many rows hold each."""
    parts = [
        rejected_values(models[m], c, vals).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "rows"
        )
        for m, spec in ACCEPTED.items()
        for c, vals in spec.items()
    ]
    return _union(parts)


def check_relationships(models: dict[str, DataFrame]) -> DataFrame:
    """Pull request fact rows whose author has no contributor row."""
    return orphans(models["fact_pull_requests"], "author_id", models["dim_contributors"], "author_id").select(
        "pr_id", "author_id"
    )


def check_suite(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """All declared checks with failures, severity and a pass flag."""
    failures = []
    for m, cols in UNIQUE.items():
        failures.append(
            duplicate_values(models[m], cols)
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(m).alias("model"), "column_name", F.lit("unique").alias("check_name"), "failures")
        )
    for m, cols in NOT_NULL.items():
        failures.append(
            null_counts(models[m], cols).select(
                F.lit(m).alias("model"), "column_name", F.lit("not_null").alias("check_name"),
                F.col("null_rows").alias("failures"),
            )
        )
    for m, spec in ACCEPTED.items():
        for c, vals in spec.items():
            failures.append(
                rejected_values(models[m], c, vals).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("accepted_values").alias("check_name"), "failures",
                )
            )
    for child, c, parent, field in RELATIONSHIPS:
        failures.append(
            orphans(models[child], c, models[parent], field).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(child).alias("model"), F.lit(c).alias("column_name"),
                F.lit("relationships").alias("check_name"), "failures",
            )
        )
    declared = spark.createDataFrame(declared_checks(), "model string, column_name string, check_name string")
    keys = ["model", "column_name", "check_name"]
    found = _union(failures)
    out = declared.join(found, keys, "left").select(
        *keys,
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        F.lit("error").alias("severity"),
    )
    return out.withColumn("passed", F.col("failures") == 0)


def range_checks(fact_prs: DataFrame, fact_commits: DataFrame, max_lines: int = 500000) -> DataFrame:
    """Fact rows with a negative or implausibly large line count, one row per column."""
    checked = ["additions", "deletions", "total_changes"]

    def per_model(df: DataFrame, model: str, key) -> DataFrame:
        pairs = df.select(
            key.alias("record_key"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in checked])
            ).alias("p"),
        ).select(F.lit(model).alias("model"), "record_key", "p.column_name", "p.value")
        return pairs.where(F.col("value").isNotNull() & ((F.col("value") < 0) | (F.col("value") > max_lines)))

    return per_model(fact_prs, "fact_pull_requests", F.col("pr_id").cast("string")).unionByName(
        per_model(fact_commits, "fact_commits", F.col("commit_sha"))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the checks, over the marts SQL.
def _checks_sql(body: str) -> str:
    from devpulse.operators.marts import MARTS_CTE_SQL

    return MARTS_CTE_SQL + "\n" + body


def _unique_sql() -> str:
    parts = [
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for m, cols in UNIQUE.items() for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(CASE WHEN {c} IS NULL THEN 1 END) AS null_rows FROM {m}"
        for m, cols in NOT_NULL.items() for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _accepted_sql() -> str:
    parts = []
    for m, spec in ACCEPTED.items():
        for c, vals in spec.items():
            listed = ", ".join(f"'{v}'" for v in vals)
            parts.append(
                f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
                f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}) GROUP BY {c}"
            )
    return "\nUNION ALL\n".join(parts)


_ORPHANS = ("SELECT f.pr_id, f.author_id FROM fact_pull_requests f WHERE f.author_id IS NOT NULL "
            "AND NOT EXISTS (SELECT 1 FROM dim_contributors d WHERE d.author_id = f.author_id)")

CHECK_UNIQUE_KEYS_SQL = _checks_sql(_unique_sql())
CHECK_NOT_NULL_COLUMNS_SQL = _checks_sql(_not_null_sql())
CHECK_ACCEPTED_VALUES_SQL = _checks_sql(_accepted_sql())
CHECK_RELATIONSHIPS_SQL = _checks_sql(_ORPHANS)
CHECK_SUITE_SQL = _checks_sql(
    "SELECT * FROM ("
    "SELECT model, column_name, 'unique' AS check_name, count(*) AS failures FROM (" + _unique_sql() + ") GROUP BY 1, 2"
    "\nUNION ALL\nSELECT model, column_name, 'not_null', null_rows FROM (" + _not_null_sql() + ")"
    "\nUNION ALL\nSELECT model, column_name, 'accepted_values', count(*) FROM (" + _accepted_sql() + ") GROUP BY 1, 2"
    "\nUNION ALL\nSELECT 'fact_pull_requests', 'author_id', 'relationships', count(*) FROM (" + _ORPHANS + ")"
    ")"
)


def range_checks_sql(max_lines: int = 500000) -> str:
    parts = []
    for model, key in (("fact_pull_requests", "CAST(pr_id AS VARCHAR)"), ("fact_commits", "commit_sha")):
        for c in ("additions", "deletions", "total_changes"):
            parts.append(
                f"SELECT '{model}' AS model, {key} AS record_key, '{c}' AS column_name, CAST({c} AS BIGINT) AS value "
                f"FROM {model} WHERE {c} IS NOT NULL AND ({c} < 0 OR {c} > {max_lines})"
            )
    return _checks_sql("\nUNION ALL\n".join(parts))


RANGE_CHECKS_SQL = range_checks_sql()


def _declared_values_sql() -> str:
    rows = ", ".join(f"({i}, '{m}', '{c}', '{k}')" for i, (m, c, k) in enumerate(declared_checks()))
    return f"SELECT * FROM (VALUES {rows}) AS t(ord, model, column_name, check_name)"


CHECK_SUITE_FULL_SQL = _checks_sql(
    "SELECT d.model, d.column_name, d.check_name, CAST(coalesce(f.failures, 0) AS BIGINT) AS failures, "
    "'error' AS severity, coalesce(f.failures, 0) = 0 AS passed FROM (" + _declared_values_sql() + ") d "
    "LEFT JOIN (" + CHECK_SUITE_SQL[len(_checks_sql("")):] + ") f USING (model, column_name, check_name)"
)
