"""Publishing: staging views, versioned tables in the warehouse, ad hoc SQL.

Published tables are never overwritten. A release writes its tables to new folders and then names them all in
one small file, which makes them current at once; until then, and if anything fails before, readers keep the
release before. Older releases stay readable. Raw tables, which only grow, are plain folders
(``<warehouse>/<layer>/<name>``). Both kinds are registered as external tables ``<layer>.<name>``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.session import warehouse_root

RELEASE_SCHEMA = "release long, id string, layer string, name string, path string, columns string"


class Release:
    """Tables that are written one by one and become current together."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.id = uuid.uuid4().hex
        self.tables: dict[tuple[str, str], StructType] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.warehouse.root}/releases/{self.id}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store a table of this release and return it as stored; others don't see it yet."""
        df.write.parquet(self.path(layer, name))
        self.tables[layer, name] = df.schema
        return self.warehouse.spark.read.schema(df.schema).parquet(self.path(layer, name))

    def publish(self) -> int:
        """Make all tables of this release current and return the release's number."""
        wh = self.warehouse
        number = (wh.releases().agg(F.max("release")).first()[0] or 0) + 1
        rows = [(number, self.id, layer, name, self.path(layer, name), schema.json()) for (layer, name), schema in self.tables.items()]
        wh.spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1).write.json(f"{wh.releases_path}/{self.id}")
        for (layer, name), schema in self.tables.items():
            wh.register(layer, name, self.path(layer, name), schema)
        return number


class Warehouse:
    """Layered table store rooted at a shared folder (default: the session warehouse)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.releases_path = f"{self.root}/releases/published"

    def path(self, layer: str, name: str) -> str:
        """The folder of a table that only grows."""
        return f"{self.root}/{layer}/{name}"

    def register(self, layer: str, name: str, path: str, schema: StructType) -> None:
        """Point catalog entry ``layer.name`` at a stored folder."""
        full, location = f"{layer}.{name}", path.replace("'", "\\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        if self.spark.catalog.tableExists(full) and self.spark.table(full).schema.simpleString() != schema.simpleString():
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({schema.toDDL()}) USING parquet LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(full)

    def releases(self) -> DataFrame:
        """One row per release and table: where each version of each table lies."""
        try:
            return self.spark.read.schema(RELEASE_SCHEMA).option("recursiveFileLookup", "true").json(self.releases_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RELEASE_SCHEMA)

    def published(self, release: int | None = None) -> dict[str, DataFrame]:
        """The tables (``layer.name``) as of a release, by default the newest.

        All of them come from one look at the releases, so tables that were published together are never mixed
        with those of another release. If two publishers took the same number, the greater id counts.
        """
        found = self.releases() if release is None else self.releases().where(F.col("release") <= release)
        newest = found.groupBy("layer", "name").agg(F.max(F.struct("release", "id", "path", "columns")).alias("at"))
        tables = {}
        for row in newest.collect():
            schema = StructType.fromJson(json.loads(row["at"]["columns"]))
            tables[f"{row.layer}.{row['name']}"] = self.spark.read.schema(schema).parquet(row["at"]["path"])
        return tables

    def publish_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace ``layer.name`` in full with ``df`` and return the stored table."""
        release = Release(self)
        stored = release.write(df, layer, name)
        release.publish()
        return stored

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows to a table that only grows."""
        df.write.mode("append").parquet(self.path(layer, name))
        self.register(layer, name, self.path(layer, name), df.schema)

    def create_if_absent(self, layer: str, name: str, schema: StructType) -> None:
        """Create an empty growing table with ``schema`` unless one exists."""
        if not self.exists(layer, name):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(layer, name))
        self.register(layer, name, self.path(layer, name), schema)

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def table(self, layer: str, name: str) -> DataFrame:
        """A growing table."""
        return self.spark.read.parquet(self.path(layer, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def table_query(spark: SparkSession, sql: str) -> DataFrame:
    """Read-only ad hoc SQL over published views and tables."""
    return spark.sql(sql)
