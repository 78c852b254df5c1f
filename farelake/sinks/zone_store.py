"""Where the zone table lives: a table in a Spark catalog, or a table in a
relational database reached over JDBC.

Both stores offer the same few calls: create the namespace and table when
absent (leaving an existing one untouched), read it, append rows and
replace its contents.  The zone load and upsert jobs use only these calls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import ZONE_ATTRIBUTES, ZONE_KEY, ZONE_SCHEMA

ZONE_COLUMNS = (ZONE_KEY,) + ZONE_ATTRIBUTES


def _conform(df: DataFrame) -> DataFrame:
    return df.select(F.col(ZONE_KEY).cast("int").alias(ZONE_KEY), *[F.col(a).cast("string").alias(a) for a in ZONE_ATTRIBUTES])


@dataclass
class CatalogZoneStore:
    """The zone table as ``namespace.table`` in the session's catalog.

    ``location`` is the folder of the namespace's files, which every executor
    must reach."""

    spark: SparkSession
    namespace: str
    location: str
    table: str = "taxi_zone_lookup"

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.table}"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.namespace) and self.spark.catalog.tableExists(self.name)

    def create_if_absent(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION '{self.location}'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"({ZONE_KEY} INT NOT NULL, {', '.join(a + ' STRING' for a in ZONE_ATTRIBUTES)}) USING parquet"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*ZONE_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        _conform(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Replace the contents.  ``rows`` must not read this table lazily:
        checkpoint them first."""
        _conform(rows).write.insertInto(self.name, overwrite=True)


@dataclass
class JdbcZoneStore:
    """The zone table in a relational database, through Spark's JDBC source.

    ``properties`` carries user, password and driver; ``batch_size`` rows go
    in each insert batch."""

    spark: SparkSession
    url: str
    namespace: str
    table: str = "taxi_zone_lookup"
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 500

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.table}"

    def _writer(self, rows: DataFrame, mode: str):
        return (_conform(rows).write.mode(mode).option("batchsize", self.batch_size)
                .option("createTableColumnTypes", f"{ZONE_KEY} INTEGER"))

    def exists(self) -> bool:
        try:
            self.read().schema
            return True
        except Exception:
            return False

    def create_if_absent(self) -> None:
        # Spark's JDBC writer creates the table from the DataFrame schema and,
        # in "ignore" mode, leaves an existing table untouched.
        empty = self.spark.createDataFrame([], ZONE_SCHEMA)
        self._writer(empty, "ignore").jdbc(self.url, self.name, properties=self.properties)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.name, properties=self.properties).select(*ZONE_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        self._writer(rows, "append").jdbc(self.url, self.name, properties=self.properties)

    def replace(self, rows: DataFrame) -> None:
        (self._writer(rows, "overwrite").option("truncate", "true")
         .jdbc(self.url, self.name, properties=self.properties))


ZoneStore = CatalogZoneStore | JdbcZoneStore
