"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

DRY_RUN_URL_SETTING = "spark.shiftgauge.rehearsal.jdbcUrl"


@dataclass(frozen=True)
class Database:
    """A JDBC database, which must be reachable from every executor.

    Attributes:
        properties: additional Spark JDBC options, such as `user` and `password`.
        connections: maximum number of concurrent JDBC connections.
        batch_size: rows per insert or fetch.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read_query(self, query: str) -> DataFrame:
        """Push a query down to the database and read the result over one connection."""
        return self._reader().option("query", query).load()

    def read_table(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table, in parallel ranges of the integer column `partition_col` if given."""
        reader = self._reader().option("dbtable", table)
        if partition_col is not None:
            bounds_query = f'SELECT MIN("{partition_col}") AS low, MAX("{partition_col}") AS high FROM {table}'
            low, high = self.read_query(bounds_query).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=partition_col, lowerBound=low, upperBound=high
                )
        return reader.load()

    def append(self, table: str, df: DataFrame) -> None:
        """Append the rows, creating the table if it does not exist."""
        self._writer(table, df).mode("append").save()

    def replace(self, table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Truncate and reload the table, preserving its schema, indexes and grants.

        Tasks commit independently, so a task that fails just after committing is retried and
        writes duplicates. A row count check after the write detects this and triggers a reload.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self._writer(table, df).option("truncate", True).mode("overwrite").save()
            actual_count = self.read_query(
                f"SELECT COUNT(*) AS row_count FROM {table}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows after {expected_count} were written to it."
        )

    def _options(self) -> dict:
        return {"url": self.url, "numPartitions": self.connections, **self.properties}

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options(), fetchsize=self.batch_size
        )

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        # Without this shuffle, coalescing to the connection limit would cap upstream parallelism.
        writer = df.repartition(self.connections).write.format("jdbc")
        return writer.options(
            **self._options(), dbtable=table, batchsize=self.batch_size
        )


def get_dry_run_database(spark: SparkSession) -> Database:
    """Return the database configured for dry runs, defaulting to an in-memory database.

    The default uses the embedded Derby engine bundled with Spark. It runs without a server, so
    executors in other processes cannot reach it. On a cluster, set `DRY_RUN_URL_SETTING`.
    """
    url = spark.conf.get(DRY_RUN_URL_SETTING, None)
    if url is None:
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return Database(
            spark, "jdbc:derby:memory:shiftgauge;create=true", connections=4
        )
    return Database(spark, url)
