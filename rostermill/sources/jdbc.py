"""Parallel table writes and partitioned query reads over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rostermill.core.scratch import materialize, is_local_mode
from rostermill.core.spec import TableSpec
from rostermill.operators.columns import conform_to_schema

SETTINGS_PREFIX = "spark.rostermill.jdbc."
REQUIRED_SETTINGS = ("url", "user", "password")
DEFAULT_CONNECTIONS = 8
MAX_APPEND_ATTEMPTS = 3

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


def get_jdbc_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's ``spark.rostermill.jdbc.*`` settings with the prefix removed."""
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


class Database:
    """A JDBC database client.

    Args:
        settings: ``url``, ``user`` and ``password``; optionally ``connections`` (the maximum
            number of concurrent connections) and any Spark JDBC data source option.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, str]):
        if missing := [name for name in REQUIRED_SETTINGS if not settings.get(name)]:
            names = ", ".join(SETTINGS_PREFIX + name for name in missing)
            raise ValueError(f"Database settings are missing: {names}")
        self.spark = spark
        self._options = {"batchsize": "10000", "fetchsize": "10000", **settings}
        self._url = self._options.pop("url")
        self.connections = int(self._options.pop("connections", DEFAULT_CONNECTIONS))

    def create_table(self, spec: TableSpec) -> None:
        """Create a table with its primary key if it does not exist. Column names are quoted."""
        text_type = "CLOB" if self._url.startswith("jdbc:derby:") else "TEXT"
        sql_types = {"string": text_type, "double": "DOUBLE PRECISION"}
        columns = [
            f'"{name}" {sql_types.get(dtype, dtype)}{" NOT NULL" if spec.is_required(name) else ""}'
            for name, dtype in spec.columns.items()
        ]
        key = ", ".join(f'"{name}"' for name in spec.key)
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            table_name = (
                spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else spec.name
            )
            if not metadata.getTables(
                None, connection.getSchema(), table_name, None
            ).next():
                statement = f"CREATE TABLE {spec.name} ({', '.join(columns)}, PRIMARY KEY ({key}))"
                connection.createStatement().executeUpdate(statement)

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Append rows whose keys are not yet in the table, creating the table if needed.

        Each task commits independently. If a task is lost after committing, the primary key keeps
        its retry from inserting duplicates, and the next append attempt writes only missing rows.
        """
        conformed_df = conform_to_schema(df, spec)
        self.create_table(spec)
        for attempts_left in reversed(range(MAX_APPEND_ATTEMPTS)):
            try:
                return self._append_missing(conformed_df, spec)
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def read_table(self, name: str) -> DataFrame:
        """Read a table over a single connection, with predicate pushdown and column pruning."""
        return self.spark.read.jdbc(self._url, name, properties=self._options)

    def read_query(
        self, query: str, partition_column: str, bounds: Sequence[int]
    ) -> DataFrame:
        """Read a query in parallel, using one connection per range of an integer column.

        The ranges are split at ``bounds`` and cover every value, including null, exactly once.
        """
        subquery = f"({query}) AS source_query"
        if not bounds:
            return self.read_table(subquery)
        bounds, column = (
            sorted({int(bound) for bound in bounds}),
            f'"{partition_column}"',
        )
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in zip(bounds, bounds[1:])
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self._url, subquery, predicates=predicates, properties=self._options
        )

    def even_cuts(self, df: DataFrame, column: str) -> list[int]:
        """Return approximate quantile partition bounds. Equal-width ranges skew on sparse ids."""
        quantiles = ", ".join(
            str(i / self.connections) for i in range(self.connections)
        )
        [bounds] = df.selectExpr(
            f"percentile_approx({column}, array({quantiles}), 1000)"
        ).first()
        return (bounds or [])[1:]

    def _append_missing(self, df: DataFrame, spec: TableSpec) -> None:
        key = list(spec.key)
        if not self.read_table(spec.name).isEmpty():
            bounds = self.even_cuts(df, key[0])
            existing_df = self.read_query(
                f"SELECT * FROM {spec.name}", key[0], bounds
            ).select(*key)
            # Materialize first so a retried task cannot read keys while other tasks insert.
            df = materialize(df.join(existing_df, key, "left_anti"))
        # Disjoint, sorted key ranges avoid index page contention between connections.
        partitioned_df = df.repartitionByRange(
            self.connections, *key
        ).sortWithinPartitions(*key)
        partitioned_df.write.jdbc(self._url, spec.name, "append", self._options)

    def _connect(self) -> JavaObject:
        if driver_class := self._options.get("driver"):
            # DriverManager cannot find drivers passed with --jars until Spark registers them.
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(driver_class)
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        return java.sql.DriverManager.getConnection(self._url, properties)


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, or a temporary one in local mode with no JDBC settings.

    The temporary database is an in-memory instance of Spark's bundled Derby, dropped on exit.
    It opens no port, so remote executors cannot reach it and a cluster requires JDBC settings.
    """
    settings = get_jdbc_settings(spark)
    if settings or not is_local_mode(spark):
        yield Database(spark, settings)
        return
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Embedded Derby does not authenticate; these placeholders satisfy the required settings.
        yield Database(spark, {"url": url, "user": "app", "password": "unchecked"})
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
