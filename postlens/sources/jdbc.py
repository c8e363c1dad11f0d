"""Read and write serving tables in an external SQL database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, lit, to_json

from postlens.schema import POST_KEY, POST_TYPES
from postlens.sources.serving import validate_identifier


class JdbcStore:
    """A serving store backed by a JDBC database.

    Every executor must be able to reach ``url`` and have the JDBC driver on its classpath.
    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. At most ``connections``
    tasks access the database concurrently. ``hashtags`` is stored as JSON text, since few databases
    support arrays.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._options = dict(options or {})
        self._connections = connections

    def exists(self, table: str) -> bool:
        """Return whether the table exists, allowing for the database's identifier case folding."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            for candidate in {table, table.upper(), table.lower()}:
                with closing(
                    metadata.getTables(None, None, candidate, None)
                ) as result_set:
                    while result_set.next():
                        if result_set.getString("TABLE_NAME") == candidate:
                            return True
        return False

    def read(self, table: str) -> DataFrame:
        """Read the live table, in parallel by id range if it has an ``id`` column."""
        rows = self._reader(validate_identifier(table)).load()
        if "id" in rows.columns:
            [id_col] = self._quoted(["id"])
            bounds_query = (
                f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds"
            )
            min_id, max_id = self._reader(bounds_query).load().first()
            if min_id != max_id:
                bounds = {"lowerBound": min_id, "upperBound": max_id}
                reader = self._reader(table).option("numPartitions", self._connections)
                rows = reader.load(partitionColumn="id", **bounds)
        if "hashtags" in rows.columns:
            rows = rows.withColumn(
                "hashtags", from_json("hashtags", POST_TYPES["hashtags"])
            )
        return rows

    def replace(
        self, table: str, rows: DataFrame, companies: Sequence[str] | None = None
    ) -> None:
        """Overwrite the rows for ``companies`` (all rows by default) in one transaction."""
        with self._loading(table, rows) as (connection, _):
            if companies is None:
                _execute(connection, f"DELETE FROM {table}")
            else:
                [company_col] = self._quoted(["company"])
                for company in companies:
                    _execute(
                        connection,
                        f"DELETE FROM {table} WHERE {company_col} = ?",
                        company,
                    )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows in one transaction."""
        self.replace(table, rows, companies=[])

    def merge(self, table: str, rows: DataFrame) -> None:
        """Upsert posts by company and id in one transaction."""
        with self._loading(table, rows) as (connection, staging_table):
            join_condition = " AND ".join(
                f"{staging_table}.{key} = {table}.{key}"
                for key in self._quoted(POST_KEY)
            )
            delete_condition = (
                f"EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
            )
            _execute(connection, f"DELETE FROM {table} WHERE {delete_condition}")

    @contextmanager
    def _loading(self, table: str, rows: DataFrame) -> Iterator:
        """Stage ``rows`` and yield ``(connection, staging_table)`` in an open transaction.

        The staged rows are inserted into ``table`` when the block succeeds. Spark tasks commit
        independently, so staging prevents readers of ``table`` from seeing a partial load.
        """
        if "hashtags" in rows.columns:
            rows = rows.withColumn("hashtags", to_json("hashtags"))
        if not self.exists(validate_identifier(table)):
            self._create(table, rows.where(lit(False)))
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(self._quoted(rows.columns))
        try:
            self._create(staging_table, rows)
            # A task that is retried after committing inserts duplicate rows.
            [staged_count] = (
                self._reader(f"(SELECT COUNT(*) AS n FROM {staging_table}) staged")
                .load()
                .first()
            )
            if staged_count != rows.count():
                raise RuntimeError(
                    f"Loading {table} repeated rows; the table was left as it is"
                )
            with self._connect() as connection:
                yield connection, staging_table
                insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                _execute(connection, insert_sql)
        finally:
            if self.exists(staging_table):
                with self._connect() as connection:
                    _execute(connection, f"DROP TABLE {staging_table}")

    def _create(self, table: str, rows: DataFrame) -> None:
        writer = rows.write.options(batchsize=10_000, numPartitions=self._connections)
        if "company" in rows.columns:
            # Some databases can't compare the unbounded text type that strings map to by default.
            writer = writer.option("createTableColumnTypes", "company VARCHAR(255)")
        writer.options(**self._options).save(
            format="jdbc", url=self._url, dbtable=table
        )

    def _reader(self, dbtable: str) -> DataFrameReader:
        reader = self._spark.read.format("jdbc").option("fetchsize", 10_000)
        return reader.options(**self._options, url=self._url, dbtable=dbtable)

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [quote + column.replace(quote, quote * 2) + quote for column in columns]

    @contextmanager
    def _connect(self) -> Iterator:
        """Yield a connection that commits on success and rolls back on failure."""
        java = self._spark.sparkContext._gateway.jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()


def _execute(connection, sql: str, *params: str) -> None:
    with closing(connection.prepareStatement(sql)) as statement:
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        statement.executeUpdate()
