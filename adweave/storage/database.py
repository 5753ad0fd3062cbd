"""Publish reports to a relational database over JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.storage.scratch import materialize, is_local_mode

SETTING_PREFIX = "spark.adweave.jdbc."

# These databases cannot compare Spark's default unbounded text type, so use VARCHAR instead.
_MAX_VARCHAR_LENGTH = {"derby": 32672, "db2": 32672, "oracle": 4000}
# Cap write parallelism so a large cluster does not open one connection per core.
_WRITE_OPTIONS = {"numPartitions": "8", "batchsize": "5000"}


@dataclass(frozen=True)
class ReportTable:
    """A JDBC report table, created on first write.

    Executors write to a staging table, which is copied to the target in a single transaction.
    Readers never see a partial report, and Spark task retries do not create duplicate rows.
    """

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, table_setting: str) -> "ReportTable":
        """From ``spark.adweave.jdbc.url``, ``.user``, ``.password``, ``.driver`` and the setting
        that names the table."""
        keys = ("url", table_setting, "user", "password", "driver")
        settings = {key: spark.conf.get(SETTING_PREFIX + key, None) for key in keys}
        url = settings.pop("url")
        table_name = settings.pop(table_setting)
        if not (url and table_name):
            raise ValueError(
                f"set {SETTING_PREFIX}url and {SETTING_PREFIX}{table_setting}"
            )
        return cls(
            url, table_name, {key: value for key, value in settings.items() if value}
        )

    @classmethod
    def configured_or_embedded(
        cls, spark: SparkSession, table_setting: str
    ) -> "ReportTable":
        """Return the configured table, or a new Derby table in local mode if no URL is set.

        The fallback uses Spark's bundled in-memory Derby and is intended for trial runs. It is not
        visible to other processes, so a cluster requires an external database.
        """
        if spark.conf.get(SETTING_PREFIX + "url", None) or not is_local_mode(spark):
            return cls.configured(spark, table_setting)
        return cls(
            "jdbc:derby:memory:adweave;create=true",
            f"report_{uuid.uuid4().hex[:12]}",
            {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table over JDBC."""
        return spark.read.jdbc(self.url, self.name, properties=dict(self.properties))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._publish(df, first=[f"DELETE FROM {self.name}"])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._publish(df, first=[])

    def _publish(self, df: DataFrame, first: Sequence[str]) -> None:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        numbered_df = materialize(
            df.withColumn("row_no", F.monotonically_increasing_id())
        )
        self._write(numbered_df.drop("row_no").limit(0), self.name, "ignore")
        self._write(numbered_df, staging_table, "errorifexists")
        with closing(self._connect(df.sparkSession)) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(quote + name + quote for name in df.columns)
            insert_sql = (
                f"INSERT INTO {self.name} ({columns}) "
                f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
            )
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            try:
                for sql in (*first, insert_sql):
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()
                statement.executeUpdate(f"DROP TABLE {staging_table}")
                connection.commit()

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        properties = {**_WRITE_OPTIONS, **self.properties}
        max_length = _MAX_VARCHAR_LENGTH.get(self.url.split(":")[1])
        column_types = [
            f"{name} VARCHAR({max_length})"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        if max_length and column_types:
            properties["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(self.url, table_name, mode, properties)

    def _connect(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
