"""Raw tables: scans, full refresh, conditional load, views and audits.

A refreshed table lives below a fixed location as one folder per refresh
(``refresh=<time>-<id>``); the catalogue entry points at the newest complete
one and is moved on in one step.  A refresh never deletes or overwrites earlier files, so a reader of the
previous version is never cut off and a failed refresh leaves the table as it
was.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw observations under their declared nine columns."""
    return conform_observations(read_table(spark, tables_dir, "price_observations"))


def conform_observations(df: DataFrame) -> DataFrame:
    """Project and cast to the declared observation schema, in stored order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.table(table)


REFRESH_PREFIX = "refresh="


def _complete_refreshes(spark: SparkSession, location: str) -> list[str]:
    """Names of the finished refresh folders under ``location``, oldest first."""
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    done = [
        n for n in names
        if n.startswith(REFRESH_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(location, n, "_SUCCESS")))
    ]
    return sorted(done)


def current_refresh(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest complete refresh of the table stored at ``location``."""
    done = _complete_refreshes(spark, location)
    return os.path.join(location, done[-1]) if done else None


def new_refresh(location: str) -> str:
    """A folder for the next refresh of what is stored at ``location``."""
    return os.path.join(location, f"{REFRESH_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def path_exists(spark: SparkSession, location: str) -> bool:
    """True when the file or folder exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def register_table(spark: SparkSession, table: str, location: str) -> bool:
    """Make a table stored at ``location`` readable by name in this session.

    A new session's catalog may have forgotten a table that an earlier
    session wrote; re-register it over its newest complete refresh.  Returns
    True when the table is now known.
    """
    if spark.catalog.tableExists(table):
        return True
    current = current_refresh(spark, location)
    if current is None:
        return False
    spark.catalog.createTable(table, path=current, source="parquet")
    return True


def _drop_entry(spark: SparkSession, table: str) -> None:
    """Forget what the catalogue knows under the name; the files stay.

    A temporary view may shadow a stored table of the same name, so there can
    be two entries.  A managed table is refused, as its data would go with it.
    """
    for _ in range(2):
        if not spark.catalog.tableExists(table):
            break
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table; refusing to drop it with its data")
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def replace_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Full refresh: store ``df`` as a new refresh under ``location`` and point the table at it.

    The rows go to a new folder first.  A table that is known with the same
    columns is then re-pointed in one step, so its name can be read all along:
    the old rows until then, the new ones afterwards.  With other columns, or
    behind a temporary view, its catalogue entry is made anew.  Returns a
    one-row frame with the stored row count, read back by name.
    """
    spark = df.sparkSession
    folder = new_refresh(location)
    df.write.mode("errorifexists").parquet(folder)
    columns = [(field.name, field.dataType) for field in spark.read.parquet(folder).schema]
    known = spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "EXTERNAL"
    if known and [(field.name, field.dataType) for field in spark.table(table).schema] == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_escaped(folder)}'")
    else:
        _drop_entry(spark, table)
        spark.catalog.createTable(table, path=folder, source="parquet")
    return spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))


def _escaped(text: str) -> str:
    """Text for use between single quotes in SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ensure_loaded(spark: SparkSession, csv_path: str, table: str, location: str, reader) -> tuple[bool, DataFrame]:
    """Load the CSV into the table only when the table is missing or empty.

    Fails when the CSV is absent, whatever the table holds.  An existing
    table written by an earlier session is re-registered, not reloaded.
    ``reader(spark, path)`` parses the CSV.  Returns whether a load happened
    and the table's row count as a one-row frame.
    """
    if not path_exists(spark, csv_path):
        raise FileNotFoundError(f"observation CSV not found: {csv_path}")
    known = register_table(spark, table, location)
    if known and not spark.table(table).isEmpty():
        return False, spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
    return True, replace_table(reader(spark, csv_path), table, location)


def publish_views(obs: DataFrame, staged: DataFrame, history: DataFrame) -> DataFrame:
    """Register raw_products, stg_products and product_price_history for SQL.

    Returns one row per name with the count a SQL query over it returns.
    """
    spark = obs.sparkSession
    views = {"raw_products": obs, "stg_products": staged, "product_price_history": history}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}") for name in views
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_audit(df: DataFrame) -> DataFrame:
    """Stored row count and column list of a loaded table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "columns", F.array(*[F.lit(c) for c in df.columns])
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A few rows of a table, in ``order_by`` order when given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


# Reference SQL (DuckDB) for the table operations.
TABLE_SCAN_SQL = "SELECT " + ", ".join(OBSERVATION_COLUMNS) + " FROM price_observations"
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM price_observations"
LOAD_AUDIT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count, ["
    + ", ".join(f"'{c}'" for c in OBSERVATION_COLUMNS)
    + "] AS columns FROM price_observations"
)


def publish_views_sql(history_sql: str) -> str:
    """Reference SQL for the view counts, given the history query text."""
    return f"""
    SELECT 'raw_products' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM price_observations
    UNION ALL SELECT 'stg_products', CAST(count(*) AS BIGINT) FROM price_observations
    UNION ALL SELECT 'product_price_history', CAST(count(*) AS BIGINT) FROM ({history_sql})
    """
