"""Reading source tables with their declared schemas.

Production sources are relational databases (JDBC), document stores and brokers; the same
entry point reads Parquet extracts of them. Reads are lazy: filters and projections written
by the operators reach the scan (Parquet predicate pushdown, column pruning, JDBC query
pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.session import use_utc


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, fmt: str, options: dict, schema: T.StructType,
                path: str | None = None) -> DataFrame:
    """Read one relational table and conform it to its entity schema.

    ``fmt`` is any Spark data source. For ``jdbc`` pass ``url``, ``dbtable`` and, to read in
    parallel, ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``;
    connection secrets come from the caller. File formats read with the declared schema.
    """
    use_utc(spark)
    reader = spark.read.format(fmt).options(**options)
    if fmt == "jdbc":
        df = reader.load()
        return conform(df, schema)
    reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read source table ``name`` from a folder of Parquet extracts with its declared schema."""
    return read_source(spark, "parquet", {}, schemas.TABLES[name], table_path(base, name))


class Tables:
    """Lazy access to the source tables of one folder: ``Tables(spark, base).tickets``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Register frames as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
