"""Catalog profiles of tables: per column its type, rows, NULLs, distinct values, min and max.

Each table is profiled in one scan; the per-column results are then turned into rows with
``inline``. Values are rendered as text the way a catalog shows them:
numbers in plain decimal with their scale, booleans as false/true, timestamps in UTC as
``YYYY-MM-DD HH:MM:SS`` with a fraction only when it is non-zero (trailing zeros dropped),
strings compared by code point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.frames import count_where
from eventlake.schemas import TABLES

# Sketches have 2 to this power registers: 4096 give a standard error of 1.6%.
SKETCH_SIZE = 12
NESTED = (T.StructType, T.ArrayType, T.MapType)


def _is_scalar(dtype: T.DataType) -> bool:
    return not isinstance(dtype, NESTED)


def _sketched_distinct(c: Column, dtype: T.DataType) -> Column:
    """Distinct non-NULL values by a mergeable sketch: exact for few values, within some percent for many."""
    value = c if isinstance(dtype, (T.LongType, T.IntegerType, T.StringType)) else c.cast("string")
    count = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_SIZE)), F.lit(0)).cast("bigint")
    # Sketches leave out the empty string.
    return count + F.coalesce(F.max((c == "").cast("bigint")), F.lit(0)) if isinstance(dtype, T.StringType) else count


def _exact_stats(df: DataFrame) -> DataFrame:
    """Statistics of all columns in one row, from the number of rows with each value of each column.

    Such counts are kept in hash tables that hold a value once. Distinct counts beside the minimum or
    maximum of a string would have every task sort all its rows, once per column. Of nested columns
    only the NULLs are counted.
    """
    names = [f"_c{i}" for i in range(len(df.columns))]
    values = [F.col(f"`{f.name}`") if _is_scalar(f.dataType) else F.when(F.col(f"`{f.name}`").isNotNull(), True) for f in df.schema]
    counted = df.select(*[value.alias(name) for value, name in zip(values, names)]).groupingSets([[name] for name in names], *names).agg(
        F.count(F.lit(1)).alias("_count"), F.grouping(names[0]).alias("_other"))
    # A column is NULL in the sets of the others, so its aggregates only see its own values.
    rows = F.coalesce(F.sum(F.when(F.col("_other") == 0, F.col("_count"))), F.lit(0))
    aggs = [rows.alias("_rows")]
    for i, name in enumerate(names):
        c = F.col(name)
        filled = F.coalesce(F.sum(F.when(c.isNotNull(), F.col("_count"))), F.lit(0))
        aggs += [(rows - filled).alias(f"_n{i}"), count_where(c.isNotNull()).alias(f"_d{i}"),
                 F.min(c).cast("string").alias(f"_lo{i}"), F.max(c).cast("string").alias(f"_hi{i}")]
    return counted.agg(*aggs)


def _sketched_stats(df: DataFrame) -> DataFrame:
    """Statistics of all columns in one row, with distinct counts from sketches."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(count_where(c.isNull()).alias(f"_n{i}"))
        if _is_scalar(field.dataType):
            aggs += [_sketched_distinct(c, field.dataType).alias(f"_d{i}"), F.min(c).cast("string").alias(f"_lo{i}"),
                     F.max(c).cast("string").alias(f"_hi{i}")]
    return df.agg(*aggs)


def profile_table(df: DataFrame, table_name: str, exact: bool = True) -> DataFrame:
    """One row per top-level column of ``df``, with ``distinct_count`` or, from sketches, ``approx_distinct``."""
    stats = _exact_stats(df) if exact else _sketched_stats(df)
    rows = []
    for i, field in enumerate(df.schema.fields):
        scalar = _is_scalar(field.dataType)
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"),
            (F.col(f"_d{i}") if scalar else F.lit(None).cast("bigint")).alias("distinct_count" if exact else "approx_distinct"),
            (F.col(f"_lo{i}") if scalar else F.lit(None).cast("string")).alias("min_value"),
            (F.col(f"_hi{i}") if scalar else F.lit(None).cast("string")).alias("max_value"),
        ))
    return stats.select(F.inline(F.array(*rows)))


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact profiles of several tables, stacked."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


def approx_table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles with approximate distinct counts, each table in one pass without a shuffle of its values."""
    return reduce(DataFrame.unionByName, [profile_table(df, name, exact=False) for name, df in tables.items()])


def _sql_value(col: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.TimestampType):
        return f"rtrim(rtrim(strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
    return f"CAST({col} AS VARCHAR)"


def profiles_sql(schemas: dict[str, T.StructType]) -> str:
    """DuckDB statement of the exact profiles of tables with the given schemas."""
    parts = []
    for table, schema in schemas.items():
        for field in schema.fields:
            col = f'"{field.name}"'
            if _is_scalar(field.dataType):
                extra = (f"COUNT(DISTINCT {col}), {_sql_value(f'MIN({col})', field.dataType)}, "
                         f"{_sql_value(f'MAX({col})', field.dataType)}")
            else:
                extra = "CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)"
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                         f"'{field.dataType.simpleString()}' AS data_type, COUNT(*) AS row_count, "
                         f"COUNT(*) - COUNT({col}) AS null_count, {extra} FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT table_name, column_name, data_type, row_count, null_count, col5 AS distinct_count, "
            f"col6 AS min_value, col7 AS max_value FROM ({body}) "
            f"AS t(table_name, column_name, data_type, row_count, null_count, col5, col6, col7)")


# What table_profiles returns for the ten source tables.
TABLE_PROFILES_SQL = profiles_sql(TABLES)
