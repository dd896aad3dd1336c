"""Read the source extracts from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import BRONZE_DDL, bronze_schema


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``source_dir`` as it is stored."""
    return spark.read.parquet(table_path(source_dir, name))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source extract and present it with its declared bronze column types.

    Columns are selected by name in declared order, so a scan of the source reads only
    these columns, and each is cast to its declared type (a no-op when the file already
    stores it so).  Rows with a value outside its type are left out.
    """
    typed = read_typed(spark, source_dir, name)
    return typed.where(F.col("_misfit").isNull()).drop("_misfit") if "_misfit" in typed.columns else typed


def read_typed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Like ``read_source``, but with all rows.

    If the file stores some columns with other types, ``_misfit`` holds the JSON text of
    those values for each row in which one does not fit its declared type, else NULL.
    """
    df = read_table(spark, source_dir, name)
    if name not in BRONZE_DDL:
        return df
    schema = bronze_schema(name)
    stored = dict(df.dtypes)
    cols, retyped, misfit = [], [], F.lit(False)
    for field in schema.fields:
        c = F.col(field.name)
        if stored.get(field.name) != field.dataType.simpleString():
            c = c.try_cast(field.dataType)
            retyped.append(field.name)
            misfit = misfit | (F.col(field.name).isNotNull() & c.isNull())
        cols.append(c.alias(field.name))
    if retyped:
        cols.append(F.when(misfit, F.to_json(F.struct(*retyped))).alias("_misfit"))
    return df.select(*cols)
