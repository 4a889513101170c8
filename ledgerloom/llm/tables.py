"""Shared plumbing of the text operators: reading tables, typed results and cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table written once to the cluster's shared folder and read back.

    Later stages start from the files, so a lost executor costs one read
    instead of the work that led to the table.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def carried(df: DataFrame, **columns: str) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, next to the named working columns.

    Working columns can then never clash with a column the caller brought.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     *[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
