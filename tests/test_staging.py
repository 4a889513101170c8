import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.quality import check_not_null, check_unique
from ledgerloom.schemas import PAYLOADS_SCHEMA


def payloads(spark, docs):
    # Made-up landing documents for the test, including deliberately broken ones.
    return spark.createDataFrame([(d,) for d in docs], PAYLOADS_SCHEMA)


def test_starter_key_checks(spark):
    # The starter table: ids 1 and NULL.
    starter = spark.range(1).select(F.lit(1).alias("id")).unionByName(
        spark.range(1).select(F.lit(None).cast("int").alias("id")))
    assert check_unique(starter, ["id"]).count() == 0
    assert check_not_null(starter, "id").count() == 1
    view = starter.filter(F.col("id") == 1)
    assert check_unique(view, ["id"]).count() == 0 and check_not_null(view, "id").count() == 0
