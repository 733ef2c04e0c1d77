from pyspark.sql import functions as F

from tablesync.operators.transforms import drop_length_limits
from tablesync.sources.jdbc import quoted_for


def test_columns_are_quoted_for_each_database(spark):
    assert quoted_for(spark, "jdbc:mysql://source/shop", "id") == "`id`"
    assert quoted_for(spark, "jdbc:postgresql://source/shop", "id") == '"id"'


def test_drop_length_limits(spark):
    df = spark.createDataFrame([("a",)], "s string").select(F.col("s").alias("s", metadata={"__CHAR_VARCHAR_TYPE_STRING": "varchar(3)"}))
    out = drop_length_limits(df)
    assert out.schema["s"].metadata == {}
