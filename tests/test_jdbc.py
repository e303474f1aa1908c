"""Test the arguments passed to Spark's JDBC reader and writer, using mocks and a dummy URL instead of a database."""

from unittest.mock import patch

from pyspark.sql import DataFrameReader, DataFrameWriter

from rotunda.sources.jdbc import serialize_nested_columns, read_jdbc, write_jdbc
from tests.support import rows_of

JDBC_URL = "jdbc:postgresql://database.example/civic"


def test_serializes_nested_columns_to_json(spark):
    df = spark.sql(
        """SELECT 1 AS n, array('a') AS names, parse_json('{"a": 1}') AS shares"""
    )
    assert rows_of(serialize_nested_columns(df)) == [(1, '["a"]', '{"a":1}')]


def test_read_jdbc_partitions_by_key_range(spark):
    with patch.object(
        DataFrameReader, "jdbc", return_value=spark.sql("SELECT 3, 90")
    ) as mock_jdbc:
        read_jdbc(spark, JDBC_URL, "legislators", {}, connections=4)
    assert mock_jdbc.call_args.args == (JDBC_URL, "legislators", "id", 3, 91, 4)


def test_write_jdbc_does_not_overwrite_by_default(spark):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        write_jdbc(spark.range(1), JDBC_URL, "copy", {"batchsize": "7"})
    assert mock_jdbc.call_args.kwargs == {
        "mode": "error",
        "properties": {"batchsize": "7", "numPartitions": "8"},
    }
