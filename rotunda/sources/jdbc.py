"""Read and write relational database tables. The JDBC driver JAR must be on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from rotunda.expressions import with_columns


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str = "id",
    connections: int = 8,
) -> DataFrame:
    """Read a database table over parallel connections, range-partitioned on the numeric ``partition_column``."""
    bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}) bounds"
    low, high = spark.read.jdbc(url, bounds_query, properties=dict(properties)).first()
    return spark.read.jdbc(
        url,
        table,
        partition_column,
        low or 0,
        (high or 0) + 1,
        connections,
        properties=dict(properties),
    )


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map, struct and variant columns to JSON strings, which any database can store."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType))
    ]
    return with_columns(df, **{name: f"to_json(`{name}`)" for name in nested_columns})


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "error",
    connections: int = 8,
) -> None:
    """Write ``df`` to a database table in batches, using at most ``connections`` connections.

    Each connection commits independently, so load a new table and switch readers to it afterwards.
    """
    options = {"batchsize": "5000", "numPartitions": str(connections), **properties}
    serialize_nested_columns(df).write.jdbc(url, table, mode=mode, properties=options)
