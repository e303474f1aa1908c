"""Partitioning schemes that let incremental loads read and rewrite only the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import with_columns
from rotunda.sources.store import Draft

MAX_RANGES = 4096


def rows_per_partition(spark: SparkSession) -> int:
    """Return the approximate row limit per hash partition, which bounds the rewrite cost of a single-row change."""
    return int(spark.conf.get("spark.rotunda.rowsPerPartition", str(2**20)))


def id_range(column: str, width: int) -> str:
    """Return SQL for an ID's range partition. IDs are assigned sequentially, so a batch spans few ranges."""
    return f"int(pmod(coalesce({column}, 0) DIV {width}, {MAX_RANGES}))"


def get_affected_partitions(batch_df: DataFrame, partition_expr: str) -> list[str]:
    """Collect the distinct partition values in ``batch_df`` to the driver as strings."""
    return [
        value
        for (value,) in batch_df.selectExpr(f"string({partition_expr})")
        .distinct()
        .collect()
    ]


@dataclass(frozen=True)
class Buckets:
    """Partitioning by ``period`` and a hash of ``keys``, for tables with non-sequential keys.

    The bucket count per period is stored in ``facts["buckets"]``. It grows with the table to bound bucket size.
    """

    keys: Sequence[str]
    period: str = "'all'"

    def assign(self, df: DataFrame, metadata: dict) -> DataFrame:
        """Add the ``bucket`` partition column."""
        bucket_id = (
            f"pmod(xxhash64({', '.join(self.keys)}), {metadata.get('buckets', 1)})"
        )
        return with_columns(df, bucket=f"concat_ws('-', {self.period}, {bucket_id})")

    def make_room(
        self, draft: Draft, tables: Sequence[str], affected_buckets: Sequence[str]
    ) -> None:
        """Repartition ``tables`` into more buckets if an affected bucket in the first table exceeds the row limit.

        The table must double in size before this triggers again, so the amortized cost per row is constant.
        """
        counts_df = draft.read(tables[0], affected_buckets).groupBy("bucket").count()
        load_factor = (
            counts_df.selectExpr("max(count)").first()[0] or 0
        ) / rows_per_partition(draft.spark)
        if load_factor > 1:
            draft.facts["buckets"] = ceil(
                2 * load_factor * draft.facts.get("buckets", 1)
            )
            for table in tables:
                rebucketed_df = self.assign(draft.read(table), draft.facts)
                draft.replace(
                    table, rebucketed_df.hint("rebalance", "bucket"), ["bucket"]
                )
