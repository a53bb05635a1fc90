"""An append-only, merge-on-read table where each key resolves to its latest delivery (batch).

Appending a delivery writes only its own rows, regardless of how its keys are distributed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.runtime import checkpoint_dataframe
from scorekit.sources.versioned import VersionLog


class AppendOnlyTable:
    """Parquet directories tracked in order by a version log. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._log = VersionLog(spark, path)

    @property
    def exists(self) -> bool:
        """Whether any delivery has been committed."""
        return bool(self._log.latest)

    def add(self, rows: DataFrame, supersede: bool = False) -> None:
        """Write and commit a delivery. With ``supersede``, it replaces all previous deliveries."""
        delivery_dir = self._log.new_data_folder()
        rows.write.parquet(f"{self._path}/{delivery_dir}")
        previous_dirs = [] if supersede else self._log.latest.get("deliveries", [])
        self._log.publish(
            {
                "schema": rows.schema.jsonValue(),
                "deliveries": [*previous_dirs, delivery_dir],
            }
        )

    def read_all(self) -> DataFrame:
        """Return the rows of all deliveries with a zero-based ``delivery`` index column."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self._path}")
        reader = self._spark.read.schema(
            StructType.fromJson(self._log.latest["schema"])
        )
        delivery_dfs = [
            reader.parquet(f"{self._path}/{delivery_dir}").withColumn(
                "delivery", lit(index)
            )
            for index, delivery_dir in enumerate(self._log.latest["deliveries"])
        ]
        return reduce(DataFrame.union, delivery_dfs)

    def read_newest(self, key: str, row_id: str) -> DataFrame:
        """Return each key's rows from the latest delivery that contains it.

        The first delivery holds most of the data and supersedes nothing, so the lookup table only
        needs keys from later deliveries.
        """
        df = self.read_all()
        latest_delivery_df = (
            df.filter("delivery > 0")
            .groupBy(key)
            .agg(F.max("delivery").alias("newest"))
        )
        latest_delivery_df = checkpoint_dataframe(latest_delivery_df)
        joined_df = lookup(
            df,
            latest_delivery_df,
            [key],
            measure_table_bytes(latest_delivery_df),
            row_id,
        )
        return joined_df.filter("newest IS NULL OR delivery = newest").drop(
            "delivery", "newest"
        )
