"""Append-only tables partitioned by load ID, with each load committed atomically."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from voltfare.errors import InputError
from voltfare.sources import files


@dataclass(frozen=True)
class LoadRegistry:
    """Track the loads in a ``warehouse`` folder. A load is committed once its last table, ``manifest``, is written."""

    spark: SparkSession
    warehouse: str
    manifest: str = "manifest"

    def begin(self) -> Callable[[str, DataFrame], DataFrame]:
        """Return a function that writes a table's partition for the next load and reads it back."""
        load_id = len(self._finished()) + 1

        def write_partition(table_name: str, df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(self._path(table_name, load_id))
            return self.spark.read.schema(df.schema).parquet(
                self._path(table_name, load_id)
            )

        return write_partition

    def read(self, table_name: str) -> DataFrame:
        """Read all committed loads of a table, including the ``load_id`` partition column."""
        paths = [self._path(table_name, load_id) for load_id in self._finished()]
        if not paths:
            raise InputError(f"nothing has been loaded into {self.warehouse}")
        return self.spark.read.option(
            "basePath", f"{self.warehouse}/{table_name}"
        ).parquet(*paths)

    def _finished(self) -> list[int]:
        def is_committed(load_id: int) -> bool:
            return files.exists(
                self.spark, f"{self._path(self.manifest, load_id)}/_SUCCESS"
            )

        return list(takewhile(is_committed, count(1)))

    def _path(self, table_name: str, load_id: int) -> str:
        return f"{self.warehouse}/{table_name}/load_id={load_id}"
