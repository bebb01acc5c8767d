"""Tables that a job writes for itself in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galecast.session import scratch_path


class Scratch:
    """One run's own folder; tables survive lost executors and can be dropped once nothing reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.names = spark, scratch_path(spark, name), set()

    def store(self, df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").option("compression", compression).parquet(path)
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object stored."""
        if name in self.names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.names.discard(name)
