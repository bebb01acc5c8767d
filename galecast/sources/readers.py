"""Readers for the storm history, the report feeds and the model tables.

Each reader applies an explicit schema, so a file with a drifted type fails
loudly instead of silently changing results. Paths are whatever the caller
stores the tables at: a Parquet file, a folder of files, or a folder split
into ``shard_year=YYYY`` partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.config import HISTORY_END_YEAR, HISTORY_START_YEAR
from galecast.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``name.parquet`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_storm_shards(
    spark: SparkSession,
    path: str,
    first_year: int = HISTORY_START_YEAR,
    last_year: int = HISTORY_END_YEAR,
) -> DataFrame:
    """Storm events of the yearly shards ``first_year``..``last_year`` inclusive.

    The year range is a plain filter on ``shard_year``: on a partitioned
    folder Spark prunes whole shard folders, and inside a single file the
    filter is pushed to the Parquet reader, which skips row groups whose
    statistics fall outside the range (rows arrive grouped by shard).
    Rows are returned as stored: repeats and corrected copies included.
    """
    return (
        spark.read.schema(schemas.STORM_EVENTS)
        .parquet(path)
        .where(F.col("shard_year").between(first_year, last_year))
    )


def read_all_storm_events(spark: SparkSession, path: str) -> DataFrame:
    """Every storm event row, all shards, as stored."""
    return spark.read.schema(schemas.STORM_EVENTS).parquet(path)


def read_hail(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.HAIL_REPORTS).parquet(path)


def read_tornado(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TORNADO_REPORTS).parquet(path)


def read_wind(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WIND_REPORTS).parquet(path)


def read_model_replies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_REPLIES).parquet(path)


def read_profile_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PROFILE_VECTORS).parquet(path)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SEARCH_REQUESTS).parquet(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.VECTORS).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DOCUMENTS).parquet(path)


class Tables:
    """The input tables of one data folder, read lazily under fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def storm_shards(self, first_year=HISTORY_START_YEAR, last_year=HISTORY_END_YEAR):
        return read_storm_shards(self.spark, self.path("storm_events"), first_year, last_year)

    def storm_events(self):
        return read_all_storm_events(self.spark, self.path("storm_events"))

    def hail(self):
        return read_hail(self.spark, self.path("hail_reports"))

    def tornado(self):
        return read_tornado(self.spark, self.path("tornado_reports"))

    def wind(self):
        return read_wind(self.spark, self.path("wind_reports"))

    def model_replies(self):
        return read_model_replies(self.spark, self.path("model_replies"))

    def profile_vectors(self):
        return read_profile_vectors(self.spark, self.path("profile_vectors"))

    def search_requests(self):
        return read_search_requests(self.spark, self.path("search_requests"))

    def vectors(self):
        return read_vectors(self.spark, self.path("embeddings"))

    def documents(self):
        return read_documents(self.spark, self.path("documents"))
