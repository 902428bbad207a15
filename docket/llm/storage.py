"""Intermediate tables of a run, written below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docket.session import run_folder


class Workspace:
    """A fresh shared folder for one run.

    Tables written here cut the lineage and survive the loss of an executor.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table once and return it as read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
