"""Reading the back-office tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "juror_history",
    "t_form_attr",
    "bulk_print_data",
    "content_store",
    "payment_data",
    "pnc_candidates",
    "scheduler_tasks",
    "status_replies",
    "step_results",
    "file_inventory",
    "app_setting",
    "certificates",
    "pools",
    "pool_members",
    "summons_replies",
    "job_runs",
)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, on any file system pyarrow knows."""
    import pyarrow.fs as pafs

    fs, local = pafs.FileSystem.from_uri(path)
    return fs.get_file_info(local).type != pafs.FileType.NotFound


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
