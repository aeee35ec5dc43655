"""Lightweight table metadata, persisted in the names of empty marker files."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from revloom.sources import folders


@dataclass(frozen=True)
class MarkerLog:
    """An append-only log of short strings. Each entry is added atomically, and reads trigger no Spark job."""

    spark: SparkSession
    folder: str

    def read(self) -> list[str]:
        return [
            name.partition("-")[2]
            for name in folders.list_names(self.spark, self.folder)
        ]

    def add(self, *entries: str) -> None:
        for index, entry in enumerate(entries, len(self.read()) if entries else 0):
            folders.touch(self.spark, f"{self.folder}/{index:08d}-{entry}")
