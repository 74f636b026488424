"""A versioned output store with atomic commits across datasets.

Overwriting in place would leave partially updated output if a job were interrupted. Instead, a job
writes to a new folder under ``data/`` and then adds a small numbered manifest to ``commits/``. The
latest manifest lists the current folder of each dataset, or of each partition of a partitioned one.
Data is never deleted, and a store supports only one writer at a time.
"""

import copy
import dataclasses
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.datasets import PARTITION_COLUMN, Dataset
from zonecast.sources.files import HadoopFiles

_DEFAULT_PARTITION = "all"


class Snapshot:
    """A single version of a store: its dataset locations and job metadata (``notes``)."""

    def __init__(self, spark: SparkSession, folder: str, datasets: dict, notes: dict):
        self.spark = spark
        self.folder = folder
        self.datasets = datasets
        self.notes = notes

    def paths(
        self, dataset: Dataset, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a dataset's paths, optionally limited to the given partitions."""
        partition_paths = self.datasets.get(dataset.name, {}).items()
        return [
            f"{self.folder}/{path}"
            for key, path in partition_paths
            if partitions is None or key in partitions
        ]

    def read(
        self, dataset: Dataset, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a dataset or the given partitions. The result is empty if the dataset was never written."""
        return dataset.read(self.spark, *self.paths(dataset, partitions))

    def read_dates(
        self, dataset: Dataset, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Read a date-partitioned dataset from ``start_date`` to ``end_date``, pruning quarters outside that range."""
        return dataset.read_dates(
            self.spark, start_date, end_date, *self.paths(dataset)
        )

    def require(self, *datasets: Dataset) -> None:
        """Raise ``FileNotFoundError`` if any of the given datasets has not been written."""
        if missing := [
            dataset.name for dataset in datasets if dataset.name not in self.datasets
        ]:
            raise FileNotFoundError(
                f"{self.folder} has no finished {', '.join(missing)}"
            )


class Transaction(Snapshot):
    """The uncommitted next version of a store, not yet visible to other readers."""

    def __init__(self, snapshot: Snapshot, name: str):
        datasets, notes = copy.deepcopy((snapshot.datasets, snapshot.notes))
        super().__init__(snapshot.spark, snapshot.folder, datasets, notes)
        self.name = name

    def replace(self, dataset: Dataset, table: DataFrame) -> DataFrame:
        """Overwrite an entire dataset and return a DataFrame that reads the written data."""
        self.datasets[dataset.name] = {_DEFAULT_PARTITION: self._write(dataset, table)}
        return self.read(dataset)

    def replace_parts(
        self, dataset: Dataset, table: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``table``. Any of them that receives no rows is emptied."""
        new_paths = self._write_parts(dataset, table)
        if unexpected_partitions := sorted(new_paths.keys() - set(partitions)):
            raise ValueError(
                f"{dataset.name} got rows for parts that are not being replaced: {unexpected_partitions}"
            )
        old_paths = self.datasets.get(dataset.name, {})
        self.datasets[dataset.name] = {
            key: old_paths[key] for key in old_paths if key not in partitions
        } | new_paths

    def replace_either(
        self,
        table: DataFrame,
        condition: str,
        true_dataset: Dataset,
        false_dataset: Dataset,
    ) -> None:
        """Overwrite two datasets with the same schema in a single write, routing rows by ``condition``.

        Only ``true_dataset`` may be date-partitioned.
        """
        target_sql = f"if({condition}, '{true_dataset.name}', '{false_dataset.name}')"
        date_sql = (
            true_dataset.dated_by and f"if({condition}, {true_dataset.dated_by}, NULL)"
        )
        new_paths = self._write_parts(
            dataclasses.replace(
                true_dataset, part=target_sql, compact=False, dated_by=date_sql
            ),
            table,
        )
        for name in (true_dataset.name, false_dataset.name):
            self.datasets[name] = (
                {_DEFAULT_PARTITION: new_paths[name]} if name in new_paths else {}
            )

    def _write_parts(self, dataset: Dataset, table: DataFrame) -> dict[str, str]:
        path = self._write(dataset, table)
        return {
            name.partition("=")[2]: f"{path}/{name}"
            for name in HadoopFiles(self.spark, self.folder).names(
                f"{self.folder}/{path}"
            )
            if name.startswith(f"{PARTITION_COLUMN}=")
        }

    def _write(self, dataset: Dataset, table: DataFrame) -> str:
        path = f"data/{self.name}/{dataset.name}"
        dataset.write(table, f"{self.folder}/{path}")
        return path


class Store(Snapshot):
    """An output folder as of its latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder.rstrip("/"), {}, {})
        self._files = HadoopFiles(spark, folder)
        commit_files = self._files.names(f"{self.folder}/commits")
        self.version = max(
            (int(name[:-5]) for name in commit_files if name.endswith(".json")),
            default=0,
        )
        if self.version:
            manifest = json.loads(self._files.read(self._commit_path(self.version)))
            self.datasets = manifest["datasets"]
            self.notes = manifest["notes"]

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        version = self.version + 1
        transaction = Transaction(self, f"{version:010}-{uuid.uuid4().hex[:12]}")
        yield transaction
        manifest = {"datasets": transaction.datasets, "notes": transaction.notes}
        staging_path = f"{self.folder}/commits/{transaction.name}.draft"
        self._files.create(
            staging_path, json.dumps(manifest, indent=1, sort_keys=True).encode()
        )
        self._files.rename(staging_path, self._commit_path(version))
        self.version, self.datasets, self.notes = (
            version,
            transaction.datasets,
            transaction.notes,
        )

    def superseded(self) -> list[str]:
        """List the data folders not referenced by the latest commit, for a retention job to expire."""
        referenced = {
            path.split("/")[1]
            for partitions in self.datasets.values()
            for path in partitions.values()
        }
        data_dir = f"{self.folder}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in referenced
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010}.json"
