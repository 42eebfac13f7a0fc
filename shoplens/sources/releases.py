"""Sets of datasets that are built in resumable steps and published atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources.files import CommitLog, Location

_PUBLISHED = "_published"


class Release:
    """The datasets of one named run under a publishing folder. Reopening the same name resumes the run.

    Each write attempt uses its own folder, and a dataset is only complete once a marker references that folder.
    Partial output from an interrupted run is therefore never treated as complete.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, settings: Mapping[str, Any]
    ) -> None:
        """``settings`` describe the inputs and parameters as JSON, and must be unchanged to resume a release."""
        self._name = name
        self._root = Location(spark, path)
        self._log = CommitLog(self._root / _PUBLISHED)
        self._folder = self._root / name
        self._markers = self._folder / "_finished"
        settings_file = self._folder / "_settings.json"
        if not settings_file.exists():
            settings_file.create_json(settings)
        elif settings_file.read_json() != settings:
            raise ValueError(
                f"release {name} was begun with other settings: {settings_file.read_json()}"
            )

    def finished(self) -> set[str]:
        """Return the names of the datasets that are complete."""
        return {marker.removesuffix(".json") for marker in self._markers.names()}

    def ensure(self, dataset: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a dataset of this release, building and writing it first if it is not yet complete."""
        marker = self._markers / f"{dataset}.json"
        if not marker.exists():
            df = build()
            attempt_dir = self._folder.new_folder(dataset)
            df.write.parquet(attempt_dir.path, mode="append")
            marker.create_json(
                {
                    "folder": f"{self._name}/{attempt_dir.name}",
                    "schema": df.schema.jsonValue(),
                }
            )
        return _read_dataset(self._root, marker.read_json())

    def publish(self, datasets: Iterable[str]) -> None:
        """Atomically publish this release's ``datasets``, which must all be complete."""
        datasets = set(datasets)
        if missing := datasets - self.finished():
            raise RuntimeError(
                f"release {self._name} still lacks {', '.join(sorted(missing))}"
            )
        manifest = {
            dataset: (self._markers / f"{dataset}.json").read_json()
            for dataset in datasets
        }
        version, current_manifest = self._log.latest()
        if manifest != current_manifest:
            self._log.add(manifest, after=version)


def read_published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return the datasets of the latest published release, or an empty dict if nothing has been published."""
    root = Location(spark, path)
    _, manifest = CommitLog(root / _PUBLISHED).latest()
    return {
        dataset: _read_dataset(root, marker)
        for dataset, marker in (manifest or {}).items()
    }


def _read_dataset(root: Location, marker: Mapping[str, Any]) -> DataFrame:
    return root.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
        (root / marker["folder"]).path
    )
