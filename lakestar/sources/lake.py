"""The lake: declared datasets living in areas under one root folder.

A dataset is written to its *staging* path first, checked there, and only then
published to its home area.  Homes are ``<root>/<area>/<name>`` with areas
``raw``, ``curated`` and ``production``; staging is ``<root>/staging/<name>``.
Datasets are Parquet unless they declare another format; rows that the format
cannot hold are kept in ``<root>/quarantine/<name>``.

Writes go through Spark's commit protocol, so a lost executor never leaves a
half-written table behind: the task is retried and only committed files count.
Publishing copies the staged data to the home path with the dataset's write
mode; partitioned datasets overwrite only the partitions present in the staged
data (dynamic partition overwrite), which makes every load safe to repeat.

The lake root must be a folder every executor can reach (a cluster file
system or object store).  :func:`lake_root` derives one from the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakestar.sources.formats import Format

AREAS = ("raw", "curated", "production", "staging", "quarantine")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def lake_root(spark: SparkSession, name: str = "lake") -> str:
    """A fresh lake folder for this run under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors "
            "(it is used for lineage checkpoints and for the lake written by load jobs)"
        )
    return os.path.join(base, f"lakestar-{name}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Check:
    """A declared quality check.

    kind is ``not_empty``, ``not_null``, ``unique`` or ``foreign_key``.
    For a foreign key, ``parent`` names the parent dataset and ``parent_columns``
    its key columns (default: the same names as ``columns``).
    """

    kind: str
    columns: tuple[str, ...] = ()
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Dataset:
    name: str
    area: str = "curated"
    schema: T.StructType | None = None
    partition_by: tuple[str, ...] = ()
    mode: str = "overwrite"
    files: int | None = None
    checks: tuple[Check, ...] = field(default_factory=tuple)
    writable: bool = True
    format: Format | None = None  # of the files at home; staged and quarantined rows are Parquet


class Lake:
    """Paths and I/O of the declared datasets under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, ds: Dataset, area: str | None = None) -> str:
        area = area or ds.area
        if area not in AREAS:
            raise ValueError(f"unknown area {area!r}")
        return os.path.join(self.root, area, ds.name)

    def staging_path(self, ds: Dataset, batch: str | None = None) -> str:
        base = self.path(ds, "staging")
        return os.path.join(base, f"load={batch}") if batch else base

    # -- reading -----------------------------------------------------------
    def read(self, ds: Dataset, area: str | None = None) -> DataFrame:
        if ds.format is not None:
            return ds.format.read(self.spark, self.path(ds, area), ds.schema)
        reader = self.spark.read
        if ds.schema is not None:
            reader = reader.schema(ds.schema)
        return reader.parquet(self.path(ds, area))

    def exists(self, ds: Dataset, area: str | None = None) -> bool:
        try:
            (self.read(ds, area) if ds.format is not None else self.spark.read.parquet(self.path(ds, area))).schema
            return True
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def read_staged(self, ds: Dataset, batch: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.staging_path(ds, batch))

    def read_staged_first(self, ds: Dataset, batch: str | None = None) -> DataFrame:
        """The staged copy when there is one, else the published one.

        Only a missing staged path falls back; any other error is raised.
        """
        try:
            df = self.read_staged(ds, batch)
            df.schema
            return df
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.read(ds)

    # -- writing -----------------------------------------------------------
    def _writer(self, df: DataFrame, ds: Dataset, mode: str):
        if ds.files:
            df = df.repartition(ds.files)
        w = df.write.mode(mode)
        if ds.partition_by:
            w = w.partitionBy(*ds.partition_by).option("partitionOverwriteMode", "dynamic")
        return w

    def conform(self, df: DataFrame, ds: Dataset) -> DataFrame:
        """Select the dataset's columns by name, cast to its types."""
        if ds.schema is None:
            return df
        missing = [f.name for f in ds.schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{ds.name}: missing columns {missing}")
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ds.schema.fields])

    def stage(self, df: DataFrame, ds: Dataset, batch: str | None = None) -> str:
        """Overwrite the staged copy (of one batch, when given) and return its path."""
        path = self.staging_path(ds, batch)
        writer = self._writer(self.conform(df, ds), ds, "overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(path)  # no partition of an earlier load stays
        return path

    def publish(self, ds: Dataset, batch: str | None = None) -> None:
        """Copy the staged data to the dataset's home with its write mode; a dataset at home in staging is there already."""
        if ds.area == "staging":
            return
        staged = self.read_staged(ds, batch)
        if ds.schema is not None:
            staged = staged.select(*[f.name for f in ds.schema.fields])
        self._write_home(staged, ds, ds.mode, self.path(ds))

    def init(self, ds: Dataset) -> None:
        """Create an empty typed table unless one exists already."""
        if ds.schema is None:
            raise ValueError(f"{ds.name}: init needs a schema")
        if self.exists(ds):
            return
        empty = self.spark.createDataFrame([], ds.schema)
        if ds.format is not None:
            self._write_home(empty, ds, "ignore", self.path(ds))
            return
        w = empty.write.mode("ignore")
        if ds.partition_by:
            w = w.partitionBy(*ds.partition_by)
        w.parquet(self.path(ds))

    def save(
        self, df: DataFrame, ds: Dataset, area: str | None = None, mode: str | None = None, force: bool = False
    ) -> None:
        """Write ``df`` to the dataset's home (or ``area``); read-only datasets need ``force``."""
        if not ds.writable and not force:
            raise PermissionError(f"{ds.name} is read-only; pass force=True to write it")
        self._write_home(self.conform(df, ds), ds, mode or ds.mode, self.path(ds, area))

    def _write_home(self, df: DataFrame, ds: Dataset, mode: str, path: str) -> None:
        """Write in the dataset's format, and what it cannot hold to the quarantine."""
        if ds.format is None:
            self._writer(df, ds, mode).parquet(path)
            return
        accepted = ds.format.accepts(df)
        df.where(~accepted).write.mode(mode).parquet(self.path(ds, "quarantine"))
        ds.format.write(df.where(accepted), path, mode)

    def read_quarantine(self, ds: Dataset) -> DataFrame:
        """The rows of the last write that the dataset's format could not hold."""
        return self.spark.read.schema(ds.schema).parquet(self.path(ds, "quarantine"))
