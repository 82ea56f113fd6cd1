"""Atomic publishing of a job's outputs.

Each run writes to its own folder and commits by adding a numbered manifest that lists its tables:

    <output>/_releases/00000002.json
    <output>/00000002-5f1c09ab/team_analysis/part-....parquet

Readers use the highest-numbered manifest. A run therefore replaces all previous outputs atomically, an
interrupted run is invisible to readers, and no job has to delete or overwrite a file.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gradewell.errors import MissingInputError
from gradewell.operators.dedup import keep_latest
from gradewell.operators.reshape import union_all
from gradewell.session import run_concurrently
from gradewell.storage import files

BUCKET_COLUMN = "bucket"

# Holds a keyed table's updates, which override base rows with the same key. Later folders take precedence.
DELTA_BUCKET = -2
LAYER_COLUMN = "_layer"

RUN_FOLDER = re.compile(r"(\d{8})-[0-9a-f]{8}")

MANIFEST_FOLDER = "_releases"

# CSV is written with RFC 4180 quoting and without trimming, because exports must preserve dirty raw values.
# With the default `nullValue`, the reader would parse a quoted empty string as null.
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
}
_READ_OPTIONS = {"csv": _CSV_DIALECT | {"multiLine": "true", "nullValue": "\0null\0"}}


@dataclass
class Table:
    """Metadata for a published table. `folders` maps each path, relative to the output, to its bucket, if any."""

    schema: dict
    folders: dict[str, int | None]
    file_format: str = "parquet"
    bucket_count: int | None = None
    key: str | None = None


@dataclass
class Release:
    """The tables and text documents published by one run."""

    spark: SparkSession
    output: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    documents: dict[str, str] = field(default_factory=dict)

    def paths(self, name: str, buckets: Collection[int] | None = None) -> list[str]:
        """Return a table's folder paths, optionally limited to the given buckets."""
        if name not in self.tables:
            raise MissingInputError(f"no table {name!r} is published in {self.output}")
        folders = self.tables[name].folders
        return [
            f"{self.output}/{folder}"
            for folder, bucket in folders.items()
            if buckets is None or bucket in buckets
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, merging in any deltas. Later releases do not affect the result."""
        if not self.paths(name, {DELTA_BUCKET}):
            return self._load(name, self.paths(name))
        key = self.tables[name].key
        versions = self.read_versions(name)
        base = versions.filter(col(LAYER_COLUMN) == 0)
        deltas = versions.filter(col(LAYER_COLUMN) > 0)
        delta_keys = deltas.select(col(key).alias("_replaced"))
        unchanged = base.join(
            delta_keys, col(key).eqNullSafe(col("_replaced")), "left_anti"
        )
        return unchanged.unionByName(keep_latest(deltas, key, [LAYER_COLUMN])).drop(
            LAYER_COLUMN
        )

    def read_versions(
        self, name: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read all row versions of a keyed table or the given buckets. The highest `LAYER_COLUMN` per key is latest."""
        paths = self.paths(name, buckets)
        delta_paths = self.paths(name, {DELTA_BUCKET})
        layers = [
            [path for path in paths if path not in delta_paths],
            *([path] for path in paths if path in delta_paths),
        ]
        return union_all(
            self._load(name, layer).withColumn(LAYER_COLUMN, lit(i))
            for i, layer in enumerate(layers)
        )

    def read_written_since(self, name: str, snapshot: str) -> DataFrame:
        """Read all row versions from the folders of a keyed table that are not part of the given snapshot."""
        snapshot_paths = set(self.paths(snapshot))
        return self._load(
            name, [path for path in self.paths(name) if path not in snapshot_paths]
        )

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        df = self.spark.read.load(
            paths, table.file_format, schema, **_READ_OPTIONS.get(table.file_format, {})
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def read_document(self, name: str) -> str:
        """Return the text of a document."""
        return files.read_text(self.spark, f"{self.output}/{self.documents[name]}")


class Draft(Release):
    """An uncommitted release, visible only to its writer."""

    def __init__(self, previous: Release, amend: bool):
        super().__init__(previous.spark, previous.output, previous.number + 1)
        if amend:
            self.tables = dict(previous.tables)
            self.documents = dict(previous.documents)
        self._run_folder = f"{self.number:08d}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        folder = self._folder(name)
        writer = df.write.options(
            **_WRITE_OPTIONS.get(file_format, {}), **(options or {})
        )
        writer.save(
            f"{self.output}/{folder}",
            file_format,
            partitionBy=list(partition_by) or None,
        )
        self.tables[name] = Table(df.schema.jsonValue(), {folder: None}, file_format)
        return self.read(name)

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> None:
            self.spark.sparkContext.setJobDescription(name)
            self.write(name, builders[name]())

        run_concurrently(
            self.spark, *(partial(build_and_write, name) for name in builders)
        )

    def write_split(self, df: DataFrame, column: str, names: Sequence[str]) -> None:
        """Write several tables in one pass; `column` holds each row's target table name."""
        partitions = self._write_partitions("_".join(names), df, column)
        schema = df.drop(column).schema.jsonValue()
        for name in names:
            self.tables[name] = Table(
                schema, {partitions[name]: None} if name in partitions else {}
            )

    def write_buckets(
        self,
        name: str,
        df: DataFrame,
        key: str,
        bucket_count: int,
        replacing: Collection[int] = (),
    ) -> None:
        """Append rows partitioned by `BUCKET_COLUMN`, dropping the previous contents of the buckets in `replacing`."""
        existing = self.tables[name].folders if name in self.tables else {}
        folders = {
            folder: bucket
            for folder, bucket in existing.items()
            if bucket not in replacing
        }
        folders |= {
            folder: int(bucket)
            for bucket, folder in self._write_partitions(
                name, df, BUCKET_COLUMN
            ).items()
        }
        self.tables[name] = Table(
            df.drop(BUCKET_COLUMN).schema.jsonValue(),
            folders,
            bucket_count=bucket_count,
            key=key,
        )

    def keep_as(self, name: str, snapshot: str) -> None:
        """Publish a zero-copy snapshot of a table's current state under another name."""
        self.tables[snapshot] = self.tables[name]

    def write_document(self, name: str, text: str) -> None:
        """Write a UTF-8 text file."""
        self.documents[name] = f"{self._run_folder}/{name}"
        files.create_text(self.spark, f"{self.output}/{self.documents[name]}", text)

    def commit(self) -> None:
        """Make this the current release. Fails if another run has published since this one began."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "documents": self.documents,
        }
        files.create_text(
            self.spark, _manifest_path(self.output, self.number), json.dumps(manifest)
        )

    def _folder(self, name: str) -> str:
        return self._run_folder + "/" + re.sub(r"\W+", "_", name).strip("_").lower()

    def _write_partitions(
        self, name: str, df: DataFrame, column: str
    ) -> dict[str, str]:
        folder, prefix = self._folder(name), f"{column}="
        df.write.partitionBy(column).parquet(f"{self.output}/{folder}")
        children = files.list_names(self.spark, f"{self.output}/{folder}")
        return {
            child.removeprefix(prefix): f"{folder}/{child}"
            for child in children
            if child.startswith(prefix)
        }


def current_release(spark: SparkSession, output: str) -> Release:
    """Return the latest committed release in an output folder, or an empty release numbered 0 if there is none."""
    output = files.qualify_path(spark, output)
    number = _latest_release_number(spark, output)
    if not number:
        return Release(spark, output)
    manifest = json.loads(files.read_text(spark, _manifest_path(output, number)))
    tables = {name: Table(**table) for name, table in manifest["tables"].items()}
    return Release(spark, output, number, tables, manifest["documents"])


def _manifest_path(output: str, number: int) -> str:
    return f"{output}/{MANIFEST_FOLDER}/{number:08d}.json"


def _latest_release_number(spark: SparkSession, output: str) -> int:
    """Find the latest manifest number by exponential search.

    Manifests are numbered without gaps, so a million of them take about 40 existence checks.
    """

    def is_missing(number: int) -> bool:
        return not files.exists(spark, _manifest_path(output, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


@contextmanager
def publish(
    spark: SparkSession, output: str, *, amend: bool = False
) -> Iterator[Draft]:
    """Yield a draft of the output folder's next release and commit it if the block exits without an error.

    With `amend`, the draft starts with the contents of the current release instead of empty.
    """
    draft = Draft(current_release(spark, output), amend)
    yield draft
    draft.commit()


def superseded_folders(spark: SparkSession, output: str) -> list[str]:
    """List folders that can be expired: those of earlier or interrupted runs that the current release does not use."""
    release = current_release(spark, output)
    referenced_paths = [
        *release.documents.values(),
        *(folder for table in release.tables.values() for folder in table.folders),
    ]
    referenced_runs = {path.split("/")[0] for path in referenced_paths}
    runs = filter(
        None, map(RUN_FOLDER.fullmatch, files.list_names(spark, release.output))
    )
    return [
        f"{release.output}/{run[0]}"
        for run in runs
        if int(run[1]) <= release.number and run[0] not in referenced_runs
    ]
