"""Parquet tables and CSV reports with atomic writes.

Each write goes to a new versioned directory and is committed by creating a marker file in it. An interrupted write
therefore leaves the table unchanged, a job can overwrite a table it is reading, and data written by earlier
runs is never deleted. A table supports only one writer at a time.

An update rewrites only the affected partitions and records which earlier directory holds each of the others.
A read therefore scans one directory per partition, regardless of the number of updates.
"""

import hashlib
import json
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    left,
    length,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from hazecast.errors import MissingInputError
from hazecast.functions.names import lookup
from hazecast.functions.times import as_utc
from hazecast.operators.dedup import keep_last
from hazecast.runtime import checkpoint, partitions_for
from hazecast.sources.files import FileSystemClient

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_table.json"
# Directories use Hive-style partition names, write=NUMBER.TAG/part=VALUE, so one scan can span several versions.
_WRITE, _PART = "write", "part"
_UNPARTITIONED = ""
# Target rows per slice when an upsert salts a partition. Each task gets several slices, which balances task sizes.
SLICE_ROWS = 25_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def digest(*parts: object) -> str:
    """Return a deterministic hash of the given inputs and parameters."""
    return hashlib.blake2b(repr(parts).encode(), digest_size=16).hexdigest()


def content_digest(df: DataFrame) -> str:
    """Return a hash of the contents of `df` that is independent of row order and file layout."""
    # xxhash64 skips nulls, so without the null flags a value moving to an adjacent null column would go undetected.
    row_hash = xxhash64("*", *map(isnull, df.columns))
    return digest(*df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first())


def _repartition_by_slice(
    df: DataFrame, partitioning: str, keys: Sequence[str]
) -> DataFrame:
    """Repartition by table partition and a key-hash salt, `_slice`, so deduplication and the write share a shuffle."""
    with_partition_df = df.withColumn(_PART, expr(partitioning))
    row_counts = dict(with_partition_df.groupBy(_PART).count().collect())
    slice_counts = {
        part: math.ceil(count / SLICE_ROWS)
        for part, count in row_counts.items()
        if count > SLICE_ROWS
    }
    num_slices = (
        coalesce(lookup(slice_counts, col(_PART)), lit(1)) if slice_counts else lit(1)
    )
    salted_df = with_partition_df.withColumn(
        "_slice", pmod(xxhash64(*keys), num_slices)
    )
    return salted_df.repartition(
        partitions_for(df.sparkSession, sum(row_counts.values())), _PART, "_slice"
    )


class _VersionedDirectory:
    """A directory with one numbered subdirectory (version) per write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark, path)
        self._own_writes: set[str] = set()

    def latest_write(self) -> str | None:
        """Return the name of the latest committed version. It changes whenever the contents may have changed."""
        return next(
            (
                version
                for version in reversed(self._attempts())
                if self._is_complete(version)
            ),
            None,
        )

    def exists(self) -> bool:
        return self.latest_write() is not None

    def tags(self) -> list[str]:
        """Return the tags of all committed versions, oldest first. Jobs use tags to identify writes after a restart."""
        return [
            version.partition(".")[2]
            for version in self._attempts()
            if self._is_complete(version)
        ]

    def _latest_folder(self) -> str:
        if version := self.latest_write():
            return f"{self.path}/{version}"
        raise MissingInputError(f"There is no table at {self.path}.")

    def _attempts(self) -> list[str]:
        return self._files.names(self.path, f"{_WRITE}=*")

    def _is_complete(self, version: str) -> bool:
        return self._files.exists(f"{self.path}/{version}/{_COMMIT_MARKER}")

    def _commit(self, tag: str, write_to: Callable[[str], None]) -> None:
        version_numbers = [
            int(version.removeprefix(f"{_WRITE}=").partition(".")[0])
            for version in self._attempts()
        ]
        version = f"{_WRITE}={max(version_numbers, default=0) + 1:08d}.{tag}"
        self._own_writes.add(version)
        write_to(f"{self.path}/{version}")
        self._files.create_text(f"{self.path}/{version}/{_COMMIT_MARKER}")


class Table(_VersionedDirectory):
    """A Parquet table that supports full overwrites and partition-level updates.

    `partitioning` is a SQL expression for a row's partition value and takes effect when the table is overwritten.
    Without it, the table has a single partition, which suits small tables and those that are always fully overwritten.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: str | None = None):
        super().__init__(spark, path)
        self._partitioning = partitioning

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        For a table partitioned by day or month, `since` prunes the partitions that end before that time.
        """
        metadata = self._describe()
        df = self._scan(metadata, list(metadata["folders"]))
        if since and _PART in df.columns:
            df = df.filter(
                col(_PART) >= left(lit(as_utc(since).isoformat()), length(_PART))
            )
        return df.drop(_PART)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` belong to."""
        metadata = self._describe()
        return self._scan(metadata, self._touched(metadata, df)).drop(_PART)

    def sources(self) -> dict[str, str]:
        """Return the source lineage recorded by the last overwrite."""
        return self._describe()["sources"]

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot, one per partition."""
        return sorted(
            f"{self.path}/{folder}" for folder in self._describe()["folders"].values()
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, which a storage retention policy can expire."""
        latest_version = self.latest_write()
        return self._superseded(
            [version for version in self._attempts() if version < latest_version]
        )

    def own_superseded(self) -> list[str]:
        """Return the directories written by this instance, committed or not, that new readers do not need."""
        if not (self._own_writes and self.exists()):
            return []
        return self._superseded(
            sorted(
                self._own_writes.intersection(self._attempts()) - {self.latest_write()}
            )
        )

    def drop_own_superseded(self, among: Collection[str] | None = None) -> None:
        """Delete the directories listed by `own_superseded`, optionally limited to an earlier result, `among`."""
        for folder in self.own_superseded():
            if among is None or folder in among:
                self._files.remove_folder(folder)
        self._own_writes.intersection_update(self._attempts())

    def all_copies(self, schema: str) -> DataFrame:
        """Read the columns in `schema` from every data file under the table path, including superseded files."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def overwrite(
        self, df: DataFrame, tag: str = "run", sources: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        return self._store(
            df,
            tag,
            {
                "partitioning": self._partitioning,
                "sources": sources or {},
                "folders": {},
            },
        )

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        is_repartitioned: bool = False,
    ) -> DataFrame:
        """Rewrite the partitions that `affected_df` belongs to by applying `transform`, and return the new rows.

        The new rows must belong to the same partitions. New columns are added to the table schema. Set
        `is_repartitioned` to skip the shuffle before the write.
        """
        metadata = self._describe()
        affected_parts = self._touched(metadata, affected_df)
        unchanged_folders = {
            part: folder
            for part, folder in metadata["folders"].items()
            if part not in affected_parts
        }
        updated_df = transform(self._scan(metadata, affected_parts).drop(_PART))
        return self._store(
            updated_df,
            "run",
            metadata | {"folders": unchanged_folders},
            is_repartitioned,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert `df`, creating the table if it does not exist, and return the materialized input rows.

        The `keys` must be unique and non-null in `df`, and rows with equal keys must belong to the same partition.
        On a match, the entire row with the greater `order` values is kept. Ties go to the new row, so the upsert is
        idempotent.
        """
        if not self.exists():
            return self.overwrite(df)
        df, partition_expr = checkpoint(df), self._describe()["partitioning"]

        def merge(existing_df: DataFrame) -> DataFrame:
            union_df = self._widened(
                existing_df.withColumn("_is_new", lit(False)),
                df.withColumn("_is_new", lit(True)),
            )
            repartitioned_df, partition_cols = (
                (
                    _repartition_by_slice(union_df, partition_expr, keys),
                    [_PART, "_slice"],
                )
                if partition_expr
                else (union_df, [])
            )
            return keep_last(
                repartitioned_df, [*partition_cols, *keys], [*order, "_is_new"]
            ).drop("_is_new", *partition_cols)

        self.rewrite(df, merge, bool(partition_expr))
        return df

    def replace(self, group_keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all stored rows that match `group_keys_df` and insert `df`. This can leave a group empty."""
        if self.exists():
            self.rewrite(
                group_keys_df,
                lambda existing_df: self._widened(
                    existing_df.join(group_keys_df, group_keys_df.columns, "left_anti"),
                    df,
                ),
            )
        else:
            self.overwrite(df)

    def _widened(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        new_types = dict(new_df.dtypes)
        for name, stored_type in existing_df.dtypes:
            if new_types.get(name, stored_type) != stored_type:
                raise ValueError(
                    f"Column {name} of {self.path} is {stored_type} and cannot change its type."
                )
        return existing_df.unionByName(new_df, allowMissingColumns=True)

    def _describe(self) -> dict:
        return json.loads(
            self._files.read_text(f"{self._latest_folder()}/{_METADATA_FILE}")
        )

    def _touched(self, metadata: dict, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of `df` belong to."""
        if not metadata["partitioning"]:
            return [_UNPARTITIONED]
        parts = {
            row[0]
            for row in df.selectExpr(metadata["partitioning"]).distinct().collect()
        }
        return [part for part in metadata["folders"] if part in parts]

    def _scan(self, metadata: dict, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        folders = [f"{self.path}/{metadata['folders'][part]}" for part in parts]
        if not (metadata["partitioning"] and folders):
            return self.spark.read.schema(schema).parquet(*folders)
        schema = schema.add(_WRITE, "string").add(_PART, "string")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop(_WRITE)
        )

    def _partitions_in(self, version: str) -> dict[str, str]:
        names = self._files.names(f"{self.path}/{version}", f"{_PART}=*")
        return {name.removeprefix(f"{_PART}="): f"{version}/{name}" for name in names}

    def _superseded(self, versions: Sequence[str]) -> list[str]:
        active_folders, superseded = set(self._describe()["folders"].values()), []
        for version in versions:
            part_folders = set(self._partitions_in(version).values())
            superseded += (
                sorted(part_folders - active_folders)
                if active_folders & {version, *part_folders}
                else [version]
            )
        return [f"{self.path}/{folder}" for folder in superseded]

    def _store(
        self, df: DataFrame, tag: str, metadata: dict, is_repartitioned: bool = False
    ) -> DataFrame:
        """Commit `df` as a new version that retains the partitions listed in `metadata`.

        `is_repartitioned` indicates that `df` is already clustered by table partition.
        """
        metadata, written_folders = metadata | {"schema": df.schema.jsonValue()}, {}

        def write_to(folder: str) -> None:
            version = folder.rpartition("/")[2]
            if metadata["partitioning"]:
                with_partition_df = df.withColumn(_PART, expr(metadata["partitioning"]))
                (
                    with_partition_df
                    if is_repartitioned
                    else with_partition_df.hint("rebalance", _PART)
                ).write.partitionBy(_PART).parquet(folder)
                written_folders.update(self._partitions_in(version))
            else:
                df.write.parquet(folder)
                written_folders[_UNPARTITIONED] = version
            if conflicting_parts := written_folders.keys() & metadata["folders"].keys():
                raise ValueError(
                    f"Rows for {self.path} fall in partitions that are not rewritten: {sorted(conflicting_parts)}."
                )
            metadata["folders"] = metadata["folders"] | written_folders
            self._files.create_text(f"{folder}/{_METADATA_FILE}", json.dumps(metadata))

        self._commit(tag, write_to)
        return self._scan(metadata, list(written_folders)).drop(_PART)


class Report(_VersionedDirectory):
    """A single CSV file with a header, for results bounded by the number of horizons, models or features."""

    def write(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        coalesced_df = (
            df.coalesce(1).sortWithinPartitions(*order) if order else df.coalesce(1)
        )
        self._commit("run", coalesced_df.write.options(**_CSV_OPTIONS).csv)

    def text(self) -> str:
        """Return the raw CSV text of the latest report."""
        folder = self._latest_folder()
        return "".join(
            self._files.read_text(f"{folder}/{name}")
            for name in self._files.names(folder, "*.csv")
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest report. Without a `schema`, all columns are strings."""
        # With the default nullValue, a quoted empty string would be read as null, just like an empty field.
        reader = self.spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
        return reader.csv(self._latest_folder(), schema)


class SavedPipeline(_VersionedDirectory):
    """A Spark ML pipeline stored in MLlib's persistence format."""

    def save(self, pipeline: PipelineModel) -> None:
        self._commit("run", pipeline.save)

    def load(self) -> PipelineModel:
        return PipelineModel.load(self._latest_folder())
