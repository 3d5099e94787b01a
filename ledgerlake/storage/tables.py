"""Parquet tables with atomic commits.

Each write is staged in a hidden folder inside the table and then renamed to ``<number>-<label>``.
Readers only see numbered folders, so an interrupted job leaves the table unchanged. Data files are
immutable, which keeps concurrent readers and older versions valid. Like a streaming checkpoint,
a table requires a file system with atomic rename and a single writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerlake.operators.latest import latest_by_key
from ledgerlake.operators.sizing import get_task_bytes, scale_partitions_for
from ledgerlake.storage.buckets import read_bucketed, should_bucket, write_bucketed
from ledgerlake.storage.location import Location

# Upserts are compacted into a new base snapshot once they reach both this fraction of its size
# and the minimum byte count. Each upsert's size is padded to account for the cost of opening it.
COMPACTION_RATIO = 0.25
MIN_COMPACTION_BYTES = 128 * 1024 * 1024
OPEN_COST_BYTES = 1024 * 1024
# Maximum number of large bucketed upserts counted as part of the base, as they need no shuffle.
MOST_LAYERS = 8
# Maximum number of keys to look up with an IN filter, which allows bucket and page pruning.
LOOKUP_KEYS = 2_000

_NOTE_FILE = "_note.json"
_LAYOUT_FILE = "_layout.json"
_LATEST_FILE = "_latest.json"
_FULL, _UPSERT, _FOLD = "full", "upsert", "fold"
_DELETED, _WRITE = "_deleted", "_write"
_DELETED_FIELD = StructField(_DELETED, BooleanType())


class Commit(NamedTuple):
    """A completed write to a table."""

    number: int
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.label}"


class ChangeSet(NamedTuple):
    """The net effect of upserts: unchanged rows, replaced or deleted rows, and added rows."""

    kept: DataFrame
    withdrawn: DataFrame
    added: DataFrame


class _Layout(NamedTuple):
    """A table's physical layout as of a commit.

    ``layers`` holds the commit number and bucket count of each upsert counted as part of the base.
    """

    buckets: int = 0
    base_bytes: int = 0
    upsert_bytes: int = 0
    lineage: str = ""
    layers: Sequence[tuple[int, int]] = ()


class _BaseTable:
    """Base class for a versioned table stored in a folder.

    ``bookkeeping`` columns are stored alongside the public ones for the jobs that maintain the
    table. Writers may omit them, and readers get them only on request.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        bookkeeping: StructType | None = None,
    ):
        self.location = location
        self.schema = schema
        self._stored_schema = StructType([*schema, *(bookkeeping or [])])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.location.make_folder()

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        last_commit = self._last_write()
        return last_commit.number if last_commit else 0

    def note(self) -> dict[str, Any]:
        """Return the metadata saved with the latest commit, such as the writer's source offset."""
        return self._recorded(self._last_write(), _NOTE_FILE)

    def unused_folders(self) -> list[Location]:
        """List superseded and uncommitted folders, which can be expired while no job is running."""
        in_use = {_LATEST_FILE, *(commit.folder for commit in self._current_writes())}
        return [
            self.location / name for name in self.location.names() if name not in in_use
        ]

    def _current_writes(self) -> list[Commit]:
        return self._writes()

    def _writes(self, label: str = "*") -> list[Commit]:
        name_parts = (name.partition("-") for name in self.location.names(f"*-{label}"))
        return [
            Commit(int(number), suffix)
            for number, _, suffix in name_parts
            if number.isdigit()
        ]

    def _last_write(self) -> Commit | None:
        """Return the commit in the pointer file if it completed, else find it by listing."""
        # The pointer file may be read mid-write, which Hadoop reports as a checksum error.
        with suppress(json.JSONDecodeError, Py4JJavaError):
            pointer = (self.location / _LATEST_FILE).read_json()
            if pointer and (self.location / Commit(**pointer).folder).exists():
                return Commit(**pointer)
        return max(self._writes(), default=None)

    def _recorded(self, commit: Commit | None, name: str) -> dict[str, Any]:
        return (self.location / commit.folder / name).read_json() if commit else {}

    def _conformed(self, rows: DataFrame, *extra_columns: Column) -> DataFrame:
        source_columns = {*self.schema.names, *rows.columns}
        columns = (
            (F.col(field.name) if field.name in source_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self._stored_schema
        )
        return rows.select(*columns, *extra_columns)

    def _begin(self) -> Location:
        return self.location / f"_writing-{_generate_unique_name()}"

    def _finish(
        self, staging_dir: Location, label: str, metadata: dict[str, Any]
    ) -> Commit:
        if metadata:
            (staging_dir / _NOTE_FILE).write_text(json.dumps(metadata))
        commit = Commit(self.version() + 1, label)
        (self.location / _LATEST_FILE).write_text(
            json.dumps(commit._asdict()), replace=True
        )
        staging_dir.rename_to(self.location / commit.folder)
        return commit

    def _scan(self, commits: Sequence[Commit], *extra_fields: StructField) -> DataFrame:
        spark = self.location.spark
        schema = StructType([*self._stored_schema, *extra_fields])
        if not commits:
            return spark.range(0).limit(0).select().to(schema)
        folders = [(self.location / commit.folder).pattern for commit in commits]
        return spark.read.schema(schema).parquet(*folders)

    def _visible(self, rows: DataFrame, bookkeeping: bool) -> DataFrame:
        return rows if bookkeeping else rows.select(self.schema.names)


class AppendLog(_BaseTable):
    """An append-only table."""

    def append(
        self, rows: DataFrame, once_as: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Append the rows and return them as stored, including bookkeeping columns.

        ``once_as`` is an idempotency key: only the first append with a given key is committed,
        so a retried micro-batch is not written twice.
        """
        if once_as and (
            existing := [c for c in self._writes(once_as) if c.label == once_as]
        ):
            # A micro-batch commits its operator state only if all of its rows are consumed.
            rows.write.format("noop").mode("append").save()
            return self._scan(existing)
        staging_dir = self._begin()
        # A row group is the smallest unit that can be assigned to a read task.
        write_options = {"parquet.block.size": get_task_bytes(self.location.spark)}
        self._conformed(rows).write.options(**write_options).parquet(staging_dir.path)
        return self._scan([self._finish(staging_dir, once_as or "load", metadata)])

    def read(
        self, *, after: int = 0, through: int | None = None, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the rows appended in the version range ``(after, through]``; all rows by default."""
        commits = [
            commit
            for commit in self._writes()
            if commit.number > after and (through is None or commit.number <= through)
        ]
        return self._visible(self._scan(commits), bookkeeping)


class Table(_BaseTable):
    """A table that supports full overwrites and, if it has a key, merge-on-read upserts.

    An upsert stores only its own rows, and readers merge them with the latest full snapshot, the
    base. Upserts are compacted into a new base only once they reach a set fraction of its size,
    which bounds write amplification. Key comparison is null-safe.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        bookkeeping: StructType | None = None,
        key: Sequence[str] = (),
        least_fold_bytes: int = MIN_COMPACTION_BYTES,
    ):
        super().__init__(location, schema, bookkeeping)
        self.key = list(key)
        self.least_fold_bytes = least_fold_bytes

    def replace(
        self, rows: DataFrame, expected_bytes: int = 0, **metadata: Any
    ) -> DataFrame:
        """Overwrite the table with the given rows and return it as stored.

        ``expected_bytes`` is a size estimate that the table may use to choose a physical layout.
        """
        base = self._write_base(rows, _FULL, expected_bytes, metadata)
        return self._visible(self._scan([base]), bookkeeping=False)

    def upsert(
        self,
        rows: DataFrame,
        deleted: Column | None = None,
        *,
        grouped: bool = False,
        **metadata: Any,
    ) -> None:
        """Insert or replace rows by key. The input must have one row per key.

        A row where ``deleted`` is true deletes its key instead. ``grouped`` indicates that the
        rows have just been grouped by the key, so the table may preserve that partitioning.
        """
        if not self.key:
            raise ValueError(f"{self.location} has no key to upsert by")
        staging_dir = self._begin()
        old_layout = self._layout(self._last_write())
        is_deleted = F.lit(False) if deleted is None else deleted
        flagged_df = self._conformed(rows, is_deleted.alias(_DELETED))
        num_buckets = self._save_upsert(flagged_df, staging_dir, grouped)
        layout = self._with_upsert(old_layout, staging_dir.size_bytes(), num_buckets)
        self._finish_as(staging_dir, _UPSERT, layout, metadata)
        if layout.upsert_bytes >= max(
            self.least_fold_bytes, COMPACTION_RATIO * layout.base_bytes
        ):
            total_bytes = layout.base_bytes + layout.upsert_bytes
            self._write_base(self.read(bookkeeping=True), _FOLD, total_bytes, metadata)

    def read(
        self, version: int | None = None, *, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the latest or the given version. The table is empty before its first commit."""
        base, upserts = self._layers(version)
        df = self._scan_base(base)
        if upserts:
            unchanged_df = self._matching(
                df, self._scan(upserts).select(self.key), "left_anti"
            )
            df = self._newest(upserts).unionByName(unchanged_df)
        return self._visible(df, bookkeeping)

    def changes_since(self, version: int) -> ChangeSet | None:
        """Return the net changes made by upserts after ``version``.

        Return None if the table has since been overwritten, or if that version has expired.
        """
        commits, (base, _) = self._writes(), self._layers(version)
        newer = [commit for commit in commits if commit.number > version]
        required = range(base[0].number if base else 1, self.version() + 1)
        if {*required} - {c.number for c in commits} or any(
            c.label == _FULL for c in newer
        ):
            return None
        upserts = [commit for commit in newer if commit.label == _UPSERT]
        df = self.read(version, bookkeeping=True)
        keys_df = self._scan(upserts).select(self.key)
        unchanged_df = self._matching(df, keys_df, "left_anti")
        return ChangeSet(
            unchanged_df, self._with_keys(df, keys_df), self._newest(upserts)
        )

    def mark(self) -> dict[str, Any]:
        """Return a bookmark for incremental jobs: the current ``version`` and ``lineage``.

        Every overwrite starts a new lineage, so a table that was dropped and rebuilt is not
        mistaken for the old one when it reaches the same version.
        """
        return {
            "version": self.version(),
            "lineage": self._layout(self._last_write()).lineage,
        }

    def changes_after(self, bookmark: dict[str, Any] | None) -> ChangeSet | None:
        """Return changes since a :meth:`mark`, or None if it is missing or from another lineage."""
        same_lineage = bookmark and bookmark["lineage"] == self.mark()["lineage"]
        return self.changes_since(bookmark["version"]) if same_lineage else None

    def _write_base(
        self, rows: DataFrame, label: str, size: int, metadata: dict[str, Any]
    ) -> Commit:
        staging_dir = self._begin()
        num_buckets = self._save_base(self._conformed(rows), staging_dir, size)
        lineage = _generate_unique_name() if label == _FULL else self.mark()["lineage"]
        layout = _Layout(num_buckets, staging_dir.size_bytes(), lineage=lineage)
        return self._finish_as(staging_dir, label, layout, metadata)

    def _finish_as(
        self,
        staging_dir: Location,
        label: str,
        layout: _Layout,
        metadata: dict[str, Any],
    ) -> Commit:
        if self.key:
            (staging_dir / _LAYOUT_FILE).write_text(json.dumps(layout._asdict()))
        return self._finish(staging_dir, label, metadata)

    def _layout(self, commit: Commit | None) -> _Layout:
        return _Layout(**self._recorded(commit, _LAYOUT_FILE))

    def _with_upsert(self, before: _Layout, size: int, num_buckets: int) -> _Layout:
        after = before._replace(lineage=before.lineage or _generate_unique_name())
        if num_buckets and len(before.layers) < MOST_LAYERS:
            layers = [*before.layers, (self.version() + 1, num_buckets)]
            return after._replace(base_bytes=before.base_bytes + size, layers=layers)
        return after._replace(upsert_bytes=before.upsert_bytes + size + OPEN_COST_BYTES)

    def _save_base(self, rows: DataFrame, folder: Location, expected_bytes: int) -> int:
        """Write the base snapshot and return its bucket count, or 0 if it is not bucketed."""
        rows.write.parquet(folder.path)
        return 0

    def _scan_base(self, base: Sequence[Commit]) -> DataFrame:
        return self._scan(base)

    def _save_upsert(self, rows: DataFrame, folder: Location, grouped: bool) -> int:
        """Write an upsert and return the bucket count to read it with, or 0 for a plain scan."""
        rows.write.parquet(folder.path)
        return 0

    def _scan_upserts(self, upserts: Sequence[Commit]) -> DataFrame:
        """Read upserted rows with their commit number, parsed from the folder name prefix."""
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        commit_number = (
            F.substring_index(relative_path, "-", 1) if upserts else F.lit(None)
        )
        return self._scan(upserts, _DELETED_FIELD).withColumn(
            _WRITE, commit_number.cast("long")
        )

    def _matching(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        struct_keys_df = keys_df.select(F.struct(*self.key).alias("_key"))
        return rows.join(struct_keys_df, F.struct(*self.key) == F.col("_key"), how)

    def _with_keys(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return self._matching(rows, keys_df, "left_semi")

    def _current_writes(self) -> list[Commit]:
        base, upserts = self._layers()
        return base + upserts

    def _layers(self, version: int | None = None) -> tuple[list[Commit], list[Commit]]:
        """Return the base commit, if any, and the upserts committed after it."""
        commits = [c for c in self._writes() if version is None or c.number <= version]
        base = [c for c in commits if c.label != _UPSERT][-1:]
        return base, [c for c in commits if not base or c.number > base[0].number]

    def _newest(self, upserts: Sequence[Commit]) -> DataFrame:
        df = self._scan_upserts(upserts)
        if len(upserts) > 1:
            df = latest_by_key(df, self.key, [_WRITE])
        return df.filter(~F.col(_DELETED).eqNullSafe(True)).drop(_DELETED, _WRITE)


class BucketedTable(Table):
    """A table with a single non-null key column that may grow too large to shuffle.

    A large base is bucketed and sorted by the key. Merging upserts then shuffles only their keys,
    and looking up the rows a small upsert replaces reads only the buckets containing its keys.
    Large upserts already grouped by the key are also bucketed, and are merged bucket by bucket.
    """

    def _save_base(self, rows, folder, expected_bytes):
        with scale_partitions_for(rows.sparkSession, expected_bytes):
            if should_bucket(folder.spark, expected_bytes):
                return write_bucketed(rows, folder, *self.key)
            return super()._save_base(rows, folder, expected_bytes)

    def _scan_base(self, base):
        if base and (num_buckets := self._layout(base[0]).buckets):
            folder = self.location / base[0].folder
            return read_bucketed(folder, self._stored_schema, *self.key, num_buckets)
        return super()._scan_base(base)

    def _save_upsert(self, rows, folder, grouped):
        if not grouped:
            return super()._save_upsert(rows, folder, grouped)
        num_buckets = write_bucketed(rows, folder, *self.key)
        return (
            num_buckets
            if should_bucket(folder.spark, folder.size_bytes() * MOST_LAYERS)
            else 0
        )

    def _scan_upserts(self, upserts):
        layers = dict(self._layout(max(upserts, default=None)).layers)
        bucketed = [commit for commit in upserts if commit.number in layers]
        if not bucketed:
            return super()._scan_upserts(upserts)
        dfs = [self._scan_layer(commit, layers[commit.number]) for commit in bucketed]
        if unbucketed := [commit for commit in upserts if commit.number not in layers]:
            dfs.append(
                super()
                ._scan_upserts(unbucketed)
                .repartition(layers[max(layers)], *self.key)
            )
        return reduce(lambda acc, df: acc.unionByName(df), dfs)

    def _scan_layer(self, commit: Commit, num_buckets: int) -> DataFrame:
        schema = StructType([*self._stored_schema, _DELETED_FIELD])
        df = read_bucketed(
            self.location / commit.folder, schema, *self.key, num_buckets
        )
        # A union preserves bucketing only if the columns are aliased to drop the table qualifier.
        return df.toDF(*df.columns).withColumn(
            _WRITE, F.lit(commit.number).cast("long")
        )

    def _matching(self, rows, keys_df, how):
        return rows.join(keys_df, self.key, how).select(rows.columns)

    def _with_keys(self, rows, keys_df):
        key_values = [key for (key,) in keys_df.coalesce(1).take(LOOKUP_KEYS + 1)]
        if len(key_values) > LOOKUP_KEYS:
            return super()._with_keys(rows, keys_df)
        return rows.filter(F.col(*self.key).isin(key_values))


def _generate_unique_name() -> str:
    return uuid.uuid4().hex
