"""Parquet tables with atomic append, merge and replace operations.

Plain Parquet has no transactions, so every write goes to a new folder, a *segment*, and becomes
visible only once a versioned *commit* lists it among the table's segments:

    commit-00000001.json   commit-00000002.json   data-5f0c.../   data-91ab.../

A job that fails midway leaves the table unchanged, and reads are always plain scans. A commit can
also append to *ledgers* (auxiliary tables, e.g. deleted keys) atomically with the data. A table
supports one writer at a time: a write fails if its base commit is no longer the latest.
"""

import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postroom.filesystem import HadoopPath, NewDirectory, literal_path, path_of_url
from postroom.scale.joins import screened_once, bloom_semi_join, bloom_anti_join
from postroom.scale.scratch import cached

DELETED_COL = "_deleted"
APPEND_TAG = "append"
COMPACT_TAG = "compact"

# Compact similarly sized segments into one once this many exist, unless they are already large.
FOLD_COUNT = 16
LARGE_SEGMENT_BYTES = 1 << 30
TARGET_FILE_BYTES = 128 << 20

_FILE_COL = "_file"
_COMMIT_FILE_PATTERN = re.compile(r"commit-(\d+)\.json")
# Segments written by this process, which are the only ones it may delete.
_owned_folders: dict[str, NewDirectory] = {}

Ledgers = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Segment:
    """A folder of table data or of one `ledger`. If `files` is set, only those files are active.

    `mark` records a property the writer guarantees for every row, e.g. that it has been enriched.
    """

    folder: str
    size: int
    mark: str = ""
    ledger: str = ""
    files: Sequence[str] = ()


@dataclass(frozen=True)
class Commit:
    """A table version. `added` lists the segments of new or changed rows that it introduced."""

    version: int
    tag: str
    schema: dict
    segments: Sequence[Segment]
    added: Sequence[Segment]

    def holding(self, ledger: str = "") -> list[Segment]:
        """Return the data segments, or the segments of `ledger` if given."""
        return [segment for segment in self.segments if segment.ledger == ledger]


NO_COMMIT = Commit(0, "", {}, (), ())


class StoredTable:
    """A versioned Parquet table. Merges require `key`; `schema` defaults to the committed schema.

    A write that depends on an earlier read should pass the commit it read as `base`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = tuple(key)
        self.schema = schema
        self._location = HadoopPath(spark, self.path)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table does not exist."""
        versions = self._versions()
        return self._load(max(versions)) if versions else None

    def current(self) -> Commit:
        """Return the latest commit, raising if the table does not exist."""
        if commit := self.latest():
            return commit
        raise FileNotFoundError(f"no table at {self.path}")

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of `commit` (default: latest). Later writes do not affect the result."""
        commit = commit or self.current()
        return self.read_segments(commit.holding(), self._schema(commit))

    def read_segments(
        self, segments: Sequence[Segment], schema: StructType
    ) -> DataFrame:
        """Read the given segments into one DataFrame."""
        return self._scan(
            [path for segment in segments for path in self._paths(segment)], schema
        )

    def screened(
        self, incoming_df: DataFrame, commit: Commit
    ) -> AbstractContextManager[DataFrame]:
        """Read `commit` with source file paths and apply `screened_once` for the incoming keys.

        A job that derives its changes from existing rows can reuse this scan in `merge`.
        """
        return screened_once(self._with_files(commit), incoming_df, self.key)

    def deleted_keys(self, commit: Commit) -> DataFrame:
        """Return the keys deleted by merges. These tombstones are retained through compaction."""
        schema = self._schema(commit)
        return self.read_segments(
            commit.holding(DELETED_COL), StructType([schema[k] for k in self.key])
        )

    def appends_between(
        self, version: int, end_commit: Commit, ignore: Collection[str] = ()
    ) -> list[Segment] | None:
        """Return the segments appended after `version`, up to and including `end_commit`.

        Return None if the range includes a non-append commit, or if a commit or segment is missing.
        Commits with a tag in `ignore` are assumed to contain no relevant changes.
        """
        versions = range(version + 1, end_commit.version + 1)
        if not self._versions().issuperset([version, *versions]):
            return None
        commits = [
            commit for commit in map(self._load, versions) if commit.tag not in ignore
        ]
        added = [segment for commit in commits for segment in commit.added]
        is_append_only = all(commit.tag == APPEND_TAG for commit in commits)
        segments_exist = all(self._location.holds(segment.folder) for segment in added)
        return added if is_append_only and segments_exist else None

    def create(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.latest():
            return False
        self.replace(self._scan([], self.schema), "create", base=NO_COMMIT)
        return True

    def require_empty(self) -> Commit:
        """Return the base commit for an initial load, raising if the table already has rows."""
        base = self.latest()
        if base and not self.read(base).isEmpty():
            raise FileExistsError(f"the table at {self.path} has rows already")
        return base or NO_COMMIT

    def adopt(self, parquet_path: str) -> Commit:
        """Initialise the table from existing Parquet data without copying or modifying it."""
        base = self.require_empty()
        source = HadoopPath(self.spark, parquet_path)
        schema = self.schema or self.spark.read.parquet(parquet_path).schema
        segment = Segment(source.absolute(), source.size())
        return self._finish(
            Commit(base.version + 1, "adopt", schema.jsonValue(), [segment], [])
        )

    def append(
        self,
        df: DataFrame,
        tag: str = APPEND_TAG,
        *,
        base: Commit | None = None,
        mark: str = "",
        ledgers: Ledgers | None = None,
    ) -> Commit:
        """Append rows whose keys are new. Extra columns are readable only via `read_segments`."""
        return self.swap([], df, tag, base or self.latest() or NO_COMMIT, mark, ledgers)

    def replace(
        self,
        df: DataFrame,
        tag: str = "replace",
        *,
        base: Commit | None = None,
        ledgers: Ledgers | None = None,
    ) -> Commit:
        """Overwrite the table's data and any given ledgers.

        If `base` is omitted, rows read from this table must come from its latest commit.
        """
        if base is None:
            base = self.latest() or NO_COMMIT
            self._refuse_stale(df, base)
        old_segments = [
            segment
            for segment in base.segments
            if segment.ledger in ("", *(ledgers or ()))
        ]
        return self.swap(old_segments, df, tag, base, ledgers=ledgers)

    def swap(
        self,
        old_segments: Sequence[Segment],
        df: DataFrame,
        tag: str,
        base: Commit,
        mark: str = "",
        ledgers: Ledgers | None = None,
    ) -> Commit:
        """Replace `old_segments` with the rows of `df`, retaining all other segments."""
        removed_folders = {segment.folder for segment in old_segments}
        retained_segments = [
            segment
            for segment in base.segments
            if segment.folder not in removed_folders
        ]
        return self._commit(
            base, tag, df.schema, retained_segments, self._write_rows(df, mark), ledgers
        )

    def merge(
        self,
        changes: DataFrame,
        tag: str = "merge",
        *,
        base: Commit | None = None,
        mark: str = "",
        ledgers: Ledgers | None = None,
        screened: DataFrame | None = None,
    ) -> Commit:
        """Upsert full rows, one per key, and delete the keys whose `_deleted` column is true.

        Only the key columns are scanned, and only files containing a changed key are rewritten.
        To skip that scan, pass `screened`: the base commit already screened for all changed keys.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge by")
        base, tombstones = base or self.current(), []
        if screened is not None:
            changes = changes.drop(_FILE_COL)
        if DELETED_COL in changes.columns:
            with cached(changes):
                upserts = changes.filter(f"{DELETED_COL} IS NOT TRUE").drop(DELETED_COL)
                new_segment = self._write_rows(upserts, mark)
                tombstones = [
                    self._write(
                        changes.filter(DELETED_COL).select(*self.key),
                        ledger=DELETED_COL,
                    )
                ]
        else:
            new_segment = self._write_rows(changes, mark)
        schema = self._schema(base)
        changed_keys = self.read_segments([new_segment, *tombstones], schema).select(
            *self.key
        )
        retained_segments = self._without(changed_keys, base, screened) + tombstones
        return self._commit(base, tag, schema, retained_segments, new_segment, ledgers)

    def compact(self) -> Commit:
        """Rewrite all current rows into one segment, unless the table is already compacted."""
        base = self.current()
        first, *others = segments = base.holding()
        if not others and not first.files and "/" not in first.folder:
            return base
        return self.swap(
            segments, self.read(base), COMPACT_TAG, base, get_common_marker(segments)
        )

    def superseded(self) -> list[str]:
        """List data folders and files under the table path that the latest commit does not reference.

        Uncommitted data from a running job is listed too, so call this only when no job is writing.
        """
        active_segments = {
            segment.folder: segment for segment in self.current().segments
        }
        unreferenced_paths = []
        for name in sorted(
            name for name in self._location.names() if name.startswith("data-")
        ):
            folder = f"{self.path}/{name}"
            if name not in active_segments:
                unreferenced_paths.append(folder)
            elif active_segments[name].files:
                obsolete_files = set(HadoopPath(self.spark, folder).files()).difference(
                    active_segments[name].files
                )
                unreferenced_paths += [folder + file for file in sorted(obsolete_files)]
        return unreferenced_paths

    def purge(self) -> list[str]:
        """Delete superseded data written by this process and return the remaining superseded paths."""
        unreferenced_paths = set(self.superseded())
        for path, folder in list(_owned_folders.items()):
            if path in unreferenced_paths:
                _owned_folders.pop(path).remove()
            elif path.startswith(f"{self.path}/"):
                folder.remove_files(lambda file: path + file in unreferenced_paths)
        return self.superseded()

    def _versions(self) -> set[int]:
        names = self._location.names()
        if any(name.startswith("commit=") for name in names):
            raise RuntimeError(
                f"{self.path} has the layout of release 0.1; see the README"
            )
        return {
            int(match[1])
            for match in map(_COMMIT_FILE_PATTERN.fullmatch, names)
            if match
        }

    def _load(self, version: int) -> Commit:
        fields = json.loads(self._location.read_text(f"commit-{version:08d}.json"))
        segment_lists = {
            name: [Segment(**s) for s in fields[name]] for name in ("segments", "added")
        }
        return Commit(**fields | segment_lists)

    def _schema(self, commit: Commit) -> StructType:
        return self.schema or StructType.fromJson(commit.schema)

    def _folder(self, segment: Segment) -> str:
        return (
            segment.folder if "/" in segment.folder else f"{self.path}/{segment.folder}"
        )

    def _paths(self, segment: Segment) -> list[str]:
        return [self._folder(segment) + file for file in segment.files or [""]]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*map(literal_path, paths))
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def _refuse_stale(self, df: DataFrame, base: Commit) -> None:
        if base is NO_COMMIT:
            return
        input_files, current_files = (
            set(map(path_of_url, source.inputFiles()))
            for source in (df, self.read(base))
        )
        table_prefix = self._location.plain() + "/"
        table_inputs = {
            path
            for path in input_files
            if path in current_files or path.startswith(table_prefix)
        }
        if table_inputs and table_inputs != current_files:
            raise RuntimeError(
                f"another job wrote to {self.path} after these rows were read"
            )

    def _with_files(self, commit: Commit) -> DataFrame:
        return self.read(commit).withColumn(_FILE_COL, F.col("_metadata.file_path"))

    def _without(
        self, keys: DataFrame, base: Commit, screened: DataFrame | None
    ) -> list[Segment]:
        """Remove `keys` by rewriting the files that contain them, and return the resulting segments."""
        if not base.holding():
            return list(base.segments)
        existing_df = self._with_files(base) if screened is None else screened
        matched_file_rows = (
            bloom_semi_join(existing_df, keys, self.key)
            .select(_FILE_COL)
            .distinct()
            .collect()
        )
        urls_by_path = {path_of_url(url): url for url, in matched_file_rows}
        if not urls_by_path:
            return list(base.segments)
        retained_segments = [segment for segment in base.segments if segment.ledger]
        paths_by_mark = defaultdict(list)
        urls_by_mark = defaultdict(list)
        for segment in base.holding():
            folder = HadoopPath(self.spark, self._folder(segment))
            root = folder.plain()
            affected_files = {
                path.removeprefix(root)
                for path in urls_by_path
                if f"{path}/".startswith(f"{root}/")
            }
            if not affected_files:
                retained_segments.append(segment)
                continue
            paths_by_mark[segment.mark] += self._paths(
                replace(segment, files=sorted(affected_files))
            )
            urls_by_mark[segment.mark] += [
                urls_by_path[root + file] for file in sorted(affected_files)
            ]
            if unaffected_files := sorted(
                set(segment.files or folder.files()) - affected_files
            ):
                retained_segments.append(replace(segment, files=unaffected_files))
        for mark, paths in paths_by_mark.items():
            if screened is None:
                df = self._scan(paths, self._schema(base))
            else:
                # Spark uses this filter for file pruning, so no other files are opened.
                df = screened.filter(F.col(_FILE_COL).isin(urls_by_mark[mark])).drop(
                    _FILE_COL
                )
            retained_segments.append(
                self._write(bloom_anti_join(df, keys, self.key), mark)
            )
        return retained_segments

    def _write_rows(self, df: DataFrame, mark: str) -> Segment:
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema or ()
        }
        invalid_columns = [
            name
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if invalid_columns:
            raise ValueError(
                f"columns missing or of the wrong type for {self.path}: {invalid_columns}"
            )
        return self._write(df, mark)

    def _write(self, df: DataFrame, mark: str = "", ledger: str = "") -> Segment:
        name = f"data-{uuid.uuid4().hex}"
        folder = NewDirectory(self.spark, f"{self.path}/{name}")
        df.write.parquet(f"{self.path}/{name}")
        _owned_folders[f"{self.path}/{name}"] = folder
        return Segment(name, folder.size(), mark, ledger)

    def _folded(self, segments: Sequence[Segment], schema: StructType) -> list[Segment]:
        """Apply size-tiered compaction. Each rewrite multiplies the size of a row's segment."""
        compaction_groups = defaultdict(list)
        for segment in segments:
            tier = int(math.log(max(segment.size >> 20, 1), FOLD_COUNT))
            large_segment_key = (
                segment.folder if segment.size >= LARGE_SEGMENT_BYTES else None
            )
            compaction_groups[
                segment.mark, segment.ledger, tier, large_segment_key
            ].append(segment)
        result = []
        for (mark, ledger, *_), group in compaction_groups.items():
            if len(group) >= FOLD_COUNT:
                first_path = literal_path(self._folder(group[0]))
                group_schema = (
                    self.spark.read.parquet(first_path).schema if ledger else schema
                )
                num_files = math.ceil(
                    sum(segment.size for segment in group) / TARGET_FILE_BYTES
                )
                df = self.read_segments(group, group_schema).coalesce(num_files)
                group = [self._write(df, mark, ledger)]
            result += group
        return result

    def _commit(
        self,
        base: Commit,
        tag: str,
        schema: StructType,
        retained_segments: Sequence[Segment],
        new_segment: Segment,
        ledgers: Ledgers | None,
    ) -> Commit:
        if not re.fullmatch(r"\w+", tag):
            raise ValueError(
                f"a tag is made of letters, digits and underscores, unlike {tag!r}"
            )
        schema = self.schema or schema
        ledger_segments = [
            self._write(df, ledger=name) for name, df in (ledgers or {}).items()
        ]
        segments = [
            *self._folded(retained_segments, schema),
            new_segment,
            *ledger_segments,
        ]
        return self._finish(
            Commit(base.version + 1, tag, schema.jsonValue(), segments, [new_segment])
        )

    def _finish(self, commit: Commit) -> Commit:
        if max(self._versions(), default=0) != commit.version - 1:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; run this one again"
            )
        self._location.write_text(
            f"commit-{commit.version:08d}.json", json.dumps(asdict(commit))
        )
        return commit


def get_common_marker(segments: Sequence[Segment]) -> str:
    """Return the `mark` shared by all the segments, or an empty string if there is none."""
    marks = {segment.mark for segment in segments}
    return marks.pop() if len(marks) == 1 else ""


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read back the committed rows."""
    table = StoredTable(df.sparkSession, path, schema=df.schema)
    return table.read(table.replace(df))
