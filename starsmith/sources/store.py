"""Gold and state tables as versioned Parquet folders.

Plain Parquet has no transaction log, and a table cannot be overwritten while
the job that computes its new contents still reads it.  Each write of a table
therefore goes to a new folder ``<root>/<name>/v<NNNNNNNN>-<attempt>``; a version counts
once Spark's committer has left its ``_SUCCESS`` marker, and readers take the
newest committed version.  A write that stops halfway leaves no marker, so the
previous version stays the readable table, and re-running the step simply
writes the next version.  Older versions are kept (they are the table's
history) and can be read by number.

File-system calls go through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# A version folder: ``v<8 digits>``, with an attempt suffix when several runs
# may write the same version number.
_VERSION = re.compile(r"^v(\d{8})(?:-[0-9a-f]+)?$")
# In a version's folder, says that a partition is gone since this version.
_REMOVED = "_removed."


class VersionedStore:
    """Tables below one root folder, each a sequence of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- file-system helpers -------------------------------------------------
    def path_exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file."""
        out = self._fs.create(self._Path(path), False)
        out.write(bytearray(text.encode()))
        out.close()

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versions ------------------------------------------------------------
    def _committed(self, name: str) -> dict[int, str]:
        """Committed version number -> its folder name (the first committed attempt).

        One glob for the commit markers, however many versions there are.
        """
        pattern = self._Path(f"{self.table_dir(name)}/v*/_SUCCESS")
        found = self._fs.globStatus(pattern) or []
        out: dict[int, str] = {}
        for child in sorted(st.getPath().getParent().getName() for st in found):
            m = _VERSION.match(child)
            if m:
                out.setdefault(int(m.group(1)), child)
        return out

    def versions(self, name: str) -> list[int]:
        """Committed version numbers of ``name``, ascending."""
        return sorted(self._committed(name))

    def latest_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def version_path(self, name: str, version: int) -> str:
        folder = self._committed(name).get(version, f"v{version:08d}")
        return f"{self.table_dir(name)}/{folder}"

    def read(self, name: str, version: int | None = None,
             at_most: int | None = None) -> DataFrame | None:
        """The newest committed version, the given one, or the newest up to ``at_most``.

        None when there is no such version.
        """
        committed = self._committed(name)
        if version is not None:
            v = version if version in committed else None
        else:
            eligible = [x for x in committed if at_most is None or x <= at_most]
            v = max(eligible) if eligible else None
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.table_dir(name)}/{committed[v]}")

    def read_all(self, name: str, at_most: int | None = None) -> DataFrame | None:
        """The rows of every committed version together (up to ``at_most``), for tables whose versions only add rows."""
        paths = [f"{self.table_dir(name)}/{folder}" for v, folder in sorted(self._committed(name).items()) if at_most is None or v <= at_most]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              version: int | None = None, notes: Sequence[str] = (), placed: bool = False) -> int:
        """Write ``df`` as the next version of ``name`` (or as ``version``); return its number.

        ``notes`` are names of empty files that are committed with the version.
        ``placed`` says that each partition's rows lie in few tasks already.

        Numbers never repeat: a folder left by a stopped write is skipped too.
        With an explicit ``version`` that is already committed nothing is
        written: a replayed step that computes the same version is a no-op.
        """
        if version is not None and version in self.versions(name):
            return version
        if version is None:
            taken = [int(m.group(1)) for c in self.children(self.table_dir(name))
                     if (m := _VERSION.match(c))]
            version = (max(taken) + 1) if taken else 1
        # A fresh attempt folder, so a folder left by a stopped attempt is never reused.
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        if partition_by and not placed:
            # Rebalance on the partition columns: adaptive execution merges small
            # pieces and splits skewed ones, so each partition gets a few
            # right-sized files instead of one file per task.
            df = df.hint("rebalance", *partition_by)
        for note in notes:
            self.write_text(f"{self.table_dir(name)}/{folder}/{note}", "")
        writer = df.write.mode("append" if notes else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/{folder}")
        return version


class PartitionedVersionedStore:
    """A table whose loads replace only the partitions they touch.

    Each load writes the touched partitions, partitioned by one column, into a
    new version folder ``<root>/<name>/v<NNNNNNNN>-<attempt>/<col>=<value>/``;
    the version counts once its ``_SUCCESS`` marker exists, so a load is
    atomic.  The table is, per partition value, that partition's folder in the
    newest committed version holding it.  A load therefore rewrites the rows of
    the partitions it changes, not the whole table, and a stopped load leaves
    the previous table readable.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str):
        self.versions_store = VersionedStore(spark, root)
        self.spark = spark
        self.partition_col = partition_col

    def _current_folders(self, name: str, at_most: int | None = None) -> dict[str, str]:
        """Partition folder name (``col=value``) -> path of its newest committed copy, up to a version."""
        store = self.versions_store
        out: dict[str, str] = {}
        committed = store._committed(name)
        for version in sorted(v for v in committed if at_most is None or v <= at_most):
            base = f"{store.table_dir(name)}/{committed[version]}"
            for child in sorted(store.children(base), key=lambda c: not c.startswith(_REMOVED)):  # removals first
                if child.startswith(f"{self.partition_col}="):
                    out[child] = f"{base}/{child}"
                elif child.startswith(_REMOVED):
                    out.pop(child.removeprefix(_REMOVED), None)
        return out

    def exists(self, name: str) -> bool:
        return self.versions_store.exists(name)

    def partitions(self, name: str) -> list[str]:
        """The partition values that the table holds, as text."""
        return [folder.split("=", 1)[1] for folder in self._current_folders(name)]

    def read(self, name: str, values: list | None = None, schema=None, at_most: int | None = None) -> DataFrame | None:
        """The table (or the given partition values of it); None before the first load.

        The partition column is not part of the result.  With ``at_most`` the
        table is read as it stood after that version.
        """
        folders = self._current_folders(name, at_most)
        if not folders:
            return None
        if values is not None:
            wanted = {self._folder_name(v) for v in values}
            folders = {k: p for k, p in folders.items() if k in wanted}
        if not folders:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*sorted(folders.values()))

    def read_changed(self, name: str, since: int | None, at_most: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
        """The partitions written or removed after version ``since`` (up to ``at_most``): as they are now, and as they were then."""
        now = self._current_folders(name, at_most)
        then = {} if since is None else self._current_folders(name, since)
        changed = [k for k in {*now, *then} if now.get(k) != then.get(k)]
        paths = [sorted(folders[k] for k in changed if k in folders) for folders in (now, then)]
        return tuple(self.spark.read.parquet(*p) if p else None for p in paths)

    def _folder_name(self, value) -> str:
        text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        return f"{self.partition_col}={text}"

    def write(self, name: str, df: DataFrame, removed: Sequence = (), placed: bool = False) -> int:
        """Write ``df`` (holding the partition column) as a new version of its partitions.

        The partition values in ``removed`` leave the table with the same commit,
        unless ``df`` has new rows for them; earlier versions still hold them.
        ``placed`` is as for :meth:`VersionedStore.write`.
        """
        return self.versions_store.write(name, df, partition_by=[self.partition_col], notes=[_REMOVED + self._folder_name(v) for v in removed], placed=placed)
