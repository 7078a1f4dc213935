"""Versioned tables on plain Parquet: overwrite, append, time travel and history.

Layout under a table folder::

    data/<attempt>/part-*.parquet   rows added by one version
    _commits/00000003.json          the commit of version 3

A version's rows are written first, into a folder unique to the attempt, and
become visible only when its commit file is created. A failed or interrupted
write therefore never shows up: readers trust only committed versions, a
retry writes a new attempt folder, and the folder of a failed attempt is
removed by the writer that made it. An append stores only the new rows; reading
version ``v`` unions the folders from the last overwrite at or before ``v``
through ``v``, so time travel reads data in place and copies nothing. A
replacement stores new rows for one value of a column, such as one month; from then
on readers leave that value's earlier rows out. No other row is written again.

The log is read anew for every operation, so writers in other processes are
seen. A commit file is only ever created, never replaced: a writer that finds its
version taken takes the next one, and both writers' rows stay.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("mode", StringType(), False),
        StructField("committed_at", StringType(), False),
        StructField("location", StringType(), False),
        StructField("tag", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("schema", StringType(), True),
        StructField("column", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

#: Parts of a table that are written at the same time.
PARTS_AT_ONCE = 4

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def iso_utc(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).isoformat().replace("+00:00", "Z")


@dataclass(frozen=True)
class Commit:
    version: int
    mode: str
    committed_at: str
    location: str
    tag: str | None = None
    rows: int | None = None
    schema: str | None = None
    column: str | None = None  # a replacement replaces the earlier rows with this value, as text, in this column
    value: str | None = None


class VersionError(LookupError):
    """The requested version was never committed, or too few versions exist."""


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run (e.g. a failed attempt)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False if it exists already, which is then left as it is."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        out = fs.create(target, False)
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


class VersionedTable:
    """A table whose every overwrite or append is a new, readable version."""

    def __init__(self, spark: SparkSession, root: str, clock: Clock = utc_now):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[Commit]:
        """Committed versions in order; the log holds one small file per version."""
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._log).filter("version is not null").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return sorted((Commit(**r.asDict()) for r in rows), key=lambda c: c.version)

    def current_version(self) -> int | None:
        commits = self.commits()
        return commits[-1].version if commits else None

    def version_tagged(self, tag: str) -> int | None:
        """The version committed with ``tag`` (e.g. a stream batch id), if any."""
        found = [c.version for c in self.commits() if c.tag == tag]
        return found[-1] if found else None

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> tuple[str, int]:
        """Write rows that no version shows yet; returns their folder and number."""
        location = f"data/{uuid.uuid4().hex}"
        path = f"{self.root}/{location}"
        try:
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        except Exception:
            remove_own_folder(self.spark, path)
            raise
        # From the Parquet footers; no data is read.
        return location, self.spark.read.schema(df.schema).parquet(path).count()

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        column: str | None = None,
        value: str | None = None,
    ) -> int:
        return self._publish(df, *self._write(df, partition_by), mode, tag, column, value)

    def _publish(
        self,
        df: DataFrame,
        location: str,
        added: int,
        mode: str,
        tag: str | None = None,
        column: str | None = None,
        value: str | None = None,
    ) -> int:
        """Commit written rows; a version's row count is what it adds less what it replaces."""
        if column:
            added -= self.read().filter(F.col(column) == value).count()
        commits = self.commits()
        version = commits[-1].version + 1 if commits else 0
        while True:
            commit = Commit(version, mode, iso_utc(self.clock()), location, tag, added, df.schema.json(), column, value)
            if create_file(self.spark, f"{self._log}/{version:08d}.json", json.dumps(asdict(commit))):
                return version
            version += 1

    def overwrite(self, df: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()) -> int:
        """Commit a version holding only ``df``'s rows; earlier versions stay readable."""
        return self._commit(df, "overwrite", tag, partition_by)

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Commit a version holding the previous version's rows plus ``df``'s, without deduplication."""
        if not self.commits():
            return self._commit(df, "overwrite", tag)
        return self._commit(df, "append", tag)

    def overwrite_and_append(self, parts: Sequence[DataFrame]) -> list[int]:
        """Commit one version per part, in order: an overwrite with the first, then appends.

        Several parts are written at the same time, since one alone may have too
        few files to keep a cluster busy. If a part fails, the versions before it
        stay and the parts after it are removed.
        """
        versions: list[int] = []
        with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
            writes = [pool.submit(inheritable_thread_target(self.spark)(self._write), part) for part in parts]
            try:
                for part, write in zip(parts, writes, strict=True):
                    versions.append(self._publish(part, *write.result(), "append" if versions else "overwrite"))
            except Exception:
                for write in writes[len(versions) + 1 :]:
                    if not write.cancel() and not write.exception():
                        remove_own_folder(self.spark, f"{self.root}/{write.result()[0]}")
                raise
        return versions

    def replace(self, df: DataFrame, column: str, value: str, tag: str | None = None) -> int:
        """Commit a version in which the rows with ``value`` in ``column`` are those of ``df``.

        ``df`` may be empty, which takes the rows out. Its rows with other values
        are left out. Stored files stay as they are, and a failed write leaves the
        current version readable.
        """
        rows = df.select(*self.read().columns).filter(F.col(column) == value)
        return self._commit(rows, "replace", tag, column=column, value=value)

    def _chain(self, version: int | None, commits: list[Commit]) -> list[Commit]:
        if not commits:
            raise VersionError(f"{self.root} has no committed version")
        if version is None:
            version = commits[-1].version
        by_version = {c.version: c for c in commits}
        if version not in by_version:
            raise VersionError(f"version {version} of {self.root} was never committed")
        start = max(c.version for c in commits if c.version <= version and c.mode == "overwrite")
        return [c for c in commits if start <= c.version <= version]

    def read(self, version: int | None = None, schema: StructType | None = None) -> DataFrame:
        """The rows readable at ``version`` (the current version by default).

        The columns are those of its last commit, which a version without rows
        has nowhere else.
        """
        chain = self._chain(version, self.commits())
        if schema is None and chain[-1].schema:
            schema = StructType.fromJson(json.loads(chain[-1].schema))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        parts: list[tuple[list[str], Column]] = [([], F.lit(True))]
        for c in reversed(chain):  # each replacement hides rows of the versions before it
            parts[-1][0].append(f"{self.root}/{c.location}")
            if c.column:
                parts.append(([], parts[-1][1] & ~F.col(c.column).eqNullSafe(F.lit(c.value))))
        read = [reader.parquet(*reversed(paths)).filter(shown) for paths, shown in parts if paths]
        return reduce(DataFrame.unionByName, reversed(read))

    def added(self, version: int) -> DataFrame:
        """The rows that ``version`` itself wrote, without those of the versions before it."""
        commit = self._chain(version, self.commits())[-1]
        return self.spark.read.schema(StructType.fromJson(json.loads(commit.schema))).parquet(f"{self.root}/{commit.location}")

    def history(self) -> DataFrame:
        """One row per version: version, mode, committed_at, row_count, is_current.

        Each commit row records how many rows its version added, so the history
        is read from the log alone: readable rows are the running total since
        the last overwrite.
        """
        commits = self.commits()
        if not commits:
            raise VersionError(f"{self.root} has no committed version")
        rows, readable = [], 0
        for c in commits:
            readable = (c.rows or 0) if c.mode == "overwrite" else readable + (c.rows or 0)
            rows.append((c.version, c.mode, c.committed_at, readable, c.version == commits[-1].version))
        return self.spark.createDataFrame(
            rows, "version long, mode string, committed_at string, row_count long, is_current boolean"
        )


def compare_versions(
    table: VersionedTable, query: Callable[[DataFrame], DataFrame], versions: tuple[int, int] | None = None
) -> DataFrame:
    """Run ``query`` on two versions (previous and current by default) and stack the answers.

    Both versions are read in place; nothing is copied. Fewer than two committed
    versions is an error.
    """
    commits = table.commits()
    if versions is None:
        if len(commits) < 2:
            raise VersionError(f"{table.root} needs two committed versions to compare, has {len(commits)}")
        versions = (commits[-2].version, commits[-1].version)
    parts = [query(table.read(v)).select(F.lit(v).cast("long").alias("version"), "*") for v in versions]
    return parts[0].unionByName(parts[1])


def diff_versions(
    table: VersionedTable, older: int, newer: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows added or removed between two versions, as multisets (NULL equal to NULL).

    ``columns`` restricts the comparison (e.g. leaving out capture times).
    """
    a = table.read(older)
    b = table.read(newer)
    cols = list(columns or a.columns)
    counted = (
        a.select(*cols, F.lit(-1).alias("__d"))
        .unionByName(b.select(*cols, F.lit(1).alias("__d")))
        .groupBy(*cols)
        .agg(F.sum("__d").alias("__n"))
        .filter(F.col("__n") != 0)
    )
    return counted.select(
        F.when(F.col("__n") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *cols,
        F.abs(F.col("__n")).cast("long").alias("copies"),
    )
