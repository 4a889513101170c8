"""Atomic table versions on plain Parquet.

Plain Parquet has no transactions: overwriting a path that the same plan reads
deletes the input first, and a failed overwrite leaves nothing behind.  Every
write here therefore goes to a new version folder, and the version becomes
current only when a file with one line per written part joins the table's commit
log, under its final name and whole.  Readers see the latest
committed version of every part, so a failed run leaves the earlier table
readable and a half-written version is never read.

A *part* is a named slice that is replaced as a whole: ``""`` for a table
replaced whole, ``snp_dt_mth_prtn=2026-12-01`` for one month of a gold table,
``open`` and ``closed/...`` for a daily-applied history.  Writing a table whole
retires all its other parts in the same log append.  One writer per table is
assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("part", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("applied_through", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
])

#: Halves the row fingerprints, which are most of a history's bytes.
COMPRESSION = "zstd"


class LoadRefused(ValueError):
    """A load broke one of its guards and was not committed."""


class TableStore:
    """Tables under one root folder, each with versioned parts and a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit-log rows per table, read once and then kept up to date by this
        # instance's own commits (one writer per table).
        self._logs: dict[str, list[T.Row]] = {}

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _log_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/_commits"

    def commit(self, table: str, parts: Mapping[str, DataFrame], applied_through: dt.date | None = None,
               guards: Iterable[Observation] = ()) -> dict[str, str]:
        """Write every part to a fresh folder, then make them current in one log append.

        ``guards`` observe the written rows; if one of them counted any, the
        load is refused and the table stays as it was.
        """
        seq = time.time_ns()
        tag = f"{seq}-{uuid.uuid4().hex[:8]}"
        written = {}
        for part, df in parts.items():
            sub = f"{part}/" if part else ""
            path = f"{self.table_dir(table)}/{sub}v={tag}"
            df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
            written[part] = path
        broken = [f"{count} {guard._name}" for guard in guards for count in guard.get.values() if count]
        if broken:
            raise LoadRefused(f"{table}: {', '.join(broken)}")
        rows = [(part, path, seq, applied_through, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                for part, path in written.items()]
        if "" in parts:
            rows += self._retired(set(self.current_paths(table)) - set(parts), seq)
        self._append_log(table, rows)
        return written

    @staticmethod
    def _retired(parts: Iterable[str], seq: int) -> list[tuple]:
        """Log rows that take parts out of the table: they have no folder."""
        return [(part, "", seq, None, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for part in parts]

    def _append_log(self, table: str, rows: list[tuple]) -> None:
        known = self._log(table)
        found = [T.Row(**dict(zip(LOG_SCHEMA.names, row))) for row in rows]
        lines = "".join(json.dumps({k: v.isoformat() if isinstance(v, dt.date) else v for k, v in row.asDict().items()})
                        + "\n" for row in found)
        fs, folder = self._file_system(self._log_dir(table))
        name = f"{rows[0][2]}-{uuid.uuid4().hex[:8]}.json"
        unfinished = self.spark._jvm.org.apache.hadoop.fs.Path(folder, f".{name}")
        out = fs.create(unfinished)
        out.write(lines.encode())
        out.close()
        if not fs.rename(unfinished, self.spark._jvm.org.apache.hadoop.fs.Path(folder, name)):
            raise OSError(f"{table}: the commit {name} could not be given its name")
        self._logs[table] = known + found

    def _file_system(self, folder: str):
        """The file system that holds ``folder``, and the folder as its path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def stage(self, table: str, df: DataFrame, column: str, required: Iterable[str] = (),
              carried: Mapping[str, DataFrame] | None = None) -> dict[str, str]:
        """Write ``df`` once, in one folder per value of ``column``; return each part's folder.

        The parts stay unread until ``adopt`` makes them current.  ``required``
        values get an empty folder when ``df`` has no rows for them.  ``carried``
        has further rows of some values, which are written as they come from their
        files, without a shuffle or sort.
        """
        base = f"{self.table_dir(table)}/batch/v={time.time_ns()}-{uuid.uuid4().hex[:8]}"
        # Rebalance by the part value: adaptive execution sizes the write tasks,
        # so a part gets a few well-sized files instead of one per upstream task.
        laid_out = df.withColumn("__part", F.col(column).cast("string")).hint("rebalance", "__part")
        laid_out.write.mode("errorifexists").partitionBy("__part").parquet(base, compression=COMPRESSION)
        written = {f"{column}={v}": f"{base}/__part={v}" for v in self._folders(base, "__part=")}
        for v in required:
            if f"{column}={v}" not in written:
                empty = f"{base}/__empty={v}"
                df.limit(0).write.mode("errorifexists").parquet(empty)
                written[f"{column}={v}"] = empty
        for v, rows in (carried or {}).items():
            path = written.setdefault(f"{column}={v}", f"{base}/__part={v}")
            rows.select(*df.columns).write.mode("append").parquet(path, compression=COMPRESSION)
        return written

    def _folders(self, base: str, prefix: str) -> list[str]:
        """What follows ``prefix`` in the names of the folders in ``base``: one listing, no files."""
        fs, folder = self._file_system(base)
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(n.removeprefix(prefix) for n in names if n.startswith(prefix))

    def adopt(self, table: str, staged: Mapping[str, str], applied_through: dt.date | None = None,
              retired: Iterable[str] = ()) -> None:
        """Make staged parts current and take ``retired`` ones out of the table, in one log append."""
        seq, now = time.time_ns(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(part, path, seq, applied_through, now) for part, path in staged.items()]
        if rows:
            self._append_log(table, rows + self._retired(retired, seq))

    def commit_partitioned(self, table: str, df: DataFrame, column: str,
                           applied_through: dt.date | None = None,
                           required: Iterable[str] = (), retired: Iterable[str] = (),
                           carried: Mapping[str, DataFrame] | None = None) -> dict[str, str]:
        """Replace one part per value of ``column`` with a single partitioned write.

        Parts without rows in ``df`` keep their previous version, except the
        ``required`` values, which become empty when ``df`` has no rows for
        them, and the ``retired`` parts, which leave the table.  For ``carried``
        see ``stage``.
        """
        staged = self.stage(table, df, column, required, carried)
        self.adopt(table, staged, applied_through, retired)
        return staged

    def replace(self, table: str, df: DataFrame, part: str = "",
                applied_through: dt.date | None = None, guards: Iterable[Observation] = ()) -> str:
        """Make ``df`` the new content of one part (the whole table by default)."""
        return self.commit(table, {part: df}, applied_through, guards)[part]

    def append(self, table: str, df: DataFrame) -> str:
        """Add ``df`` to the table as a part of its own (an appended load)."""
        return self.replace(table, df, part=f"load={time.time_ns()}-{uuid.uuid4().hex[:6]}")

    def _log(self, table: str) -> list[T.Row]:
        if table not in self._logs:
            self._logs[table] = self._read_log(table)
        return self._logs[table]

    def _read_log(self, table: str) -> list[T.Row]:
        fs, folder = self._file_system(self._log_dir(table))
        if not fs.exists(folder):  # never committed
            return []
        # The log has one row per committed part version: small metadata.
        return self.spark.read.schema(LOG_SCHEMA).json(self._log_dir(table)).collect()

    def current_paths(self, table: str) -> dict[str, str]:
        latest: dict[str, T.Row] = {}
        for row in self._log(table):
            if row.part not in latest or row.seq > latest[row.part].seq:
                latest[row.part] = row
        return {p: r.path for p, r in sorted(latest.items()) if r.path}

    def applied_dates(self, table: str) -> set[dt.date]:
        return {r.applied_through for r in self._log(table) if r.applied_through is not None}

    def applied_through(self, table: str) -> dt.date | None:
        return max(self.applied_dates(table), default=None)

    def exists(self, table: str) -> bool:
        return bool(self.current_paths(table))

    def read(self, table: str, schema: T.StructType | None = None,
             parts: list[str] | None = None) -> DataFrame | None:
        """Current content of the table (or of the named parts); None if never committed."""
        paths = self.current_paths(table)
        if parts is not None:
            paths = {p: v for p, v in paths.items() if p in parts}
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths.values())


def part_name(column: str, value) -> str:
    """Folder-style part name for one value of a partition column."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return f"{column}={text}"

