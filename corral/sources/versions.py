"""Versioned tables: readers see the tables of the last finished run, whatever a later one does.

A run writes each table into a folder of its own and then publishes them all at once, by
creating one small file under ``_versions`` that names the folder of every table. Files are
numbered and never changed, and the highest complete one counts. Tables that a run does not
write stay as they were. Older folders stay on storage until whoever owns the location removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from corral.session import delete_folder, file_system, table_path
from corral.sources.schemas import TABLE_TYPES, as_declared


class VersionedTables:
    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._log = table_path(location, "_versions")

    def _versions(self) -> list[int]:
        fs, path = file_system(self._spark, self._log)
        return sorted(int(f.getPath().getName()) for f in fs.listStatus(path)) if fs.exists(path) else []

    def folders(self) -> dict[str, str]:
        """Folder of each published table, relative to the location; none before the first run."""
        for number in reversed(self._versions()):
            fs, path = file_system(self._spark, f"{self._log}/{number}")
            stream = fs.open(path)
            content = self._spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if content.endswith("\n"):  # else its run was stopped while writing it
                return json.loads(content)
        return {}

    def read(self, table: str) -> DataFrame:
        """The published table. One that was never published is an error."""
        folders = self.folders()
        if table not in folders:
            raise ValueError(f"no table {table} has been published at {self._location}")
        return self._open(table, folders[table])

    def read_parts(self, table: str) -> DataFrame:
        """Everything published under ``table/...``, as one table that grows by a part with each run."""
        parts = [folder for name, folder in self.folders().items() if name.startswith(f"{table}/")]
        if not parts:
            raise ValueError(f"no part of {table} has been published at {self._location}")
        return self._spark.read.parquet(*[table_path(self._location, folder) for folder in parts])

    def _open(self, table: str, folder: str) -> DataFrame:
        reader = self._spark.read
        if table in TABLE_TYPES:
            reader = reader.schema(TABLE_TYPES[table])
        return reader.parquet(table_path(self._location, folder))

    def start_run(self) -> Run:
        return Run(self)


class Run:
    """Tables written by one run. Leaving the block publishes them; an error deletes them instead."""

    def __init__(self, tables: VersionedTables):
        self._tables, self._id, self._folders = tables, uuid.uuid4().hex, {}
        self._next = max(tables._versions(), default=0) + 1

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Store a table, with its declared types if it has any, and return it read back."""
        self._folders[table] = f"runs/{self._id}/{table}"
        typed = as_declared(df, table) if table in TABLE_TYPES else df
        typed.write.parquet(table_path(self._tables._location, self._folders[table]))
        return self._tables._open(table, self._folders[table])

    def __enter__(self) -> Run:
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        tables = self._tables
        if error is not None:
            delete_folder(tables._spark, table_path(tables._location, f"runs/{self._id}"))
            return
        content = json.dumps(tables.folders() | self._folders, indent=1) + "\n"
        fs, path = file_system(tables._spark, f"{tables._log}/{self._next}")
        stream = fs.create(path, False)  # fails if another run has published since this one began
        stream.write(bytearray(content.encode()))
        stream.close()
