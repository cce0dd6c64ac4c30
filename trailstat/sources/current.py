"""Stored tables that readers always see whole, whatever happens to the job that replaces them.

A new version is written beside the old one. Only when it is complete does one small file name it as
the content of the table, so a job that stops at any point leaves the old table or the new one. A table
may be kept in numbered parts, of which a write replaces some; the others stay where they are.

One job at a time may write a table. Older versions stay on disk for readers that began with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailstat.sources.store import read_if_exists

# Each write adds one row: its number, and the folder that holds each part from then on.
SWITCHES = "number bigint, folders map<int, string>"


class CurrentTable:
    """The table at ``path``, in files of format ``form``; a table that was never written has no rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None, form: str = "parquet"):
        self.spark, self.path, self.schema, self.form = spark, path.rstrip("/"), schema, form

    def _last_switch(self) -> tuple[int, dict[int, str]]:
        switches = read_if_exists(self.spark, f"{self.path}/switches", SWITCHES)
        last = None if switches is None else switches.orderBy("number", ascending=False).first()
        return (last["number"], last["folders"]) if last else (0, {})

    def _switch(self, number: int, folders: dict[int, str]) -> None:
        row = self.spark.createDataFrame([(number, folders)], SWITCHES).coalesce(1)
        row.write.mode("append").parquet(f"{self.path}/switches")

    def folders(self, parts: Iterable[int] | None = None) -> list[str]:
        """Folders that hold the current rows, of some parts or of all."""
        held = self._last_switch()[1]
        return [f"{self.path}/{held[part]}" for part in sorted(held) if parts is None or part in parts]

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        folders = self.folders(parts)
        if not folders:
            return self.spark.createDataFrame([], self.schema or StructType())
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.format(self.form).load(folders)

    def replace(self, df: DataFrame) -> None:
        """Make ``df``, which may read this table, its whole content."""
        folder = f"versions/{uuid.uuid4().hex}"
        df.write.format(self.form).save(f"{self.path}/{folder}")
        self._switch(self._last_switch()[0] + 1, {0: folder})

    def replace_parts(self, df: DataFrame, part: str) -> None:
        """Replace the parts that the whole-number column ``part`` of ``df`` names."""
        folder = f"versions/{uuid.uuid4().hex}"
        df.write.partitionBy(part).format(self.form).save(f"{self.path}/{folder}")
        written = self.spark.read.schema(f"{part} int").format(self.form).load(f"{self.path}/{folder}").distinct().collect()
        number, held = self._last_switch()
        self._switch(number + 1, held | {row[part]: f"{folder}/{part}={row[part]}" for row in written})
