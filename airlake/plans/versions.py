"""Tables that change together: readers see all of one version or all of another.

A version is a small file that names the folders of every table.  Its number is its name, and the
highest number counts.  Tables are written to folders of their own first; the version's file then
appears under its name in one rename.  A run that fails before that leaves everything as it was, and
of two runs that start from the same version only one can publish.

The file system must rename atomically, as HDFS does.  Earlier versions stay readable: no folder is
ever changed, and none is removed but by the run that wrote it and failed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass
class Version:
    """The folders and row counts of every table, and notes that the next version needs."""

    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def rows(self, table: str) -> int:
        return sum(part["rows"] for part in self.tables[table]["parts"])


class VersionedTables:
    """A folder of tables with one current version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: list[str] = []

    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def current(self, number: int | None = None) -> Version:
        """The latest version, or the one with the given number; an empty one if there is none yet."""
        folder = self._hadoop.Path(f"{self.root}/versions")
        if number is None:
            names = ([s.getPath().getName() for s in self._fs.listStatus(folder)]
                     if self._fs.exists(folder) else [])
            number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[0] != "."), default=0)
        if not number:
            return Version()
        text = self.spark.read.text(self._version_path(number), wholetext=True).first()[0]
        return Version(**json.loads(text))

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """A table as the given version has it, the current one by default."""
        entry = (version or self.current()).tables[table]
        schema = StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).parquet(*[part["path"] for part in entry["parts"]])

    def write(self, df: DataFrame, table: str, add_to: Version | None = None) -> dict:
        """Write rows aside and return the table's entry; ``add_to`` keeps that version's rows too."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        self._written.append(path)
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        kept = add_to.tables[table]["parts"] if add_to and table in add_to.tables else []
        return {"schema": df.schema.json(), "parts": [*kept, {"path": path, "rows": rows}]}

    def publish(self, base: Version, tables: dict[str, dict], notes: dict[str, str] | None = None) -> Version:
        """Make the tables current, beside those of ``base`` that they do not replace, in one step."""
        new = Version(base.number + 1, {**base.tables, **tables}, {**base.notes, **(notes or {})})
        aside = self._hadoop.Path(f"{self.root}/versions/.{uuid.uuid4().hex}")
        out = self._fs.create(aside, False)
        out.write(bytearray(json.dumps(new.__dict__).encode()))
        out.close()
        options = self.spark._sc._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self.spark._jsc.hadoopConfiguration()).rename(
            aside, self._hadoop.Path(self._version_path(new.number)), options)
        self._written.clear()
        return new

    def discard(self) -> None:
        """Remove what this object has written and not published."""
        while self._written:
            self._fs.delete(self._hadoop.Path(self._written.pop()), True)
