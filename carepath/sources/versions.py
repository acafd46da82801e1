"""A published table of which readers always see one complete version.

Each version is a folder of its own.  A small catalog file names the folder of every
version and the one that readers get by default.  It is replaced in one step after a
version is complete, so a reader sees the old set or the new one, and a run that fails
changes nothing.

A version may be cut into parts, each with files of its own.  Publishing some of its
parts again leaves the files of the others as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG = "versions.json"


class VersionedTable:
    """Versions of a table in the folder ``root``, each under a name such as its run date.

    One writer at a time; any number of readers.  A version that is published again, and
    versions that a killed run never finished, leave folders that the catalog no longer
    or never names; readers do not see them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # What this object wrote: folders in use, and those each later publish replaced.
        self._own: set[str] = set()
        self._replaced: list[set[str]] = []

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    @property
    def _files(self):
        return self._path(CATALOG).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _catalog(self) -> dict:
        if not self._files.exists(self._path(CATALOG)):
            return {"current": None, "versions": {}}
        return json.loads(self.spark.read.text(f"{self.root}/{CATALOG}", wholetext=True).first().value)

    def _replace_catalog(self, catalog: dict) -> None:
        jvm, draft = self.spark.sparkContext._jvm, self._path(f"_draft-{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(catalog), "utf-8"))
        out.close()
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(draft, self._path(CATALOG), options)

    def publish(
        self, rows: DataFrame, version: str, keep_replaced: int | None = None,
        part: str | None = None, only: Collection[int] | None = None,
    ) -> None:
        """Writes ``rows`` as ``version``, replacing one of that name, and makes it the default.

        If the write fails, its files are deleted and readers keep what they had.
        ``keep_replaced`` limits how many sets that this object wrote earlier stay for
        readers that have them open; by default all do.

        ``part`` names an integer column that cuts the version into parts; readers do not
        get that column.  With ``only``, ``rows`` are the new rows of just those parts.
        """
        folder = f"data-{uuid.uuid4().hex}"
        try:
            if part is None:
                rows.write.parquet(f"{self.root}/{folder}")
            else:
                rows.repartition(part).write.partitionBy(part).parquet(f"{self.root}/{folder}")
            catalog = self._catalog()
            stored = folder if part is None else self._parts(rows, folder, part, catalog["versions"].get(version), only)
            catalog["versions"][version] = stored
            self._replace_catalog({**catalog, "current": version})
        except BaseException:
            self._files.delete(self._path(folder), True)
            raise
        self._own |= {f for f in _folders(stored) if f.startswith(folder)}
        replaced = self._own - {f for v in catalog["versions"].values() for f in _folders(v)}
        self._own -= replaced
        self._replaced.append(replaced)
        if keep_replaced is not None:
            while len(self._replaced) > keep_replaced:
                for old in self._replaced.pop(0):
                    self._files.delete(self._path(old), True)

    def _parts(self, rows: DataFrame, folder: str, part: str, before: dict | None, only: Collection[int] | None) -> dict:
        """The catalog entry of a version in parts, of which ``folder`` holds the new ones."""
        kept = {} if only is None else {p: f for p, f in before["parts"].items() if int(p) not in only}
        names = [s.getPath().getName() for s in self._files.listStatus(self._path(folder))]
        new = {n.removeprefix(f"{part}="): f"{folder}/{n}" for n in names if n.startswith(f"{part}=")}
        return {"schema": rows.drop(part).schema.jsonValue(), "parts": {**kept, **new}}

    def versions(self) -> list[str]:
        """The names of all complete versions, sorted."""
        return sorted(self._catalog()["versions"])

    @property
    def current(self) -> str | None:
        """The name of the version that readers get by default: the one completed last."""
        return self._catalog()["current"]

    def read(self, version: str | None = None, parts: Collection[int] | None = None) -> DataFrame:
        """The rows of ``version``, or of the current one; of a version in parts, all or the given ones."""
        catalog = self._catalog()
        name = version or catalog["current"]
        if name not in catalog["versions"]:
            raise LookupError(f"{self.root} has no version {name!r}" if name else f"nothing has been published to {self.root}")
        stored = catalog["versions"][name]
        if isinstance(stored, str):
            return self.spark.read.parquet(f"{self.root}/{stored}")
        schema = T.StructType.fromJson(stored["schema"])
        paths = [f"{self.root}/{f}" for p, f in stored["parts"].items() if parts is None or int(p) in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def _folders(stored: str | dict) -> list[str]:
    return [stored] if isinstance(stored, str) else list(stored["parts"].values())
