"""Tables that are replaced together: readers see all of a new version or none of it.

Every version writes its tables to folders of its own. A small file named after the
version's number then says where they are; its appearance is the switch. Whoever
stops before that leaves readers at the version before, and a later run starts from
there. Of two runs that started from the same version only one can add the next; the
other gets an error and has changed nothing. Folders are never deleted here.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ConcurrentVersion(RuntimeError):
    """Another run has stored the version that this one was to become."""


@dataclass(frozen=True)
class Version:
    """Version ``number`` of a set of tables (0: nothing stored yet), with each table's folders and further facts."""

    number: int
    tables: dict[str, list[str]]
    facts: dict[str, int]


class VersionLog:
    """The versions under ``path``, on any storage that Spark can write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        jvm = spark.sparkContext._jvm
        self._gateway, self._hadoop, self._strings = spark.sparkContext._gateway, jvm.org.apache.hadoop.fs, jvm.org.apache.commons.io.IOUtils
        self._log = self._hadoop.Path(f"{path}/versions")
        configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._log.getFileSystem(configuration)
        # Unlike a file system's own rename, this one never replaces a file.
        self._context = self._hadoop.FileContext.getFileContext(self._files.getUri(), configuration)

    def _file(self, number: int):
        return self._hadoop.Path(self._log, f"{number:010d}.json")

    def latest(self) -> Version:
        """The version that counts now."""
        number = max((int(n[:-5]) for n in self.folders(f"{self.path}/versions") if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return Version(0, {}, {})
        stream = self._files.open(self._file(number))
        try:
            content = json.loads(self._strings.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(number, content["tables"], content["facts"])

    def folders(self, path: str) -> list[str]:
        """Names of what stands directly under ``path``."""
        where = self._hadoop.Path(path)
        return [s.getPath().getName() for s in self._files.listStatus(where)] if self._files.exists(where) else []

    def new_folder(self, table: str) -> str:
        """An unused folder for a table of the next version."""
        return f"{self.path}/tables/{table}-{uuid.uuid4().hex}"

    def switch(self, base: Version, tables: dict[str, list[str]], **facts: int) -> Version:
        """Make ``tables`` the version after ``base``; their folders are complete by now."""
        after = Version(base.number + 1, tables, facts)
        draft = self._hadoop.Path(self._log, f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft, False)
        stream.write(json.dumps({"tables": tables, "facts": facts}).encode())
        stream.close()
        try:
            self._context.rename(draft, self._file(after.number), self._gateway.new_array(self._gateway.jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as exc:
            self._files.delete(draft, False)
            if "FileAlreadyExists" in exc.java_exception.getClass().getName():
                raise ConcurrentVersion(f"another run has stored version {after.number} of {self.path}") from None
            raise
        return after
