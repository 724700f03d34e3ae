"""Directory operations on Spark's configured file system. Table data is never read or written here."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing
from copy import copy
from functools import cache
from threading import Lock
from typing import NamedTuple

from py4j.java_gateway import JavaObject, JVMView, get_java_class
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_ENTRIES_PER_PAGE = 10_000
# Hadoop getter chains for each listed entry: name, is-file flag, size and modification time.
_FILE_STATUS_GETTERS = (
    ("FileStatus.getPath", "Path.getName"),
    ("FileStatus.isFile",),
    ("FileStatus.getLen",),
    ("FileStatus.getModificationTime",),
)
_state_update_lock = Lock()


class FileEntry(NamedTuple):
    """A file's path relative to the listed folder, size in bytes, and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._storage.makeQualified(path).toString()

    def __truediv__(self, name: str) -> Folder:
        subfolder = copy(self)
        subfolder.location = f"{self.location.rstrip('/')}/{name}"
        return subfolder

    @property
    def pattern(self) -> str:
        """The location with glob characters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.location)

    def exists(self) -> bool:
        return self._storage.isDirectory(self._path)

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._child(name))

    def create(self) -> None:
        if not self.exists() and not self._storage.mkdirs(self._path):
            raise OSError(f"cannot create {self.location}")

    def files(self, recursive: bool = False) -> Iterator[FileEntry]:
        """Yield all files from an unordered, paginated listing, including files that Spark scans ignore.

        Hidden subfolders are always skipped because writers use them for uncommitted output.
        """
        if not self.exists():
            raise FileNotFoundError(f"no such folder: {self.location}")
        jvm = self.spark._jvm
        statuses = self._storage.listStatusIterator(self._path)
        while statuses.hasNext():
            page = _fetch_next_page(jvm, statuses)
            for name, is_file, size, modified in zip(
                *[
                    _apply_getters(jvm, page, *getters)
                    for getters in _FILE_STATUS_GETTERS
                ]
            ):
                if is_file == "true":
                    yield FileEntry(name, int(size), int(modified))
                elif recursive and not name.startswith((".", "_")):
                    yield from (
                        entry._replace(name=f"{name}/{entry.name}")
                        for entry in (self / name).files(True)
                    )

    def read_small(self, name: str) -> bytes:
        with closing(self._storage.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_small(self, name: str, content: bytes) -> None:
        with closing(self._storage.create(self._child(name))) as stream:
            stream.write(content)

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self.location)

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.location}/{name}")


class StateFile:
    """Small JSON state that persists across runs and is updated atomically without requiring atomic rename.

    Writes alternate between two files and reads use the latest valid version, so a partial write has no effect.
    """

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._names = [f"{name}.{parity}.json" for parity in ("even", "odd")]

    def read(self) -> dict:
        return self._latest()["content"]

    def update(self, changes: dict) -> None:
        with _state_update_lock:
            latest = self._latest()
            new_state = {
                "version": latest["version"] + 1,
                "content": latest["content"] | changes,
            }
            self._folder.write_small(
                self._names[new_state["version"] % 2],
                json.dumps(new_state, indent=1).encode(),
            )

    def _latest(self) -> dict:
        valid_states = filter(None, map(self._if_whole, self._names))
        return max(
            valid_states,
            key=lambda state: state["version"],
            default={"version": 0, "content": {}},
        )

    def _if_whole(self, name: str) -> dict | None:
        try:
            return (
                json.loads(self._folder.read_small(name))
                if self._folder.holds(name)
                else None
            )
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return None
            raise


def _fetch_next_page(jvm: JVMView, statuses: JavaObject) -> JavaObject:
    """Return the next page of a Hadoop listing as a Java list, iterating inside the JVM."""
    handles = jvm.java.lang.invoke.MethodHandles
    has_next, get_next = (
        _get_method_handle(jvm, f"org.apache.hadoop.fs.RemoteIterator.{name}")
        for name in ("hasNext", "next")
    )
    page = jvm.java.util.ArrayList(
        jvm.java.util.Collections.nCopies(_ENTRIES_PER_PAGE, statuses)
    )
    page.replaceAll(
        _as_operator(
            jvm,
            handles.guardWithTest(has_next, get_next, handles.empty(get_next.type())),
        )
    )
    page.removeAll(jvm.java.util.Collections.singleton(None))
    return page


def _apply_getters(jvm: JVMView, items: JavaObject, *getters: str) -> list[str]:
    """Apply Hadoop getters to a page of entries inside the JVM. Per-file Py4J calls take a second per 1,000 files."""
    values = getattr(jvm, "java.util.ArrayList")(items)
    for getter in getters:
        values.replaceAll(
            _as_operator(jvm, _get_method_handle(jvm, f"org.apache.hadoop.fs.{getter}"))
        )
    values.replaceAll(
        _as_operator(jvm, _get_method_handle(jvm, "java.lang.Object.toString"))
    )
    return getattr(jvm, "java.lang.String").join("/", values).split("/")


@cache
def _get_method_handle(jvm: JVMView, getter: str) -> JavaObject:
    """Return a method handle equivalent to the Java method reference ``Class::getter``."""
    class_name, _, method_name = getter.rpartition(".")
    method = get_java_class(getattr(jvm, class_name)).getMethod(method_name, None)
    return jvm.java.lang.invoke.MethodHandles.publicLookup().unreflect(method)


def _as_operator(jvm: JVMView, handle: JavaObject) -> JavaObject:
    operator = get_java_class(getattr(jvm, "java.util.function.UnaryOperator"))
    return getattr(jvm, "java.lang.invoke.MethodHandleProxies").asInterfaceInstance(
        operator, handle
    )
