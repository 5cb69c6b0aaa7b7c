"""Small-file and folder operations built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COMMONS_COLLECTIONS_PACKAGE = "org.apache.commons.collections4"


class FileEntry(NamedTuple):
    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} is missing: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(
    spark: SparkSession, path: str, sized: Callable[[int], bool] | None = None
) -> list[FileEntry]:
    """List a folder's files, sorted by name. A file path yields a single entry and a missing path yields none.

    ``sized`` is an optional predicate that filters files by size in bytes.
    """
    statuses = _list_status_fields(
        spark, path, "isFile", "getPath", "getLen", "getModificationTime"
    )
    entries = (
        FileEntry(file_path, int(size), int(mtime))
        for is_file, file_path, size, mtime in statuses
        if is_file == "true"
    )
    return sorted(entry for entry in entries if sized is None or sized(entry.size))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-empty file or a non-empty folder with no zero-byte files, ignoring hidden ones."""
    statuses = _list_status_fields(spark, path, "isFile", "getPath", "getLen")
    visible_statuses = {
        (is_file, size)
        for is_file, file_path, size in statuses
        if not is_hidden(file_path.rsplit("/", 1)[-1])
    }
    return bool(visible_statuses) and ("true", "0") not in visible_statuses


def is_hidden(name: str) -> bool:
    """Return whether Spark's file sources skip files with this name."""
    return name.startswith(("_", "."))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A folder created with a unique random name. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"reelkin-{uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._file_system.deleteOnExit(self._location)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a new JSON document. Raises ``FileExistsError`` if the path already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, value)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str, description: str) -> Any:
    """Read a JSON document. Raises ``FileNotFoundError`` if it is missing and ``ValueError`` if truncated or corrupt."""
    require_exists(spark, path, description)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except (Py4JJavaError, ValueError) as error:
        raise ValueError(f"{description} cannot be read: {path}") from error
    finally:
        stream.close()


def _list_status_fields(
    spark: SparkSession, path: str, *getters: str
) -> Iterator[tuple[str, ...]]:
    """Return each ``FileStatus``'s getter values as strings. Iterates in the JVM to avoid a Py4J call per file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return iter(())
    iterator_utils = _java_class(spark, f"{_COMMONS_COLLECTIONS_PACKAGE}.IteratorUtils")
    collection_utils = _java_class(
        spark, f"{_COMMONS_COLLECTIONS_PACKAGE}.CollectionUtils"
    )
    string_utils = _java_class(spark, "org.apache.commons.lang3.StringUtils")
    statuses = iterator_utils.toList(
        iterator_utils.getIterator(fs.listStatus(hadoop_path))
    )
    columns = (
        string_utils.join(
            collection_utils.collect(statuses, _status_getter(spark, name)), "\0"
        )
        for name in getters
    )
    return zip(*(column.split("\0") for column in columns if column))


@lru_cache
def _status_getter(spark: SparkSession, name: str) -> JavaObject:
    """Wrap a getter as a JVM ``Transformer``. It is looked up on ``FileStatus`` because subclasses may not be public."""
    class_utils = _java_class(spark, "org.apache.commons.lang3.ClassUtils")
    parameter_types = spark.sparkContext._gateway.new_array(
        _java_class(spark, "java.lang.Class"), 0
    )
    getter = class_utils.getClass("org.apache.hadoop.fs.FileStatus").getMethod(
        name, parameter_types
    )
    handle = (
        _java_class(spark, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(getter)
    )
    proxies = _java_class(spark, "java.lang.invoke.MethodHandleProxies")
    return proxies.asInterfaceInstance(
        class_utils.getClass(f"{_COMMONS_COLLECTIONS_PACKAGE}.Transformer"), handle
    )


@lru_cache
def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
