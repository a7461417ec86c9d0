"""File and directory utilities for any Hadoop-compatible file system.

Output is committed with a single rename, so readers never see partial results. This module never
deletes data.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as `file` or `hdfs`."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise if it is missing so that a typo isn't mistaken for empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(
    spark: SparkSession, directory: str, pattern: str = "[!_.]*"
) -> list[str]:
    """Return the sorted entry names matching a glob pattern, or `[]` for a missing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern)
    )
    if not len(statuses):
        return []
    # Fetch all paths in one JVM call. A call per path would take a second for a few thousand.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{joined_paths}".split(f",{parent}/")[1:])


def set_mtimes_in_name_order(
    spark: SparkSession, directory: str, start_millis: int
) -> None:
    """Set consecutive modification times so that a file stream reads the files in name order."""
    for millis, name in enumerate(
        _sort_numerically(list_names(spark, directory)), start_millis
    ):
        fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{name}")
        fs.setTimes(hadoop_path, millis, -1)


def get_latest_mtime(spark: SparkSession, directory: str) -> int:
    """Return the last mtime set by `set_mtimes_in_name_order`, or 0 if there are no files."""
    for name in _sort_numerically(list_names(spark, directory))[-1:]:
        fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{name}")
        return fs.getFileStatus(hadoop_path).getModificationTime()
    return 0


def _sort_numerically(names: list[str]) -> list[str]:
    """Sort by length, then by name, so that part-99999 precedes part-100000."""
    return sorted(names, key=lambda name: (len(name), name))


def read_leading_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the first bytes of a file, or of one data file in a directory, for format detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(256))
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(_HIDDEN_PREFIXES) and (
            header := read_leading_bytes(spark, f"{path}/{name}")
        ):
            return header
    return b""


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory contains Parquet data, based on its magic bytes."""
    return read_leading_bytes(spark, require_path(spark, path)).startswith(b"PAR1")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was written by someone else in the meantime")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def new_staging_path(directory: str) -> str:
    """Return a unique staging path in the directory, hidden from Spark's readers."""
    return f"{directory}/_draft-{uuid.uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to `target` if the block succeeds."""
    staging_path = new_staging_path(target.rpartition("/")[0])
    yield staging_path
    move(spark, staging_path, target)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def get_or_create_metadata(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of a metadata file, creating it with `text` if it doesn't exist."""
    if exists(spark, path):
        return read_metadata_file(spark, path)
    write_metadata_file(spark, path, text)
    return text


def _get_latest_version_no(spark: SparkSession, root: str) -> int:
    names = list_names(spark, root, "version=[0-9]*")
    return max((int(name.removeprefix("version=")) for name in names), default=0)


def get_current_version_path(spark: SparkSession, root: str) -> str:
    """Return the latest `version=<n>` directory under `root`, or `root` if it is unversioned."""
    version = _get_latest_version_no(spark, root)
    return f"{root}/version={version}" if version else root


def get_next_version_path(spark: SparkSession, root: str) -> str:
    """Return the path of the next version, which supersedes the current one once committed."""
    return f"{root}/version={_get_latest_version_no(spark, root) + 1}"
