"""Path utilities backed by the same Hadoop FileSystem API that Spark reads through."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import SparkSession

# Paths generated by ``new_owned_path`` in this process. No other path is ever deleted.
_own_paths: set[str] = set()

# Fetching an entry from the JVM takes six Py4J calls, far longer than listing it. This helper loops
# in the JVM instead and returns batches of NUL-terminated "size path" records, with an empty size
# for folders.
_ENTRIES_PER_CALL = 1000
_LISTER_LOCK = threading.Lock()
_LISTER_SOURCE = r"""
import org.apache.hadoop.fs.*;

public class Lister {
    public RemoteIterator over(FileStatus[] statuses) {
        return org.apache.hadoop.util.functional.RemoteIterators.remoteIteratorFromArray(statuses);
    }

    public String take(RemoteIterator statuses, int n) throws java.io.IOException {
        StringBuilder text = new StringBuilder();
        for (int i = 0; i < n && statuses.hasNext(); i++) {
            FileStatus status = (FileStatus) statuses.next();
            if (!status.isDirectory()) text.append(status.getLen());
            text.append(' ').append(status.getPath().toString()).append('\0');
        }
        return text.toString();
    }
}
"""


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


class FileEntry(NamedTuple):
    path: str
    is_dir: bool
    n_bytes: int | None


@lru_cache(maxsize=1)
def _compile_lister(jvm):
    """Compile ``_LISTER_SOURCE`` with Spark's bundled Janino compiler and return an instance."""
    compiler = getattr(jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(_LISTER_SOURCE)
    return compiler.getClassLoader().loadClass("Lister").newInstance()


def _get_lister(jvm):
    # Py4J looks methods up by class name, so two threads must not each compile the class.
    with _LISTER_LOCK:
        return _compile_lister(jvm)


def _fetch_entries(spark: SparkSession, statuses) -> Iterator[FileEntry]:
    while batch := _get_lister(spark._jvm).take(statuses, _ENTRIES_PER_CALL):
        for size, path in re.findall(r"(\d*) ([^\0]*)\0", batch):
            yield FileEntry(path, not size, int(size) if size else None)


def entries(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Lazily list a folder's direct children, or the file itself if ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return _fetch_entries(spark, fs.listStatusIterator(hadoop_path))


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the root to ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def total_bytes(spark: SparkSession, folders: Sequence[str]) -> int:
    resolved = (_resolve_path(spark, folder) for folder in folders)
    return sum(
        fs.getContentSummary(hadoop_path).getLength() for fs, hadoop_path in resolved
    )


def iter_glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths that match the glob ``pattern``."""
    return (entry.path for entry in iter_glob_entries(spark, pattern))


def iter_glob_entries(spark: SparkSession, pattern: str) -> Iterator[FileEntry]:
    """Iterate over the files and folders that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return (
        _fetch_entries(spark, _get_lister(spark._jvm).over(statuses))
        if statuses
        else iter(())
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    return sorted(iter_glob_paths(spark, f"{literal_pattern(folder)}/{pattern}"))


def resolve_input_pattern(spark: SparkSession, path: str, *, glob: bool) -> str:
    """Return ``path`` escaped for a reader or, with ``glob``, as a pattern that must match."""
    if not glob:
        return literal_pattern(path)
    if re.search(r"\{[^}]*/", path):
        raise ValueError(f"the alternatives in {path} must not hold a slash")
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"nothing matches {path}")
    return path


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def new_owned_path(spark: SparkSession, parent: str, label: str) -> str:
    """Generate a unique path in ``parent`` and register it so ``remove_if_owned`` can delete it."""
    path = qualify_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    _own_paths.add(path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a folder at a ``new_owned_path``. It is deleted on exit unless removed earlier."""
    folder = new_owned_path(spark, parent, label)
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete ``path`` only if this process generated it with ``new_owned_path``."""
    if path in _own_paths:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _own_paths.discard(path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def validate_output_paths(
    spark: SparkSession,
    outputs: Sequence[str],
    *,
    overwrite: bool,
    inputs: Iterable[str] = (),
) -> None:
    """Fail fast if an output overlaps another given path, or exists and ``overwrite`` is false."""

    def to_folder_prefix(path: str) -> str:
        return qualify_path(spark, path).rstrip("/") + "/"

    folders = [to_folder_prefix(output) for output in outputs]
    output_input_pairs = (
        (folder, other) for other in map(to_folder_prefix, inputs) for folder in folders
    )
    for folder, other in chain(output_input_pairs, combinations(folders, 2)):
        if folder.startswith(other) or other.startswith(folder):
            raise ValueError(f"output {folder} overlaps {other}")
    for output in outputs:
        if not overwrite and exists(spark, output):
            raise FileExistsError(
                f"{output} already exists; ask for overwrite to replace it"
            )
