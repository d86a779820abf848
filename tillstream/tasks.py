"""Serialization and file system utilities for Python code that runs inside Spark tasks."""

import re
import sys

import pyarrow.fs
from pyspark import cloudpickle

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and a path within it."""
    match = _URI_PATTERN.fullmatch(uri)
    if match is None:
        raise ValueError(f"not a qualified path: {uri}")
    root_uri = f"{_ARROW_SCHEMES.get(match['scheme'], match['scheme'])}://{match['host'] or ''}/"
    if root_uri not in _connections:
        _connections[root_uri] = pyarrow.fs.FileSystem.from_uri(root_uri)
    file_system, prefix = _connections[root_uri]
    return file_system, prefix.rstrip("/") + match["path"]


def open_file(uri: str) -> pyarrow.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


register_pickle_by_value(__name__)
