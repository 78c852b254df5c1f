"""Open files of a cluster's storage from Python tasks."""

from __future__ import annotations

from pyarrow import fs

# Spark's names of stores that pyarrow knows by another.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path as Spark writes them, and the
    path there."""
    scheme, found, rest = uri.partition(":")
    if found and scheme in _SCHEMES:
        uri = f"{_SCHEMES[scheme]}:{rest}"
    elif scheme == "file" and not rest.startswith("//"):
        uri = rest
    return fs.FileSystem.from_uri(uri)
