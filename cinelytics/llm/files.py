"""Binary files in any store that pyarrow reaches (local or shared folders, HDFS, object stores)."""

from __future__ import annotations

import posixpath

from pyarrow import fs


def pyarrow_uri(uri: str) -> str:
    """``uri`` as pyarrow spells it: Spark's schemes for S3, s3a and s3n, are unknown there."""
    scheme, separator, rest = uri.partition("://")
    return f"s3://{rest}" if separator and scheme in ("s3a", "s3n") else uri


def create_file(uri: str):
    """A stream that writes a new file at ``uri``, with the folders above it."""
    store, path = fs.FileSystem.from_uri(pyarrow_uri(uri))
    store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """The file at ``uri`` for reading at any position."""
    store, path = fs.FileSystem.from_uri(pyarrow_uri(uri))
    return store.open_input_file(path)
