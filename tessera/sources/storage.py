"""Files that Python code reads and writes piece by piece, in whatever storage their path names.

For formats that Spark has no source for.  Paths are as Spark gives them: local ones with or without
``file:``, or those of a distributed store.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def open_input(path: str) -> pa.NativeFile:
    """A file to read from any place, without loading it whole."""
    system, inner = locate(path)
    return system.open_input_file(inner)


def open_output(path: str) -> pa.NativeFile:
    """A new file; its folder is made if need be."""
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)
