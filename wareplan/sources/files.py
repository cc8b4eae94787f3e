"""Files with names of their own, read and written inside tasks on any file system that Arrow can open."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def open_location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it for a path as Spark writes it (``file:/x``, ``hdfs://host/x``, ``/x``)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@contextmanager
def named_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file to write that appears as ``folder/name`` once it is complete.

    Every attempt writes to a place of its own under ``folder/_attempts`` and
    then takes the name, so a task that is run again leaves one whole file.
    """
    system, root = open_location(folder)
    attempt, target = f"{root}/_attempts/{uuid.uuid4().hex}", f"{root}/{name}"
    for path in (attempt, target):
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(attempt) as out:
        yield out
    system.move(attempt, target)
