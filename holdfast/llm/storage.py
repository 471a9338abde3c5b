"""Filesystem helpers for accessing shared storage from Spark tasks."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_folder(location: str, create: bool = False) -> fs.FileSystem:
    """Return a filesystem rooted at ``location``, a local path or a Spark-style URI."""
    if location.startswith("file:") or "://" not in location:
        filesystem = fs.LocalFileSystem()
        path = os.path.abspath(re.sub("^file:/*", "/", location))
    else:
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
    if create:
        filesystem.create_dir(path)
    return fs.SubTreeFileSystem(path, filesystem)


@contextmanager
def private_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a scratch directory under ``parent``, unique to this task attempt, and delete it on exit."""
    parent_fs = open_folder(parent)
    dir_name = f"scratch-{uuid.uuid4().hex}"
    parent_fs.create_dir(dir_name)
    try:
        yield fs.SubTreeFileSystem(dir_name, parent_fs)
    finally:
        parent_fs.delete_dir(dir_name)
