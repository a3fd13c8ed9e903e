"""Files that tasks write to, and read from, the storage all executors share."""

from __future__ import annotations

import os
import re

from pyarrow import fs
from pyspark import TaskContext


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as ``hdfs://``, ``s3a://``, ``file:/`` or a plain path."""
    uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", uri))
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def attempt_name(part: int, suffix: str) -> str:
    """A file name no other attempt at the same task uses, so a repeated task never touches a finished file."""
    context = TaskContext.get()
    attempt = context.taskAttemptId() if context else 0
    return f"part-{part:06d}-{attempt}-{os.urandom(4).hex()}{suffix}"


def create(folder: str, name: str) -> fs.FileSystem:
    """Open a new file in ``folder`` for writing."""
    system, path = resolve(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None)
