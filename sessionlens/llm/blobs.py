"""Binary files on the cluster's shared storage, written and read inside tasks.

Each task attempt writes a file under a name of its own and returns that name in its
rows.  Spark keeps the rows of one attempt only, so the table of names never lists a
file that a lost or repeated attempt left half written.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(folder: str, suffix: str):
    """Yield the path of a new file and a stream to it; a failed attempt removes its file."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, inner = _located(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    try:
        with store.open_output_stream(inner, compression=None, buffer_size=1 << 20) as out:
            yield path, out
    except BaseException:
        store.delete_file(inner)
        raise


def open_file(path: str):
    """A seekable reader of one file."""
    store, inner = _located(path)
    return store.open_input_file(inner)
