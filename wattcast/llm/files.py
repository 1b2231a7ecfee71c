"""Files written and read inside tasks, on any store that Arrow knows by URI."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, object]:
    """Open a new file below ``folder``; its name is never used again, so a retried task leaves other files alone."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_file(uri: str):
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
