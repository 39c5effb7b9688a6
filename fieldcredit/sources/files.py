"""Folders of files by address: listing, opening on executors, and switching between complete versions."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyarrow import fs


def opened(address: str) -> pa.NativeFile:
    """A file to read at random places."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)


def listed(folder: str, ending: str = "", nested: bool = False) -> list[tuple[str, int]]:
    """(address, bytes) of the files in a folder whose names end in ``ending``, empty files included, by address."""
    store, path = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(path, recursive=nested, allow_not_found=True))
    root = folder.rstrip("/")
    return sorted((root + f.path[len(path.rstrip("/")):], f.size) for f in found if f.is_file and f.path.endswith(ending))


class Releases:
    """Complete sets of outputs under one root, of which one is in service.

    A set is written to a folder of its own. It counts once a new statement of the recorded sets names
    it. Statements are small files that are never changed, and the newest holds, so that readers see
    either all outputs of a run or none, and earlier ones stay as they were.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _statement(self) -> tuple[int, dict]:
        found = listed(f"{self.root}/statements", ".json")
        if not found:
            return 0, {"runs": [], "in_service": None}
        newest = found[-1][0]
        with opened(newest) as source:
            return int(newest.rsplit("/", 1)[1].split("-")[0]), json.loads(source.read())

    @property
    def runs(self) -> list[str]:
        """Names of all recorded sets, the newest last."""
        return self._statement()[1]["runs"]

    @property
    def in_service(self) -> str | None:
        return self._statement()[1]["in_service"]

    def serve(self, name: str) -> None:
        """Put a set in service, and record it if it isn't yet."""
        number, now = self._statement()
        runs = now["runs"] if name in now["runs"] else [*now["runs"], name]
        store, path = fs.FileSystem.from_uri(f"{self.root}/statements")
        store.create_dir(path, recursive=True)
        final = f"{path}/{number + 1:010d}-{uuid.uuid4().hex}.json"
        with store.open_output_stream(final + ".part") as out:
            out.write(json.dumps({"runs": runs, "in_service": name}).encode())
        store.move(final + ".part", final)
