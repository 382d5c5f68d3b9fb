"""Multi-member gzip files in shared storage, which tasks append to and read by byte range."""

import gzip
import re
import uuid
from collections import OrderedDict
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs

MAX_OPEN_FILES = 64


class MemberWriter(AbstractContextManager):
    """Writes gzip members to a new file, named randomly so that task attempts never collide.

    A file is valid only once a table committed by Spark references it; orphans are safe to delete.
    """

    def __init__(self, folder: str, extension: str):
        self.name = f"{uuid.uuid4().hex}.{extension}"
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        self._stream = file_system.open_output_stream(
            f"{path}/{self.name}", None, 2**20
        )
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its byte offset and compressed length."""
        offset = self.size
        self.size += self._stream.write(gzip.compress(content, 4, mtime=0))
        return offset, self.size - offset

    def __exit__(self, *exc_info) -> None:
        self._stream.close()


class MemberReader(AbstractContextManager):
    """Reads gzip members from the files in a folder, with an LRU cache of open file handles."""

    def __init__(self, folder: str):
        self._file_system, self._path = _resolve_filesystem(folder)
        self._files: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name not in self._files:
            if len(self._files) == MAX_OPEN_FILES:
                self._files.popitem(last=False)[1].close()
            self._files[name] = self._file_system.open_input_file(
                f"{self._path}/{name}"
            )
        self._files.move_to_end(name)
        return gzip.decompress(self._files[name].read_at(length, offset))

    def __exit__(self, *exc_info) -> None:
        for file in self._files.values():
            file.close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for an absolute path or a Spark-style URI."""
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", folder))
    )
