"""Write the files of an archive shard idempotently, so that tasks can safely fail or run twice."""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import fs

from tollkeep.llm.warc_records import compress, build_warcinfo_record

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ArchiveFile(NamedTuple):
    """A manifest entry. ``records`` excludes the file's leading warcinfo record."""

    file_name: str
    shard: int
    records: int
    file_bytes: int
    sha256: str


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path for use inside a task."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + uri[len(scheme) :]
    )


def write_shard(
    folder: str,
    shard: int,
    records: Iterator[bytes],
    date: str,
    max_file_bytes: int,
    level: int,
) -> Iterator[ArchiveFile]:
    """Compress records into numbered files, rolling over when the next record would exceed ``max_file_bytes``.

    Each file is written to a temporary path and renamed on completion. File names and contents are deterministic,
    so a retry overwrites a file with an identical one.
    """
    file_system, root = resolve_file_system(folder)
    gzip_members = (compress(record, level) for record in records)
    member = next(gzip_members, None)
    for file_index in count():
        if member is None:
            return
        file_name = f"shard-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = compress(
            build_warcinfo_record(file_name, date, hashlib.sha256(member).hexdigest()),
            level,
        )
        checksum = hashlib.sha256(warcinfo)
        file_bytes = len(warcinfo)
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member is not None and (
                not record_count or file_bytes + len(member) <= max_file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                file_bytes, record_count = file_bytes + len(member), record_count + 1
                member = next(gzip_members, None)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield ArchiveFile(
            file_name, shard, record_count, file_bytes, checksum.hexdigest()
        )
