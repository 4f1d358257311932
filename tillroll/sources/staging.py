"""Crash-safe file replacement using a staging directory.

Spark's overwrite mode deletes before writing, so a failed job can lose data. Instead, output goes to a hidden
staging directory and a manifest lists the renames that commit it, which a restart can resume. Replaced files are
deleted if this run wrote them; files from other runs are moved to `_retired`, which readers ignore.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tillroll.functions.instants import from_micros, to_micros
from tillroll.sources.folders import Folder

PENDING_SWAP_FILE = "_pending.json"

_STAGING_DIR = "_staging"
_RETIRED_DIR = "_retired"
_PURGES_DIR = "_purges"


@contextmanager
def staged(folder: Folder, writer: DataFrameWriter) -> Iterator[tuple[str, list[str]]]:
    """Write to a hidden staging directory, and yield its relative path and entries."""
    staging_dir = f"{_STAGING_DIR}/{uuid.uuid4().hex}"
    writer.save(folder / staging_dir)
    try:
        yield staging_dir, folder.note_written(staging_dir)
    finally:
        if not folder.exists(PENDING_SWAP_FILE):
            folder.erase_if_own(staging_dir)


def swap_staged_entries(
    folder: Folder,
    staging_dir: str,
    stale_entries: Sequence[str],
    destinations: Mapping[str, str],
    commit_marker: str | None = None,
) -> None:
    """Remove `stale_entries`, move the staged entries to their `destinations`, then create `commit_marker`."""
    swap_id = staging_dir.rpartition("/")[2]
    renames = [
        (entry, f"{_RETIRED_DIR}/{swap_id}-{index}{_get_file_extension(entry)}")
        for index, entry in enumerate(stale_entries)
    ]
    renames += [(f"{staging_dir}/{entry}", dst) for entry, dst in destinations.items()]
    folder.publish_text(
        PENDING_SWAP_FILE,
        json.dumps(
            [*renames, (PENDING_SWAP_FILE, commit_marker or f"{staging_dir}/_done")]
        ),
    )
    complete_pending_swap(folder)


def complete_pending_swap(folder: Folder) -> None:
    """Apply the remaining renames of a pending swap, if there is one."""
    if not folder.exists(PENDING_SWAP_FILE):
        return
    renames = json.loads(folder.read_text(PENDING_SWAP_FILE))
    for src, dst in renames:
        if not folder.exists(dst):
            folder.rename(src, dst)
    for _, dst in renames:
        if dst.startswith(_RETIRED_DIR):
            folder.erase_if_own(dst)


def leftovers(folder: Folder, reader: DataFrameReader) -> dict[str, int]:
    """Return row counts by path for orphaned data: retired or staged files written by other runs."""
    paths = {
        name: folder / f"{subdir}/{name}"
        for subdir in (_RETIRED_DIR, _STAGING_DIR)
        for name in folder.names(subdir)
    }
    if not paths:
        return {}
    entry = F.regexp_extract(
        "_metadata.file_path", f".*/(?:{_RETIRED_DIR}|{_STAGING_DIR})/([^/]+)", 1
    )
    orphaned_df = reader.load(list(paths.values()), recursiveFileLookup="true")
    counts = dict(
        orphaned_df.select(entry.alias("entry")).groupBy("entry").count().collect()
    )
    return {path: counts.get(name, 0) for name, path in paths.items()}


def record_purge(folder: Folder, cutoff: datetime) -> None:
    """Record `cutoff` before a purge, so readers do not mistake the remaining rows for the full history."""
    folder.create(f"{_PURGES_DIR}/{to_micros(cutoff)}")


def get_last_purge_cutoff(folder: Folder) -> datetime | None:
    """Return the latest cutoff of a purge that deleted rows."""
    return from_micros(max(map(int, folder.names(_PURGES_DIR)), default=None))


def _get_file_extension(name: str) -> str:
    """Return the file extension, which readers use to detect the compression codec."""
    return re.search(r"(\.[a-z0-9]+)?\Z", name)[0]
