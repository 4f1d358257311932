"""Directory operations on any file system supported by Spark."""

import uuid

from pyspark.sql import SparkSession

# Files written by the current run, keyed by directory path. Only these files are ever deleted.
_WRITTEN: dict[str, set[str]] = {}


class Folder:
    """Wrapper around the Hadoop FileSystem API for metadata operations under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._full_path = self._files.makeQualified(
            self._new_path(self.path)
        ).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the entry `name` within it, exists."""
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> None:
        """Create this directory, or the subdirectory `name`, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List this directory or a subdirectory in sorted order, skipping hidden entries that Spark ignores."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def name_of(self, uri: str) -> str:
        """Convert a file URI reported by Spark to a path relative to this directory."""
        path = self._files.makeQualified(
            self._new_path(self.spark._jvm.java.net.URI(uri))
        ).toString()
        if not path.startswith(f"{self._full_path}/"):
            raise ValueError(f"{uri} does not lie in the folder {self.path}")
        return path.removeprefix(f"{self._full_path}/")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        _WRITTEN.setdefault(self._full_path, set()).add(temp_name)
        self.rename(temp_name, name)

    def rename(self, old: str, new: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        parent = new.rpartition("/")[0]
        if parent and not self.exists(parent):
            self.create(parent)
        if self.exists(new) or not self._files.rename(self._at(old), self._at(new)):
            raise FileExistsError(
                f"could not claim {self / new}; is another writer running?"
            )
        if self._full(old) in _WRITTEN:
            _WRITTEN[self._full(new)] = _WRITTEN.pop(self._full(old))
        elif self._forget_file(old):
            folder, _, file = self._full(new).rpartition("/")
            _WRITTEN.setdefault(folder, set()).add(file)

    def note_written(self, name: str) -> list[str]:
        """Register the new Spark output directory `name` as written by this run, and return its entries."""
        entries = self.names(name)
        _WRITTEN[self._full(name)] = {entry for entry in entries if "=" not in entry}
        for partition in (entry for entry in entries if "=" in entry):
            self.note_written(f"{name}/{partition}")
        return entries

    def erase_if_own(self, name: str) -> None:
        """Delete a file or directory only if it was written entirely by this run."""
        if self._forget_file(name) or self._forget_folder(name):
            self._files.delete(self._at(name), True)

    def _forget_file(self, name: str) -> bool:
        folder, _, file = self._full(name).rpartition("/")
        is_tracked = file in _WRITTEN.get(folder, ())
        if is_tracked:
            _WRITTEN[folder].remove(file)
        return is_tracked

    def _forget_folder(self, name: str) -> bool:
        tracked_files = _WRITTEN.pop(self._full(name), None)
        return tracked_files is not None and all(
            entry in tracked_files or self._forget_folder(f"{name}/{entry}")
            for entry in self.names(name)
        )

    def _full(self, name: str) -> str:
        return f"{self._full_path}/{name}"

    def _at(self, name: str):
        return self._new_path(self / name)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI as reported by Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )
