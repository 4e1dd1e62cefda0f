"""Access folders of many small files as DataFrames with one row per file.

Executors list, read and write files through Arrow's file systems. Spark's built-in file sources are
unsuitable for inventorying a delivery: they return no row for an empty file, skip names that start
with ``_`` or ``.``, and give no control over output file names.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from rolesieve.functions.expressions import ColumnOrName
from rolesieve.operators.frames import create_literal_df, union_by_name
from rolesieve.session import get_shuffle_partitions
from rolesieve.sources.scratch import materialize, materialize_with_metric
from rolesieve.sources.storage import HadoopPath

INITIAL_READ_BYTES = 64 * 1024
ENTRIES_PER_PAGE = 10_000
MAX_SUBFOLDERS_PER_TASK = 32
CHARACTERS_PER_BATCH = 16 * 1024 * 1024

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_SCHEMA = from_arrow_schema(_ENTRY_ARROW_SCHEMA, prefer_timestamp_ntz=True)


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def summarize_files_by_name(files: DataFrame) -> DataFrame:
    """Return each file name's match count, first path in sort order, and that file's size."""
    return files.groupBy(file_name().alias("file_name")).agg(
        F.min("file_path").alias("file_path"),
        F.count("*").alias("n_matches"),
        F.min_by("n_bytes", "file_path").alias("n_bytes"),
    )


class Folder:
    """A folder tree. File paths in its DataFrames are relative to its root and use ``/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = HadoopPath(spark, path)

    def listing(self, recursive: bool = True) -> DataFrame:
        """List each ``file_path``, with ``n_bytes`` and ``modified_at`` if they need no extra I/O.

        Locally mounted folders are listed in pages of names without a stat call per file, so memory
        use stays constant even with millions of files. Other file systems return all of a folder's
        entries at once, including sizes and modification times.

        A recursive listing is built and materialized in passes. Each task descends into the first
        subfolders it finds until it has filled a page, and the rest are distributed across the
        tasks of the next pass. A non-recursive listing is not materialized, so every action
        recomputes it.
        """
        if not self._location.exists():
            raise FileNotFoundError(f"No folder {self.path}")
        folders = create_literal_df(self.spark, [("",)], "file_path string")
        if not recursive:
            return _filter_files(self._entries_in(folders, max_descents=0))
        pass_dfs = []
        while True:
            entries_df = self._entries_in(folders, MAX_SUBFOLDERS_PER_TASK)
            materialized_df, n_unvisited = materialize_with_metric(
                entries_df, F.count_if("is_folder")
            )
            pass_dfs.append(materialized_df)
            if not n_unvisited:
                return _filter_files(union_by_name(pass_dfs))
            folders = self._spread(
                materialized_df.where("is_folder").select("file_path")
            )

    def described(self, listed: DataFrame) -> DataFrame:
        """Fetch the missing sizes and modification times of ``listing`` rows in parallel.

        Files deleted since they were listed are dropped.
        """
        add_metadata = partial(_add_file_metadata, self._location.uri)
        return _filter_files(
            self._spread(listed).mapInArrow(add_metadata, _ENTRY_SCHEMA)
        )

    def files(self, recursive: bool = True) -> DataFrame:
        """Return a snapshot of each file's ``file_path``, ``n_bytes`` and ``modified_at`` (UTC)."""
        return materialize(self.described(self.listing(recursive)))

    def find(self, names: Iterable[str], required: bool = True) -> dict[str, str]:
        """Search recursively for each file name and map it to its full path.

        If several files match, the first path in sort order is used. If ``required`` is set, a name
        with no match raises ``FileNotFoundError``.
        """
        names = list(names)
        matches_df = self.described(self.listing().where(file_name().isin(names)))
        first_matches = summarize_files_by_name(matches_df).collect()
        paths = {row.file_name: f"{self.path}/{row.file_path}" for row in first_matches}
        if required and (missing := [name for name in names if name not in paths]):
            raise FileNotFoundError(
                f"No file named {', '.join(missing)} under {self.path}"
            )
        return paths

    def read(
        self, files: DataFrame, up_to: str | None = None, unpack: bool = False
    ) -> DataFrame:
        """Add each file's ``content``, which is null if it cannot be read as UTF-8.

        If the regex ``up_to`` is given, reading stops as soon as it matches the start of the file.
        If ``unpack`` is set, files with extensions such as ``.gz`` or ``.bz2`` are decompressed.
        """
        stop_pattern = re.compile(up_to.encode()) if up_to else None
        read_file = partial(
            _read, enough=stop_pattern, compression="detect" if unpack else None
        )
        add_content = partial(_add_content, self._location.uri, read_file)
        schema = StructType([*files.schema, StructField("content", StringType())])
        return self._spread(files).mapInArrow(add_content, schema)

    def write(self, files: DataFrame) -> int:
        """Write each row's ``content`` to its ``file_path`` as UTF-8 and return the file count."""
        self._location.create_folder()
        uri = self._location.uri
        contents_df = files.select("file_path", "content")
        counts_df = contents_df.mapInArrow(
            lambda batches: _write_files(uri, batches), "n bigint"
        )
        return counts_df.agg(F.sum("n")).first()[0] or 0

    def _entries_in(self, folders: DataFrame, max_descents: int) -> DataFrame:
        list_folders = partial(_list, self._location.uri, max_descents=max_descents)
        return folders.mapInArrow(list_folders, _ENTRY_SCHEMA)

    def _spread(self, entries_df: DataFrame) -> DataFrame:
        """Repartition by path so Spark does not coalesce small, I/O-heavy rows into few tasks."""
        return entries_df.repartition(get_shuffle_partitions(self.spark), "file_path")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to its Arrow file system and path, for use inside a task."""
    system, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return system, root.rstrip("/")


def write_atomically(
    system: fs.FileSystem, path: str, content: bytes | memoryview | pa.Buffer
) -> None:
    """Write via a temporary file, so a failed or retried task never leaves ``path`` incomplete."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.partial"
    with system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    system.move(temp_path, path)


def _filter_files(entries_df: DataFrame) -> DataFrame:
    return entries_df.where(~F.col("is_folder")).drop("is_folder")


def _list(
    uri: str, folders: Iterable[pa.RecordBatch], max_descents: int = 0
) -> Iterator[pa.RecordBatch]:
    system, root = open_folder(uri)
    is_local = isinstance(system, fs.LocalFileSystem)
    list_entries = (
        _list_local_entries if is_local else partial(_list_remote_entries, system)
    )
    folder_paths = (
        folder for batch in folders for folder in batch["file_path"].to_pylist()
    )
    entries = _walk(
        folder_paths, lambda folder: list_entries(f"{root}/{folder}"), max_descents
    )
    while page := list(islice(entries, ENTRIES_PER_PAGE)):
        yield pa.RecordBatch.from_pylist(page, _ENTRY_ARROW_SCHEMA)


def _walk(
    folders: Iterable[str],
    list_entries: Callable[[str], Iterator[tuple[str, dict]]],
    max_descents: int,
) -> Iterator[dict]:
    """Yield files and unvisited subfolders, descending into at most ``max_descents`` subfolders."""
    subfolder_queue, n_listed = [], 0

    def visit(folder: str) -> Iterator[dict]:
        nonlocal n_listed
        for name, metadata in list_entries(folder):
            n_listed += 1
            entry = {"file_path": posixpath.join(folder, name), **metadata}
            if entry["is_folder"] and len(subfolder_queue) < max_descents:
                subfolder_queue.append(entry)
            else:
                yield entry

    for folder in folders:
        yield from visit(folder)
    # visit() appends to the queue during iteration, so this loop also reaches deeper levels.
    for subfolder in subfolder_queue:
        yield from (
            visit(subfolder["file_path"])
            if n_listed < ENTRIES_PER_PAGE
            else [subfolder]
        )


def _list_local_entries(folder: str) -> Iterator[tuple[str, dict]]:
    """Yield entries lazily in ``os.scandir`` order, replacing invalid UTF-8 bytes in names."""
    with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
        for entry in entries:
            if entry.is_dir() or entry.is_file():
                yield entry.name.decode(errors="replace"), {"is_folder": entry.is_dir()}


def _list_remote_entries(
    system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, dict]]:
    for info in system.get_file_info(
        fs.FileSelector(folder.rstrip("/"), allow_not_found=True)
    ):
        yield info.base_name, _get_file_metadata(info)


def _add_file_metadata(
    uri: str, listed: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, root = open_folder(uri)
    for batch in listed:
        entries = [entry | {"is_folder": False} for entry in batch.to_pylist()]
        for entry in entries:
            if entry["n_bytes"] is None:
                entry |= _get_file_metadata(
                    system.get_file_info(f"{root}/{entry['file_path']}")
                )
        existing_entries = [entry for entry in entries if entry["n_bytes"] is not None]
        yield pa.RecordBatch.from_pylist(existing_entries, _ENTRY_ARROW_SCHEMA)


def _get_file_metadata(info: fs.FileInfo) -> dict:
    is_folder = info.type == fs.FileType.Directory
    return {"n_bytes": info.size, "modified_at": info.mtime, "is_folder": is_folder}


def _add_content(
    uri: str,
    read_file: Callable[[fs.FileSystem, str], str | None],
    files: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    system, root = open_folder(uri)
    for batch in files:
        contents, n_chars = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
            contents.append(read_file(system, f"{root}/{path}"))
            n_chars += len(contents[-1] or "")
            if n_chars >= CHARACTERS_PER_BATCH or end == len(batch):
                batch_slice = batch[end - len(contents) : end]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.string())
                )
                contents, n_chars = [], 0


def _read(
    system: fs.FileSystem,
    path: str,
    enough: re.Pattern[bytes] | None,
    compression: str | None,
) -> str | None:
    try:
        with system.open_input_stream(path, compression) as stream:
            data = b""
            while chunk := stream.read(max(len(data), INITIAL_READ_BYTES)):
                data += chunk
                if enough and (prefix_match := enough.match(data)):
                    return prefix_match.group().decode()
            return data.decode()
    except (FileNotFoundError, PermissionError, UnicodeDecodeError):
        return None


def _write_files(uri: str, files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    system, root = open_folder(uri)
    for batch in files:
        paths = [
            f"{root}/{_validate_relative_path(path)}"
            for path in batch["file_path"].to_pylist()
        ]
        for folder in set(map(posixpath.dirname, paths)):
            system.create_dir(folder)
        for path, content in zip(paths, batch["content"], strict=True):
            write_atomically(system, path, content.as_buffer())
        yield pa.record_batch({"n": [len(paths)]})


def _validate_relative_path(path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"File path leaves the folder: {path}")
    return path
