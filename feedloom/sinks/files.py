"""File-system access for delivery, through ``pyarrow.fs`` (local, HDFS or object stores).

Listing happens on the driver (metadata only). Renames, copies and manifest
writes run on the executors as ``mapInPandas`` tasks over a DataFrame of file
operations, one result row per file, so a delivery of many files is spread
over the cluster and a lost executor's tasks are simply retried (every
operation is idempotent: a rename whose target already holds the source's
bytes, or a copy that is redone, gives the same end state).
"""

from __future__ import annotations

import fnmatch
from dataclasses import dataclass

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for ``uri`` (a plain path means the local file system)."""
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    return pafs.LocalFileSystem(), uri


def join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    mtime_ns: int | None = None


def list_files(uri: str, pattern: str = "*") -> list[FileEntry]:
    """Files directly inside folder ``uri`` whose names match a glob, sorted by name."""
    fs, path = filesystem(uri)
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.Directory:
        return []
    prefix = uri[: len(uri) - len(path)] if uri.endswith(path) else ""
    out = []
    for f in fs.get_file_info(pafs.FileSelector(path, recursive=False)):
        if f.type == pafs.FileType.File and fnmatch.fnmatchcase(f.base_name, pattern):
            out.append(FileEntry(prefix + f.path, f.base_name, f.size, f.mtime_ns))
    return sorted(out, key=lambda e: e.name)


def list_tree(uri: str, pattern: str = "*") -> dict[str, list[FileEntry]]:
    """Files anywhere below folder ``uri`` whose names match a glob, grouped by parent folder.

    One recursive listing call; each group is sorted by file name.
    """
    fs, path = filesystem(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return {}
    prefix = uri[: len(uri) - len(path)] if uri.endswith(path) else ""
    groups: dict[str, list[FileEntry]] = {}
    for f in fs.get_file_info(pafs.FileSelector(path, recursive=True)):
        if f.type == pafs.FileType.File and fnmatch.fnmatchcase(f.base_name, pattern):
            parent = prefix + f.path.rsplit("/", 1)[0]
            groups.setdefault(parent, []).append(FileEntry(prefix + f.path, f.base_name, f.size, f.mtime_ns))
    return {k: sorted(v, key=lambda e: e.name) for k, v in groups.items()}


def remove_own_dir(uri: str) -> None:
    """Remove a folder this process created in the same run (staging only)."""
    fs, path = filesystem(uri)
    if fs.get_file_info(path).type != pafs.FileType.NotFound:
        fs.delete_dir(path)


def write_bytes(uri: str, data: bytes) -> int:
    """Write one small file; returns its size in bytes."""
    fs, path = filesystem(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)
    return len(data)


def write_text(uri: str, text: str) -> int:
    """Write one small UTF-8 text file; returns its size in bytes."""
    return write_bytes(uri, text.encode("utf-8"))


OPS_SCHEMA = "op string, src string, dst string, content string"
RESULT_SCHEMA = "op string, src string, dst string, bytes bigint, ok boolean, error string"


def _apply(op: str, src: str | None, dst: str, content: str | None) -> tuple[int, bool, str | None]:
    try:
        dfs, dpath = filesystem(dst)
        dfs.create_dir(dpath.rsplit("/", 1)[0], recursive=True)
        if op == "write":
            return write_text(dst, content or ""), True, None
        sfs, spath = filesystem(src)
        if op == "rename":
            info = sfs.get_file_info(spath)
            if info.type == pafs.FileType.NotFound:
                done = dfs.get_file_info(dpath)
                if done.type == pafs.FileType.File:
                    return done.size, True, None
                return 0, False, f"missing source {src}"
            sfs.move(spath, dpath)
            return dfs.get_file_info(dpath).size, True, None
        if op == "copy":
            size = sfs.get_file_info(spath).size
            pafs.copy_files(spath, dpath, source_filesystem=sfs, destination_filesystem=dfs)
            copied = dfs.get_file_info(dpath).size
            if copied != size:
                return copied, False, f"size mismatch {copied} != {size}"
            return copied, True, None
        return 0, False, f"unknown operation {op}"
    except Exception as exc:
        return 0, False, f"{type(exc).__name__}: {exc}"


def _run_ops(batches):
    for pdf in batches:
        rows = [_apply(r.op, r.src, r.dst, r.content) for r in pdf.itertuples(index=False)]
        yield pd.DataFrame(
            {
                "op": pdf["op"],
                "src": pdf["src"],
                "dst": pdf["dst"],
                "bytes": [r[0] for r in rows],
                "ok": [r[1] for r in rows],
                "error": [r[2] for r in rows],
            }
        )


class FileOperationError(RuntimeError):
    """At least one rename, copy or write failed."""


def run_file_ops(spark: SparkSession, ops: list[tuple], raise_on_error: bool = True) -> list:
    """Apply file operations on the executors; returns one result row per operation.

    ``ops`` holds ``(op, src, dst, content)`` tuples with ``op`` one of
    ``rename``, ``copy`` or ``write``. Any failure raises after all tasks ran.
    """
    if not ops:
        return []
    from feedloom.session import ship_code

    ship_code(spark)
    slices = max(1, min(len(ops), int(spark.sparkContext.defaultParallelism) * 2))
    df = spark.createDataFrame(ops, OPS_SCHEMA).repartition(slices)
    results = df.mapInPandas(_run_ops, RESULT_SCHEMA).collect()
    failed = [r for r in results if not r["ok"]]
    if failed and raise_on_error:
        first = failed[0]
        raise FileOperationError(f"{len(failed)} file operation(s) failed; first: {first['op']} {first['src']} -> {first['dst']}: {first['error']}")
    return results
