"""NumPy ``.npy`` shards written and read by Spark tasks.

Each shard holds the vectors of a bounded run of consecutive positions. A task writes the shard
to ``<name>.tmp`` and renames it, so a shard appears whole or not at all; a retried task rewrites
the same name. Files go through ``pyarrow.fs``, so the folder may be local, HDFS or an object
store that the executors can reach. Reading lists files with Spark's ``binaryFile`` source and
decodes each one in ``mapInArrow`` with ``allow_pickle=False``.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import to_local_if_file


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and in-system path for a URI or a local path."""
    uri = to_local_if_file(uri)
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def npy_bytes(matrix: np.ndarray) -> bytes:
    buf = io.BytesIO()
    np.save(buf, matrix, allow_pickle=False)
    return buf.getvalue()


def write_whole(path: str, payload: bytes) -> None:
    """Write a file under a temporary name of its own and rename it into place; a failed write leaves nothing."""
    fs, p = filesystem(path)
    parent = p.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{p}.{uuid.uuid4().hex}.tmp"
    try:
        with fs.open_output_stream(tmp) as out:
            out.write(payload)
        fs.move(tmp, p)
    except BaseException:
        if fs.get_file_info(tmp).type == pafs.FileType.File:
            fs.delete_file(tmp)
        raise


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type == pafs.FileType.File


def exists_dir(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def matrix_of(values, dtype=np.float64) -> np.ndarray:
    """A pandas/sequence column of equal-length lists as a 2-D array (1-D for scalars)."""
    values = list(values)
    if values and isinstance(values[0], (list, tuple, np.ndarray)):
        return np.asarray([np.asarray(v, dtype=dtype) for v in values], dtype=dtype)
    return np.asarray(values, dtype=dtype)


# ``rows_in_file`` is the number of rows that the file holds.
NPY_ROWS_SCHEMA = "path string, row_in_shard int, embedding array<double>, rows_in_file int"
# Numbers that are decoded before they are passed on.
DECODED_VALUES = 1 << 21


def _rows_of(files: list[tuple[str, np.ndarray]]) -> pa.RecordBatch:
    rows = [len(m) for _, m in files]
    widths = np.repeat([m.shape[1] for _, m in files], rows)
    vectors = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(widths)]), pa.int32()),
                                       pa.array(np.concatenate([m.ravel() for _, m in files])))
    paths = pa.array([path for path, _ in files], pa.string()).take(pa.array(np.repeat(np.arange(len(files)), rows)))
    return pa.record_batch([paths, pa.array(np.concatenate([np.arange(n) for n in rows]), pa.int32()), vectors,
                            pa.array(np.repeat(rows, rows), pa.int32())],
                           names=["path", "row_in_shard", "embedding", "rows_in_file"])


def _decode(batches):
    for batch in batches:
        files, held = [], 0
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            m = np.load(io.BytesIO(content.as_py()), allow_pickle=False).astype(np.float64)
            files.append((path.as_py(), m.reshape(-1, 1) if m.ndim == 1 else m))
            held += m.size
            if held >= DECODED_VALUES:
                yield _rows_of(files)
                files, held = [], 0
        if files:
            yield _rows_of(files)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(path, length, modificationTime)`` of every file under a folder; contents are not read."""
    return (spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", glob)
                 .load(folder)
                 .select("path", "length", "modificationTime"))


def read_shards(spark: SparkSession, folder: str, glob: str = "*.npy") -> DataFrame:
    """Every row of every ``.npy`` file under a folder: ``(path, row_in_shard, embedding, rows_in_file)``."""
    files = (spark.read.format("binaryFile")
                  .option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", glob)
                  .load(folder)
                  .select("path", "content"))
    return files.mapInArrow(_decode, NPY_ROWS_SCHEMA)


def relative_to(path_col: str, folder: str):
    """Strip a folder prefix (with or without a ``file:`` scheme) from a listed path."""
    local = to_local_if_file(folder).rstrip("/") + "/"
    stripped = F.regexp_replace(F.col(path_col), r"^file:(//)?", "")
    return F.when(stripped.startswith(local), F.substring(stripped, len(local) + 1, 1 << 30)).otherwise(stripped)
