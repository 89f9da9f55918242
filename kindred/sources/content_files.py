"""Body files: one UTF-8 text file per post, written and read on executors.

Spark's own file sources skip empty files and names starting with '_' or '.',
and a body file may legitimately be either, so these files are listed and
opened with ``pyarrow.fs`` inside tasks.  Any filesystem pyarrow understands
(local, HDFS, S3, GCS) works; paths are spread over tasks, so no file content
passes through the driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred._worker import ship_by_value

ship_by_value(__name__)

# Files that one task reads at a time, so that it doesn't wait for each answer of an object store in turn.
FILES_AT_ONCE = 16
# Bodies that one task turns into Python text at a time before it writes them.
WRITTEN_AT_ONCE = 64

WRITE_REPORT = T.StructType([
    T.StructField("content_path", T.StringType()), T.StructField("ok", T.BooleanType()),
    T.StructField("n_bytes", T.LongType()), T.StructField("error", T.StringType())])


def qualified(spark: SparkSession, root: str) -> str:
    """A folder with its filesystem spelled out; one without a scheme is on Spark's default filesystem."""
    if "://" in root or root.startswith("file:"):
        return root
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_folder(root: str):
    """(filesystem, path inside it) for a folder given as a plain path or a URI.

    Only the root is parsed as a URI; file names are appended as plain
    paths, so names with non-ASCII characters need no escaping.
    """
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if "://" not in root:
        return pafs.LocalFileSystem(), root.rstrip("/")
    fs, path = pafs.FileSystem.from_uri(root)
    return fs, path.rstrip("/")


def _roots(spark: SparkSession, base: str, absolute_root: str | None) -> tuple[str, str]:
    return qualified(spark, base), qualified(spark, absolute_root if absolute_root is not None else "/")


class _Targets:
    """Maps content paths to (filesystem, path): relative ones under ``base``, absolute ones
    under ``absolute_root``."""

    def __init__(self, base: str, absolute_root: str):
        self.base, self.absolute = open_folder(base), open_folder(absolute_root)

    def __call__(self, content_path: str):
        if content_path.startswith("/"):
            fs, root = self.absolute
            return fs, root + content_path
        fs, root = self.base
        return fs, root + "/" + content_path


def _writer(base: str, absolute_root: str | None):
    def run(batches):
        targets = _Targets(base, absolute_root)
        for batch in (b.slice(i, WRITTEN_AT_ONCE) for b in batches for i in range(0, b.num_rows, WRITTEN_AT_ONCE)):
            paths, bodies = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            oks, sizes, errors = [], [], []
            for path, body in zip(paths, bodies):
                try:
                    fs, target = targets(path)
                    fs.create_dir(posixpath.dirname(target), recursive=True)
                    data = (body or "").encode("utf-8")
                    with fs.open_output_stream(target) as out:
                        out.write(data)
                    oks.append(True)
                    sizes.append(len(data))
                    errors.append(None)
                except (OSError, ValueError, pa.ArrowException) as exc:
                    oks.append(False)
                    sizes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(oks, pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(errors, pa.string())], names=["content_path", "ok", "n_bytes", "error"])
    return run


def write_content_files(bodies: DataFrame, base: str, absolute_root: str | None = None,
                        path_col: str = "content_path", body_col: str = "body") -> DataFrame:
    """Write each body to base/content_path (folders created, old files truncated).

    Absolute content paths are written as given, or under ``absolute_root``
    when one is set.  Returns a per-row report (content_path, ok, n_bytes,
    error); it is lazy, so the files are written when the report is computed.
    """
    return bodies.select(F.col(path_col), F.col(body_col)).mapInArrow(
        _writer(*_roots(bodies.sparkSession, base, absolute_root)), WRITE_REPORT)


def _lister(base: str, recursive: bool):
    """Lists each folder (relative to ``base``): (is_dir, path) for its entries."""
    def run(batches):
        fs, root = open_folder(base)
        for batch in batches:
            dirs, paths = [], []
            for folder in batch.column(0).to_pylist():
                infos = fs.get_file_info(pafs.FileSelector(root + "/" + folder, recursive=recursive,
                                                           allow_not_found=True))
                for i in infos:
                    if i.type == pafs.FileType.File or (not recursive and i.type == pafs.FileType.Directory):
                        dirs.append(i.type == pafs.FileType.Directory)
                        paths.append(i.path[len(root) + 1:])
            yield pa.RecordBatch.from_arrays([pa.array(dirs, pa.bool_()), pa.array(paths, pa.string())],
                                             names=["is_dir", "path"])
    return run


def _read_text(fs: pafs.FileSystem, target: str) -> str:
    with fs.open_input_stream(target) as stream:
        return stream.read().decode("utf-8")


def _read_ahead(files: list[tuple[str, pafs.FileSystem, str]]) -> Iterator[pa.RecordBatch]:
    """(content_path, text) batches for (path, file system, target), with several files being read at a time.

    A group of files is handed on while the next one is being read, so two groups are in memory at most.
    """
    def texts(group, reads) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path for path, _, _ in group], pa.string()),
                                           pa.array([read.result() for read in reads], pa.string())],
                                          names=["content_path", "text"])

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        waiting = None
        for i in range(0, len(files), FILES_AT_ONCE):
            group = files[i:i + FILES_AT_ONCE]
            started = group, [pool.submit(_read_text, fs, target) for _, fs, target in group]
            if waiting:
                yield texts(*waiting)
            waiting = started
        if waiting:
            yield texts(*waiting)


def _reader(base: str):
    def run(batches):
        fs, root = open_folder(base)
        for batch in batches:
            rel = batch.column(0).to_pylist()
            yield from _read_ahead([(name, fs, root + "/" + name) for name in rel])
    return run


READ_SCHEMA = T.StructType([T.StructField("content_path", T.StringType()), T.StructField("text", T.StringType())])


LISTING = "is_dir boolean, path string"
# Tasks for each core that list folders or read files; each goes through its share a few files at a time.
TASKS_PER_CORE = 4


def _file_tasks(spark: SparkSession) -> int:
    """Every task starts a Python worker, so more of them than keep all cores busy only cost time."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * max(1, spark.sparkContext.defaultParallelism))


def list_files(spark: SparkSession, base: str, fan_out_levels: int = 2) -> DataFrame:
    """(content_path relative to ``base``) for every file under it, hidden names included.

    The driver lists only the top level.  The next ``fan_out_levels - 1``
    levels are spread over tasks and listed, and the folders found below them
    are then listed recursively, spread again, so a single top-level
    folder holding every file (``posts/``) does not put the whole listing in
    one task.
    """
    base = qualified(spark, base)
    fs, root = open_folder(base)
    top = fs.get_file_info(pafs.FileSelector(root, recursive=False, allow_not_found=True))
    folders = spark.createDataFrame([(posixpath.basename(i.path),) for i in top
                                     if i.type == pafs.FileType.Directory], "folder string")
    files = spark.createDataFrame([(posixpath.basename(i.path),) for i in top if i.type == pafs.FileType.File],
                                  "content_path string")
    n = _file_tasks(spark)
    for _ in range(max(0, fan_out_levels - 1)):
        level = folders.repartition(n).mapInArrow(_lister(base, recursive=False), LISTING).checkpoint()
        files = files.unionByName(level.where(~F.col("is_dir")).select(F.col("path").alias("content_path")))
        folders = level.where(F.col("is_dir")).select(F.col("path").alias("folder"))
    deep = folders.repartition(n).mapInArrow(_lister(base, recursive=True), LISTING)
    return files.unionByName(deep.select(F.col("path").alias("content_path")))


def read_content_files(spark: SparkSession, base: str, lower: bool = True) -> DataFrame:
    """(content_path relative to base, text): every file read whole as UTF-8, lower-cased.

    Empty files give '' and names starting with '_' or '.' are read like any other.
    """
    base = qualified(spark, base)
    files = list_files(spark, base)
    n = _file_tasks(spark)
    texts = files.repartition(n, "content_path").mapInArrow(_reader(base), READ_SCHEMA)
    return texts.withColumn("text", F.lower("text")) if lower else texts


def _path_reader(base: str, absolute_root: str | None):
    def run(batches):
        targets = _Targets(base, absolute_root)
        for batch in batches:
            yield from _read_ahead([(path, *targets(path)) for path in batch.column(0).to_pylist()])
    return run


def read_files_at(paths: DataFrame, base: str, absolute_root: str | None = None,
                  path_col: str = "content_path") -> DataFrame:
    """(content_path, text) for the given content paths under ``base``, read whole as UTF-8.

    Paths are resolved as in :func:`write_content_files`; a missing file is an error.
    """
    return paths.select(F.col(path_col)).mapInArrow(
        _path_reader(*_roots(paths.sparkSession, base, absolute_root)), READ_SCHEMA)
