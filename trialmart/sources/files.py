"""File operations on the Hadoop file systems that Spark is configured to use."""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_EDITION_MARKER = "_EDITION"
_HIDDEN_PREFIXES = ("_", ".")


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path, using the raw file system to avoid local `.crc` files."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow can resolve in the executors' Python workers."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small metadata folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the file sizes in a job's output folder, keyed and sorted by name, excluding markers and checksums."""
    fs, hadoop_path = _locate(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        name: sizes[name]
        for name in sorted(sizes)
        if not name.startswith(_HIDDEN_PREFIXES)
    }


def data_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file names in a job's output folder, excluding markers and checksums."""
    return [
        name
        for name in list_names(spark, folder)
        if not name.startswith(_HIDDEN_PREFIXES)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raises FileExistsError if the path already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.getUri().getScheme() != "file":
        move(spark, temp_path, path)
        return
    # A POSIX rename would overwrite a file that a concurrent writer has just created, whereas a hard link fails.
    source, target = (
        fs.pathToFile(_locate(spark, name)[1]).getPath() for name in (temp_path, path)
    )
    try:
        os.link(source, target)
    finally:
        os.unlink(source)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError if the target exists."""
    fs, old = _locate(spark, source)
    _, new = _locate(spark, target)
    if fs.exists(new) or not fs.rename(old, new):
        raise (
            FileExistsError(target)
            if fs.exists(new)
            else OSError(f"cannot move {source} to {target}")
        )


def move_each_once(
    spark: SparkSession, root: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Rename paths under `root` in order. Moves whose target exists are skipped, so retries are idempotent."""
    path_class = _get_java_class(spark, "org.apache.hadoop.fs.Path")
    created_folders = set()
    fs = path_class(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for source, target in moves:
        new = path_class(f"{root}/{target}")
        if (folder := posixpath.dirname(target)) not in created_folders:
            fs.mkdirs(new.getParent())
            created_folders.add(folder)
        if not fs.exists(new) and not fs.rename(path_class(f"{root}/{source}"), new):
            raise OSError(f"cannot move {source} to {target} in {root}")


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file to its final path. Readers see either the old or the new content."""
    fs, old = _locate(spark, source)
    _, new = _locate(spark, target)
    if fs.isDirectory(new):
        raise IsADirectoryError(target)
    # A plain rename overwrites an existing file only on POSIX file systems.
    if not fs.rename(old, new):
        _rename_with_overwrite(spark, fs, old, new)


def _rename_with_overwrite(
    spark: SparkSession, system: JavaObject, old: JavaObject, new: JavaObject
) -> None:
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_java_class(spark, "org.apache.hadoop.fs.FileContext").getFileContext(
        system.getUri(), system.getConf()
    )
    context.rename(old, new, options)


class TemporaryFolder:
    """Context manager that creates a uniquely named folder under `parent` and deletes only that folder on exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        make_folder(self._spark, self._path)
        return self._path

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)


@contextmanager
def new_edition(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield a staging path to write a folder to, then publish that folder as `<root>/<name>` on success.

    The previous version is archived under `<root>/_earlier`, which Spark's readers ignore. Readers see either a
    complete version or, briefly, none. Raises FileExistsError if the target exists but was not published this way.
    """
    target = f"{root}/{name}"
    if exists(spark, target) and not exists(spark, f"{target}/{_EDITION_MARKER}"):
        raise FileExistsError(
            f"{target} was not written by this job; choose another folder"
        )
    with TemporaryFolder(spark, root, "_unfinished") as staging:
        yield f"{staging}/{name}"
        create_file(spark, f"{staging}/{name}/{_EDITION_MARKER}", "")
        if exists(spark, target):
            make_folder(spark, f"{root}/_earlier")
            move(spark, target, f"{root}/_earlier/{name}-{uuid.uuid4().hex}")
        move(spark, f"{staging}/{name}", target)


def write_text_files(documents_df: DataFrame, folder: str) -> int:
    """Write each row's `body` as a UTF-8 file at its relative `path`, and return the number of files.

    Spark's built-in writers cannot set file names, so the executors write the files through Arrow. Each file
    is written under a hidden temporary name and then renamed, so a failed task never exposes a partial file
    and task retries are idempotent.
    """
    spark = documents_df.sparkSession
    make_folder(spark, folder)
    root_uri = to_arrow_uri(spark, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        created_folders = {root}
        for batch in batches:
            for path, body in zip(
                batch["path"].to_pylist(), batch["body"], strict=True
            ):
                if posixpath.isabs(path) or ".." in path.split("/"):
                    raise ValueError(f"{path!r} points outside the output folder")
                target = posixpath.join(root, path)
                parent = posixpath.dirname(target)
                if parent not in created_folders:
                    fs.create_dir(parent)
                    created_folders.add(parent)
                temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.tmp")
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, target)
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    file_counts_df = documents_df.select("path", "body").mapInArrow(
        write_batches, "files BIGINT"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0
