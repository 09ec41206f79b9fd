"""Stage outputs: zstd Parquet written once, complete only with ``_SUCCESS``.

Spark's file committer writes ``_SUCCESS`` after every task's output has been
committed. A stage output folder holds one ``attempt-...`` subfolder per
write; the latest attempt with ``_SUCCESS`` is the output, and an attempt
without it (an interrupted write) is ignored and left in place. Nothing is
ever deleted or overwritten, so a chain of stages can resume after a stop
without repeating finished work and without touching earlier files.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import checkpoint_root

log = logging.getLogger("shelfwise")

#: Most rows of a stored file. Weekly rows take a byte or two each on disk but about 70 in a shuffle, and Spark
#: deals out files by their bytes, though none counts for less than 4 MB: so a task that reads 128 MB gets at most 3 million rows.
FILE_ROWS = 100_000

#: Most rows that a task reads of a table made elsewhere, whose files may have any number of rows: about 150 MB in a shuffle.
READ_ROWS = 2_000_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a fully committed table."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as zstd-compressed Parquet, in files of at most ``FILE_ROWS`` rows."""
    writer = df.write.mode(mode).options(compression="zstd", maxRecordsPerFile=FILE_ROWS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def short_reads(spark: SparkSession, table: str) -> Iterator[None]:
    """While open, a task that reads the Parquet files of ``table`` gets about ``READ_ROWS`` rows at most.

    Spark deals out files by their bytes, and 128 MB of a sales log may hold 20
    million rows. Row groups are not split.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    hpath, fs = _hadoop_path(spark, table)
    few = fs.getContentSummary(hpath).getLength() * READ_ROWS // max(1, spark.read.parquet(table).count())
    most = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(name, str(max(1, min(few, most))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest) through the cluster's file system."""
    hpath, fs = _hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_single_csv(df: DataFrame, path: str, sep: str, **options: str) -> None:
    """Write ``df`` as one delimited text file with a header, alone in the folder ``path``.

    Tasks write parts of it in parallel, which the file system then joins, so no
    task gets all rows. Local file systems and HDFS can join files.
    """
    spark = df.sparkSession
    parts = f"{path}-parts"
    df.write.options(sep=sep, header=False, **options).csv(parts)
    write_small_text(spark, f"{parts}/header", sep.join(df.columns) + "\n")
    folder, fs = _hadoop_path(spark, parts)
    # The local file system keeps checksums, which joining doesn't support; the one below it does without.
    if is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        fs = fs.getRawFileSystem()
    found = {st.getPath().getName(): st.getPath() for st in fs.listStatus(folder) if st.getLen() > 0}
    pieces = [found["header"], *[found[name] for name in sorted(found) if name.startswith("part-")]]
    sources = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(pieces))
    for i, piece in enumerate(pieces):
        sources[i] = piece
    joined, _ = _hadoop_path(spark, f"{parts}/joined")
    fs.create(joined).close()
    fs.concat(joined, sources)
    fs.mkdirs(_hadoop_path(spark, path)[0])
    if not fs.rename(joined, _hadoop_path(spark, f"{path}/part-00000.csv")[0]):
        raise OSError(f"could not move the joined file to {path}")
    fs.delete(folder, True)  # made above
    write_small_text(spark, f"{path}/_SUCCESS", "")


def read_small_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the subfolders of ``path`` starting with ``prefix`` (sorted)."""
    if not path_exists(spark, path):
        return []
    hpath, fs = _hadoop_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def input_digest(spark: SparkSession, paths: list[str], version: int) -> str:
    """Digest of the files under ``paths`` (location, size, time of change) and a rule's ``version``.

    It is the same in every process as long as no file changes.
    """
    found = [str(version)]
    for path in paths:
        hpath, fs = _hadoop_path(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath()} {st.getLen()} {st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def new_version_name(prefix: str) -> str:
    """A folder name that sorts after every earlier one with the same prefix."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The latest fully written attempt under a stage folder, if any."""
    for name in reversed(list_folders(spark, path, "attempt-")):
        if is_complete(spark, f"{path.rstrip('/')}/{name}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def write_once(df: DataFrame, path: str, overwrite: bool = False) -> tuple[str, bool]:
    """Write ``df`` under ``path`` unless a complete output exists.

    Returns the folder holding the output and whether it was written now.
    With ``overwrite`` a new attempt is written even if an earlier one is
    complete; the newest complete attempt is the one read.
    """
    spark = df.sparkSession
    if not overwrite:
        done = complete_attempt(spark, path)
        if done:
            log.info("skip %s: complete output exists", done)
            return done, False
    attempt = f"{path.rstrip('/')}/{new_version_name('attempt-')}"
    write_parquet(df, attempt, "errorifexists")
    return attempt, True


def require_complete(spark: SparkSession, path: str, what: str) -> None:
    """Stop with an error when a stage's input folder is missing or incomplete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{what} input missing or incomplete: {path}")


def work_folder(spark: SparkSession, job: str, inputs: str, work_dir: str | None = None) -> str:
    """Folder for a job's stored outputs.

    Defaults to a subfolder of the cluster's shared checkpoint folder (or,
    if none is configured, of the warehouse folder), named after the job and
    a digest of its input location, so runs over different inputs never
    share outputs.
    """
    root = work_dir or checkpoint_root(spark)
    if not root:
        # The warehouse folder is the other location a cluster keeps on shared
        # storage; used only when no checkpoint folder is configured.
        root = spark.conf.get("spark.sql.warehouse.dir")
        log.warning("spark.checkpoint.dir is unset; storing job outputs under %s", root)
    digest = hashlib.sha1(inputs.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/shelfwise/{job}-{digest}"
