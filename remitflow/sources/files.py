"""Remittance file listings: which files the loader accepts and how they decode.

A listing has one row per file found under a landing folder (file_id, root,
path, modified_at, load_run, length, content). The loader accepts names ending
in '.edi' in any letter case; the practice is the folder that directly holds
the file, exactly as written.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.sources.tables import read_table


def holding_folder(path: Column) -> Column:
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(""))


def decoded_text(content: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def accepted_files(listing: DataFrame) -> DataFrame:
    """Rows of a file listing whose name ends in '.edi' (any case), with practice."""
    return listing.where(F.col("path").rlike(r"\.[eE][dD][iI]\z")).withColumn(
        "practice_type", holding_folder(F.col("path"))
    )


def file_inventory(listing: DataFrame) -> DataFrame:
    """One row per accepted file with practice, size and UTF-8 validity."""
    return accepted_files(listing).select(
        "file_id",
        "path",
        "practice_type",
        F.col("load_run").cast("int").alias("load_run"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
    )


# File bytes per task when a listing is spread.
SPREAD_BYTES = 64 * 1024 * 1024


def read_listing(spark: SparkSession, folder: str, name: str = "remit_files") -> DataFrame:
    """The file listing table, spread over the cluster's cores when its scan is not.

    Parsing is a narrow map over files, so it takes as long as its largest
    task. A stored row group is read by one task, and the other splits of its
    Parquet file are empty; the number of splits therefore says little. What
    each split holds is summed from the small ``length`` column. When fewer
    splits than cores hold files, or one holds more than twice a core's even
    share, the files are hash-spread by file_id first; otherwise no file bytes
    are shuffled.
    """
    listing = read_table(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    splits = listing.groupBy(F.spark_partition_id()).agg(F.sum(F.coalesce("length", F.lit(0)) + 1).alias("held"))
    filled, largest, total = splits.agg(F.count("held"), F.max("held"), F.sum("held")).first()
    if filled < cores or largest * cores > 2 * total:
        listing = listing.repartition(max(cores, (total or 0) // SPREAD_BYTES), "file_id")
    return listing


LISTING_COLUMNS = ["file_id", "root", "path", "modified_at", "load_run", "length", "content"]

LISTING = "file_id long, root string, path string, modified_at timestamp_ntz, load_run int, length long, content binary"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def latest_folder(spark: SparkSession, pattern: str) -> str | None:
    """The folder that was completely written last among those whose path matches a pattern; None without any."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jvm_path) or []
    last = max(found, key=lambda mark: (mark.getModificationTime(), mark.getPath().toString()), default=None)
    return last and last.getPath().getParent().toString()


def _folders(root: str) -> tuple[fs.FileSystem, str, list[fs.FileInfo]]:
    """The store of a root, the root's path in it, and what lies directly under it."""
    store, path = fs.FileSystem.from_uri(root.replace("file:/", "file:///", 1) if re.match("file:/[^/]", root) else root)
    return store, path.rstrip("/"), store.get_file_info(fs.FileSelector(path))


def _hidden_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of a root that Spark's own listing skips, as their name or a folder's starts with '_' or '.'.

    Tasks list the root's folders and read the files, one at a time, through
    the store's own client.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    root = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jvm_path).toString()
    _, _, found = _folders(root)
    names = [(f.base_name,) for f in found if f.type == fs.FileType.Directory or f.base_name.startswith(("_", "."))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base, _ = _folders(root)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            top = store.get_file_info(f"{base}/{name}")
            inside = store.get_file_info(fs.FileSelector(top.path, recursive=True)) if top.type == fs.FileType.Directory else [top]
            for file in inside:
                path = file.path[len(base):]
                if file.type == fs.FileType.File and re.search("/[_.]", path) and path.lower().endswith(".edi"):
                    with store.open_input_stream(file.path) as stream:
                        content = stream.read()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([root + path]), pa.array([file.mtime], pa.timestamp("us", "UTC")), pa.array([len(content)]), pa.array([content])],
                        ["path", "modificationTime", "length", "content"],
                    )

    folders = spark.createDataFrame(names, "name string").repartition(max(len(names), 1))
    return folders.mapInArrow(read, "path string, modificationTime timestamp, length long, content binary")


def scan_folders(spark: SparkSession, roots: list[str], load_run: int = 1) -> DataFrame:
    """A file listing read straight from landing folders of 835 files.

    Each root is scanned recursively with Spark's binaryFile source; only
    names ending in '.edi' in any letter case are read (the glob is applied
    while listing, so other files are never opened). The rows have the
    listing columns every job takes: file_id (a 64-bit hash of the path),
    root, path, modified_at, load_run, length and content. Roots are loaded
    in the order given: root i gets load run ``load_run + i``, so a later
    root's copy of a claim wins over an earlier one. A root that does not exist
    is left out with a warning; without any root the listing is empty. Names
    starting with '_' or '.', which Spark's source treats as hidden, are read too.
    """
    listing = spark.createDataFrame([], LISTING)
    for i, root in enumerate(roots):
        if not path_exists(spark, root):
            warnings.warn(f"no such landing folder: {root}", stacklevel=2)
            continue
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.[eE][dD][iI]")
            .load(root)
        )
        path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
        rows = files.withColumn("path", path).unionByName(_hidden_files(spark, root)).select(
            F.xxhash64("path").alias("file_id"),
            F.lit(root).alias("root"),
            "path",
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.lit(load_run + i).cast("int").alias("load_run"),
            F.col("length"),
            F.col("content"),
        )
        listing = listing.unionByName(rows)
    return listing
