"""Read CSV extracts of invoice lines from a delivery folder or an archive table.

Both readers return `file_name`, `record_no` and the `EXTRACT_FIELDS` as strings. Each file is
parsed using its own header, so column spelling and order may differ between deliveries.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    decode,
    encode,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    transform,
    translate,
    unhex,
    unix_millis,
    url_decode,
)

from tillroll.functions.labels import lookup
from tillroll.functions.parsing import DatePatterns, null_if_missing, strip
from tillroll.operators.joins import lookup_join
from tillroll.operators.shaping import (
    with_pushdown_barrier,
    create_local_dataframe,
    union_all,
)
from tillroll.operators.sizing import spread, repartition_if_small
from tillroll.schemas import EXTRACT_FIELDS, HEADER_ALIASES, INPUT_TABLES, LINE_ORDER
from tillroll.session import temporary_settings
from tillroll.sources import files
from tillroll.sources.csv_records import (
    strip_trailing_line_feed,
    parse_fields,
    split_into_records,
)
from tillroll.sources.csv_splits import MAX_RECORD_BYTES, parse_records_from_splits
from tillroll.sources.scratch import stage_as_parquet

ENCODING = "ISO-8859-1"

# Sort columns that put records in extract order.
EXTRACT_ORDER = ("file_name", "record_no")

# Larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

# File names that Spark's listing skips as hidden, and those that its text source treats as compressed.
HIDDEN_FILE_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_$")
_COMPRESSED_FILE_PATTERN = re.compile(
    r"\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$", re.IGNORECASE
)

# On local disk, Hadoop writes a checksum file for each file by default, which costs as much as a small file itself.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class RawSource:
    """A source of raw invoice lines: CSV extracts, or a raw transactions table with `format="parquet"`."""

    path: str
    format: Literal["csv", "parquet"] = "csv"
    encoding: str = ENCODING
    date_pattern: DatePatterns = None

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns that put the lines in extract order."""
        return EXTRACT_ORDER if self.format == "csv" else LINE_ORDER

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "csv":
            return read_extract_folder(spark, self.path, encoding=self.encoding)
        return spark.read.schema(INPUT_TABLES["raw_transactions"]).parquet(self.path)


def read_extract_archive(
    archive: DataFrame, encoding: str = ENCODING, spread_records: bool = False
) -> DataFrame:
    """Read records from an archive table of `file_name` and binary `content` in a single scan.

    Each file is a single value, so one task splits it into records. If a few large files skew the
    archive, `spread_records` distributes field parsing across all cores at the cost of a shuffle.
    """
    records = _parse_file_contents(archive, encoding)
    return _parse_record_fields(
        spread(records, *EXTRACT_ORDER) if spread_records else records
    )


def read_extract_folder(
    spark: SparkSession,
    folder: str,
    only: Collection[files.FileInfo] | None = None,
    encoding: str = ENCODING,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read records from a single file or all files under a folder, optionally restricted to `only`.

    `file_name` is the path relative to the folder. A file's name and size do not affect its rows:
    no file is skipped or decompressed, and parsing matches `read_extract_archive`.
    """
    extract_files = list_extracts(spark, folder) if only is None else only
    root_uri = files.get_folder_uri(spark, folder)
    small_files = [
        file.name for file in extract_files if 0 < file.size <= whole_file_bytes
    ]
    large_files = [file.name for file in extract_files if file.size > whole_file_bytes]
    full_scan_path = (
        folder if only is None and not (small_files and large_files) else None
    )

    contents = [
        scan.select("file_name", "content")
        for scan in _scan_files(
            spark, "binaryFile", root_uri, small_files, full_scan_path
        )
    ]
    contents = contents or [
        create_local_dataframe(spark, [], INPUT_TABLES["extract_files"])
    ]
    records = _parse_file_contents(union_all(contents), encoding)
    if large_files:
        metadata_columns = "_metadata.file_size", col(
            "_metadata.file_block_start"
        ).alias("split")
        scans = _scan_files(spark, "text", root_uri, large_files, full_scan_path)
        lines = union_all(
            scan.select(
                "file_name", *metadata_columns, scan.value.cast("binary").alias("line")
            )
            for scan in scans
        )
        records = records.unionByName(
            parse_records_from_splits(
                lines, encoding, _field_positions, max_record_bytes
            )
        )
    return _parse_record_fields(records)


def list_extracts(spark: SparkSession, folder: str) -> list[files.FileInfo]:
    """List the same files as `files.list_files`, excluding empty ones.

    The listing runs on executors. It falls back to a file-by-file walk only if the listed sizes do not
    add up to the folder's total size.
    """
    root_uri = files.get_folder_uri(spark, folder)
    with temporary_settings(spark, files.get_small_file_settings(spark)):
        scan = spark.read.load(
            _escape_glob(folder), "binaryFile", recursiveFileLookup=True
        )
        extract_files = [
            files.FileInfo(*row)
            for row in select_file_metadata(scan, root_uri).collect()
        ]
    if sum(file.size for file in extract_files) != files.get_total_size(spark, folder):
        extract_files = files.list_files(spark, folder)
    return sorted(file for file in extract_files if file.size)


def select_file_metadata(scan: DataFrame, root_uri: str) -> DataFrame:
    """Select the `files.FileInfo` fields from a binary file scan under `root_uri` without reading file contents."""
    return scan.select(
        relative_file_path(root_uri), "length", unix_millis("modificationTime")
    )


def relative_file_path(root_uri: str) -> Column:
    """Return the path of each row's source file relative to `root_uri`."""
    depth = urlsplit(root_uri).path.count("/")
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}/", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def restore_archive(archive: DataFrame, folder: str) -> DataFrame:
    """Write an archive table's files to a delivery folder, each with a trailing newline.

    Each file goes in a subfolder named after a hash of its name, which is valid on any storage system.
    Returns the mapping from hashes to original file names, for use with `with_archived_names`.
    """
    name_hash = sha2("file_name", 224).alias("delivery")
    decoded = repartition_if_small(archive, "file_name").select(
        name_hash, decode("content", ENCODING).alias("text")
    )
    content = encode(strip_trailing_line_feed(col("text")), ENCODING).cast("string")
    # On some object stores the _SUCCESS marker is not empty and would be read as a delivery.
    writer = decoded.select("delivery", content).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**_NO_CHECKSUM_OPTIONS).partitionBy("delivery").text(
        folder, "none", lineSep="\n"
    )
    return stage_as_parquet(archive.select(name_hash, "file_name"))


def with_archived_names(restored: DataFrame, names: DataFrame) -> DataFrame:
    """Replace `file_name` in rows read from restored files with the original name from the archive."""
    df = restored.withColumn(
        "delivery", regexp_extract("file_name", "^delivery=([0-9a-f]+)/", 1)
    ).drop("file_name")
    return lookup_join(df, names, "delivery", df.columns).select(restored.columns)


def _scan_files(
    spark: SparkSession,
    file_format: str,
    root_uri: str,
    names: Sequence[str],
    full_scan_path: str | None,
) -> Iterator[DataFrame]:
    """Yield scans of the named files under `root_uri`, each with a `file_name` column.

    `full_scan_path`, if given, is a path that contains exactly those files. Files that Spark would skip
    or decompress are mounted under safe aliases with Hadoop ViewFs, which copies no data.
    """

    def create_reader(**options: str):
        return spark.read.format(file_format).options(
            lineSep="\n", recursiveFileLookup=True, **options
        )

    names_to_mount = [
        name
        for name in names
        if HIDDEN_FILE_PATTERN.search(name)
        or file_format == "text"
        and _COMPRESSED_FILE_PATTERN.search(name)
    ]
    paths = [
        f"{unquote(root_uri)}/{name}"
        for name in sorted(set(names) - set(names_to_mount))
    ]
    if paths:
        paths = [full_scan_path] if full_scan_path and not names_to_mount else paths
        with temporary_settings(spark, files.get_small_file_settings(spark)):
            scan = create_reader().load(list(map(_escape_glob, paths)))
        yield scan.withColumn("file_name", relative_file_path(root_uri))
    if names_to_mount:
        mount_table = f"extracts{uuid4().hex}"
        targets = {
            name.encode().hex(): f"{root_uri}/{quote(name)}" for name in names_to_mount
        }
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": target
            for alias, target in targets.items()
        }
        mounted_scan = create_reader(**links).load(
            [f"viewfs://{mount_table}/{alias}" for alias in targets]
        )
        yield mounted_scan.withColumn(
            "file_name", unhex("_metadata.file_name").cast("string")
        )


def _escape_glob(name: str) -> str:
    return re.sub(r"[][{}*?\\]", lambda match: "\\" + match[0], name)


def _parse_file_contents(contents: DataFrame, encoding: str) -> DataFrame:
    decoded = contents.select("file_name", decode("content", encoding).alias("text"))
    return split_into_records(decoded, _field_positions)


def _field_positions(header: Column) -> Column:
    """Return the index of each of `EXTRACT_FIELDS` in the header, or -1 if it is missing."""

    def normalize_column_name(raw_name: Column) -> Column:
        name = translate(lower(strip(raw_name)), " ", "_")
        return coalesce(lookup(name, HEADER_ALIASES), name)

    names = transform(parse_fields(header), normalize_column_name)
    expected_fields = lit(list(EXTRACT_FIELDS))
    return transform(
        expected_fields, lambda field: array_position(names, field).cast("int") - 1
    )


def _parse_record_fields(records: DataFrame) -> DataFrame:
    values = {
        name: get("fields", col("header")[i]) for i, name in enumerate(EXTRACT_FIELDS)
    }
    field_columns = [
        null_if_missing(value).alias(name) for name, value in values.items()
    ]
    return with_pushdown_barrier(
        records.withColumn("fields", parse_fields(col("record"))).select(
            *EXTRACT_ORDER, *field_columns
        )
    )
