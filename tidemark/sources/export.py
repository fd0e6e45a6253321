"""Exports: compressed, optionally partitioned result files with a manifest and metadata.

Layout of an export folder::

    <dest>/data/       data files (CSV without header, or Parquet), optionally partitioned
    <dest>/manifest/   JSON rows ``url, rows``: every data file and its row count
    <dest>/metadata/   JSON rows ``position, name, type, role, format, compression``

The data is written by one Spark job; the manifest is derived from the
written files (one row per file, via ``_metadata.file_path``) and the
metadata from the schema. Reading back uses only the manifest and metadata:
the listed files, the recorded column types by position, and partition
values from the folder names. CSV options are set so nulls, empty strings,
surrounding spaces, quotes, commas, newlines and microseconds survive.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options shared by writer and reader so every value round-trips exactly.
CSV_OPTIONS = {
    "header": "false",
    # Records end in a line feed alone, so carriage returns in texts are read back as they are.
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
# Largest number of rows per data file, so no single compressed file grows unbounded.
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class ExportInfo:
    """Where an export lives and how it was written."""

    dest: str
    format: str
    compression: str
    partition_by: tuple[str, ...]

    @property
    def data_path(self) -> str:
        return f"{self.dest}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.dest}/manifest"

    @property
    def metadata_path(self) -> str:
        return f"{self.dest}/metadata"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def export(
    df: DataFrame,
    dest: str,
    *,
    format: str = "csv",
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> ExportInfo:
    """Write ``df`` to a new export folder; an existing destination is an error."""
    spark = df.sparkSession
    if format not in ("csv", "parquet"):
        raise ValueError(f"unsupported export format {format!r}")
    if compression not in ("gzip", "none"):
        raise ValueError(f"unsupported compression {compression!r}")
    if _path_exists(spark, dest):
        raise FileExistsError(f"export destination exists: {dest}")
    info = ExportInfo(dest.rstrip("/"), format, compression, tuple(partition_by))

    out = df.hint("rebalance", *partition_by) if partition_by else df
    out = out.withColumns({c: _folder_value(c) for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)})
    writer = out.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "csv":
        writer.options(**CSV_OPTIONS).csv(info.data_path)
    else:
        writer.parquet(info.data_path)

    _write_metadata(spark, info, df.schema)
    manifest = _count_files(spark, info, df.schema)
    manifest.coalesce(1).write.mode("errorifexists").json(info.manifest_path)
    return info


# Folder names cannot hold an empty text, and this one stands for null. Such values get a sign in front, and so do
# values that begin with the sign.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
SIGN = "="


def _folder_value(column: str) -> Column:
    value = F.col(column)
    return F.when(value.isin("", NULL_FOLDER) | value.startswith(SIGN), F.concat(F.lit(SIGN), value)).otherwise(value)


def _from_folder(column: str) -> Column:
    value = F.col(column)
    return F.when(value.startswith(SIGN), F.substr(value, F.lit(2))).otherwise(value)


def _write_metadata(spark: SparkSession, info: ExportInfo, schema: T.StructType) -> None:
    parts = set(info.partition_by)
    data_fields = [f for f in schema.fields if f.name not in parts]
    part_fields = [schema[c] for c in info.partition_by]
    rows = [(i, f.name, f.dataType.simpleString(), "data", info.format, info.compression)
            for i, f in enumerate(data_fields)]
    rows += [(i, f.name, f.dataType.simpleString(), "partition", info.format, info.compression)
             for i, f in enumerate(part_fields)]
    meta_schema = "position int, name string, type string, role string, format string, compression string"
    spark.createDataFrame(rows, meta_schema).coalesce(1).write.mode("errorifexists").json(info.metadata_path)


def _file_path(url: str) -> str:
    """A manifest URL as a path to read: URLs percent-encode characters that folder names keep literally."""
    return unquote(url)


def _raw_reader(
    spark: SparkSession, info: ExportInfo, schema: T.StructType, paths: list[str] | None = None,
    restore_empty: bool = True, with_file: bool = False,
):
    """The export's rows; with ``with_file`` also ``_file_path``, the URL of the file each row came from."""
    reader = spark.read.schema(schema)
    if info.partition_by:
        reader = reader.option("basePath", info.data_path)
    target = paths if paths is not None else [info.data_path]
    file_col = [F.col("_metadata.file_path").alias("_file_path")] if with_file else []
    if info.format != "csv":
        df = reader.parquet(*target)
        texts = [c for c in info.partition_by if isinstance(schema[c].dataType, T.StringType)]
        return df.select("*", *file_col).withColumns({c: _from_folder(c) for c in texts})
    if not restore_empty:
        return reader.options(**CSV_READ_OPTIONS).csv(target)
    # The reader turns any field equal to nullValue into null, so a quoted empty field ("") would read as
    # null. It is read as a marker no stored value can know in advance (fresh per read), then made empty.
    marker = f"\u0000empty-{uuid.uuid4().hex}"
    df = reader.options(**{**CSV_READ_OPTIONS, "emptyValue": marker}).csv(target)
    return df.select(*[
        (_from_folder(f.name) if f.name in info.partition_by else F.when(F.col(f.name) == marker, F.lit("")).otherwise(F.col(f.name))).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ], *file_col)


def _count_files(spark: SparkSession, info: ExportInfo, schema: T.StructType) -> DataFrame:
    parts = set(info.partition_by)
    ordered = T.StructType([f for f in schema.fields if f.name not in parts] + [schema[c] for c in info.partition_by])
    df = _raw_reader(spark, info, ordered, restore_empty=False)
    return df.groupBy(F.col("_metadata.file_path").alias("url")).agg(F.count(F.lit(1)).alias("rows"))


def read_metadata(spark: SparkSession, dest: str) -> DataFrame:
    """The metadata rows of an export."""
    return spark.read.schema(
        "position int, name string, type string, role string, format string, compression string"
    ).json(f"{dest.rstrip('/')}/metadata")


def read_manifest(spark: SparkSession, dest: str) -> DataFrame:
    """The manifest of an export: ``url, rows`` per data file."""
    return spark.read.schema("url string, rows bigint").json(f"{dest.rstrip('/')}/manifest")


def _describe(spark: SparkSession, dest: str) -> tuple[ExportInfo, T.StructType, list[str]]:
    meta = read_metadata(spark, dest).collect()
    if not meta:
        raise ValueError(f"no metadata in export {dest}")
    data = sorted((r for r in meta if r["role"] == "data"), key=lambda r: r["position"])
    parts = sorted((r for r in meta if r["role"] == "partition"), key=lambda r: r["position"])
    fields = [T.StructField(r["name"], T._parse_datatype_string(r["type"])) for r in data + parts]
    info = ExportInfo(dest.rstrip("/"), meta[0]["format"], meta[0]["compression"], tuple(r["name"] for r in parts))
    return info, T.StructType(fields), [r["name"] for r in data + parts]


def read_export(spark: SparkSession, dest: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read an export using only its manifest and metadata; partition columns come from folder names."""
    info, schema, names = _describe(spark, dest)
    urls = [_file_path(r["url"]) for r in read_manifest(spark, dest).filter(F.col("rows") > 0).select("url").collect()]
    if not urls:
        df = spark.createDataFrame([], schema)
    else:
        df = _raw_reader(spark, info, schema, urls)
    return df.select(*(columns or names))


def preview(spark: SparkSession, dest: str, n: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in manifest order of files and line order within a file."""
    info, schema, names = _describe(spark, dest)
    # The manifest's row counts tell which leading files hold the first n rows; only those are read.
    urls, total = [], 0
    for r in read_manifest(spark, dest).filter(F.col("rows") > 0).toLocalIterator():
        if total >= n:
            break
        urls.append(r["url"])
        total += r["rows"]
    if not urls:
        return spark.createDataFrame([], schema).select(*(columns or names))
    order = F.array_position(F.array(*[F.lit(u) for u in urls]), F.col("_file_path"))
    df = _raw_reader(spark, info, schema, [_file_path(u) for u in urls], with_file=True).select(
        "*", order.alias("_file"), F.monotonically_increasing_id().alias("_pos")
    )
    return df.orderBy("_file", "_pos").limit(n).select(*(columns or names))


def metadata_columns(spark: SparkSession, dest: str) -> DataFrame:
    """Columns of the export's data files, in file order: ``position, name, type``."""
    return read_metadata(spark, dest).filter(F.col("role") == "data").select("position", "name", "type")
