"""Zone tables: declared-schema reads and overwrite-mode Parquet writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.schemas import RAW_SCHEMAS

# Names, codes and amounts take clearly less room than with Parquet's default codec.
COMPRESSION = "zstd"


def table_path(root: str, table: str) -> str:
    """Location of ``table`` in a path-based zone."""
    return f"{root.rstrip('/')}/{table}.parquet"


def is_catalog_database(spark: SparkSession, zone: str) -> bool:
    """True when ``zone`` names a database of the session catalog, False when it is a path.

    A plain name that is no database is an error: as a relative path, a mistyped name
    would silently start a new zone. Write ``./name`` for a relative path.
    """
    if "/" in zone or ":" in zone:
        return False
    if not spark.catalog.databaseExists(zone):
        raise ValueError(f"{zone!r} is neither a database of the catalog nor a path")
    return True


def read_table(spark: SparkSession, zone: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Read ``table`` from a zone: ``zone.table`` when the zone is a catalog database,
    otherwise the Parquet data at ``<zone>/<table>.parquet``.

    Rows come back as stored: repeated rows kept, nothing cast, trimmed or filtered.
    With ``schema`` the Parquet read uses the declared schema instead of the footer.
    """
    if is_catalog_database(spark, zone):
        return spark.read.table(f"{zone}.{table}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(zone, table))


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a raw hospital table with its declared schema (never inferred)."""
    return read_table(spark, root, table, RAW_SCHEMAS[table])


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with the rows of ``df``.

    Overwrite mode swaps the whole folder content, so readers never see rows from
    earlier writes; a job stopped part way is repaired by running it again.
    """
    # Static: with the dynamic mode, partitions that the new rows lack would stay.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, zone: str, table: str, bucket_by: str | None = None,
                buckets: int | None = None) -> None:
    """Replace ``table`` in a zone.

    In a catalog database the table is saved there; with ``bucket_by`` it is
    bucketed (and sorted) on that column into ``buckets`` buckets, so later
    joins and aggregations on the column between tables with the same bucket
    count read co-located files instead of shuffling. In a path zone the table
    is plain Parquet at ``<zone>/<table>.parquet``.
    """
    if not is_catalog_database(df.sparkSession, zone):
        write_parquet(df, table_path(zone, table))
        return
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if bucket_by:  # dealt out as the buckets are, so that each bucket is one file
        df = df.repartition(n, bucket_by)
    writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if bucket_by:
        writer = writer.bucketBy(n, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(f"{zone}.{table}")


def _folder(spark: SparkSession, zone: str) -> str:
    """The fully qualified folder of a zone, without "." and ".." steps or doubled slashes."""
    location = spark.catalog.getDatabase(zone).locationUri if is_catalog_database(spark, zone) else zone
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = system.makeQualified(path).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}/"


def distinct_locations(spark: SparkSession, **zones: str) -> None:
    """Refuse zones of which one is, holds or lies in another, however they are spelled,
    so that no job overwrites its own input."""
    seen: dict[str, str] = {}
    for name, zone in zones.items():
        folder = _folder(spark, zone)
        for other, earlier in seen.items():
            if folder.startswith(earlier) or earlier.startswith(folder):
                raise ValueError(f"{name} location {zone} overlaps the {other} location")
        seen[name] = folder


def can_move_files(spark: SparkSession, folder: str, zone: str) -> bool:
    """True when ``zone`` is a path on the file system of ``folder``."""
    return not is_catalog_database(spark, zone) and (
        _folder(spark, folder).split("/")[:3] == _folder(spark, zone).split("/")[:3])


def move_files(spark: SparkSession, source: str, zone: str, table: str) -> None:
    """Move the data files that Spark wrote to ``source`` into ``table`` of a path zone, beside those it has.

    A move that stopped part way is completed by moving again.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = table_path(zone, table)
    for file in system.listStatus(path(source)):
        name = file.getPath().getName()
        if not name.startswith(("_", ".")) and not system.rename(file.getPath(), path(target, name)):
            raise OSError(f"{file.getPath()} could not be moved to {target}")
    spark.catalog.refreshByPath(target)
