"""CSV exchange files: header row, minimal quoting, empty field for NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options shared by reader and writer so a written table reads back unchanged:
# quote only fields that need it, double inner quotes, keep surrounding blanks.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Replace the CSV folder at ``path`` with ``df``: NULL and empty text are both
    written as an empty field.

    Quoted fields may hold line breaks, so one task reads a whole file;
    ``rows_per_file`` keeps the files small enough for many tasks to share a table."""
    (df.write.mode("overwrite").options(**_CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file)
       .option("nullValue", "").option("emptyValue", "").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a declared schema; an empty field becomes NULL, other text is
    returned exactly, leading zeros and blanks included. A file whose header differs
    from the schema fails the read."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("mode", "FAILFAST").option("enforceSchema", "false").option("nullValue", "").option("emptyValue", "")
            .csv(path))
