"""CSV landing files: written with a header, read back with an explicit schema.

The options are chosen so that a write followed by a read returns the same rows:
quotes are doubled rather than backslash-escaped, padding spaces are kept,
instants keep microseconds and their zone, NaN stays NaN, and an empty string
is quoted so that it stays distinct from NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.session import new_token

ROWS_PER_FILE = 1_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text that reads as NULL. Writing leaves NULL fields empty and quotes empty
# strings (""); a NUL character never occurs in the data, so on read only an
# unquoted empty field is NULL and "" stays an empty string.
NULL_MARK = "\u0000"


def replace_folder(spark: SparkSession, written: str, folder: str) -> None:
    """Give the complete output ``written`` the name ``folder``.

    What had that name before is kept under ``<folder>.replaced-<token>`` for a
    retention job to remove, since this package deletes nothing that another run made.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    target = path_of(folder)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and not files.rename(target, path_of(f"{folder}.replaced-{new_token()}")):
        raise OSError(f"cannot move the earlier output {folder} aside")
    if not files.rename(path_of(written), target):
        raise OSError(f"cannot rename {written} to {folder}")


def write_csv(df: DataFrame, folder: str, *, encoding: str = "UTF-8") -> str:
    """Write ``df`` as CSV files with a header, replacing what ``folder`` held; returns ``folder``.

    Any reader of ``folder`` sees exactly the last write. The rows are written next to it
    first and take its name when they are complete, so a failed write changes nothing
    and ``df`` may itself be read from ``folder``. Parts hold a bounded number of rows,
    since a file with quoted newlines is read by one task.
    """
    folder = folder.rstrip("/")
    written = f"{folder}.writing-{new_token()}"
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("emptyValue", '""')
        .csv(written)
    )
    replace_folder(df.sparkSession, written, folder)
    return folder


def has_quoted_newlines(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV at ``path`` spans lines: then, and only then, a line has an odd number of quotes.

    The lines are read in splits, and reading stops at the first one found.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    encoding: str = "UTF-8",
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder with a header and an explicit schema.

    A row that does not fit the schema fails the read (FAILFAST). ``encoding``
    accepts any Java charset name such as 'ISO-8859-1'. Large files are split over
    tasks unless a field spans lines, which is looked up first; ``multi_line`` says so
    without looking. Files of one column, where an empty line is a row, and those in
    encodings of several bytes per character other than UTF-8 are never split.
    """
    if multi_line is None:
        splittable = len(schema) > 1 and not encoding.upper().startswith(("UTF-16", "UTF-32"))
        multi_line = not splittable or has_quoted_newlines(spark, path)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table: str,
    *,
    encoding: str = "UTF-8",
    multi_line: bool | None = None,
    warehouse=None,
) -> DataFrame:
    """Load a landed CSV into raw table ``table`` and return the stored table.

    ``warehouse`` is a ``stockyard.sources.catalog.Warehouse``; without one a
    warehouse on the shared folder with the default namespace is used.
    """
    from stockyard.sources.catalog import Warehouse

    wh = warehouse or Warehouse(spark)
    wh.ensure_namespace()
    return wh.replace(table, read_csv(spark, path, schema, encoding=encoding, multi_line=multi_line))
