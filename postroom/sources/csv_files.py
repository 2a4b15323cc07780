"""Spreadsheet-compatible CSV I/O: a header row, doubled quotes and empty fields for nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's defaults would trim values, escape with backslashes and write '' as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write CSV files to a new folder, preserving row order across files sorted by name.

    `single_file` writes all rows in one task, so use it only for small reports.
    """
    if single_file:
        indexed = df.withColumn("_position", F.monotonically_increasing_id())
        df = indexed.repartition(1).sortWithinPartitions("_position").drop("_position")
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files by column position. Empty fields are '' in string columns, otherwise null."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .csv(folder, schema)
        .fillna("")
    )


def read_database_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a database CSV dump by position. Empty fields are null and `""` is an empty string."""
    options = {"multiLine": True, "nullValue": "\0", "mode": "FAILFAST"}
    return spark.read.options(**_CSV_OPTIONS, **options).csv(path, schema)
