"""CSV output that Spark and other tools can read back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults escape with a backslash, trim values and truncate timestamps to milliseconds.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Files with quoted newlines are not splittable on read, so cap the number of rows per file.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Nulls and empty strings become empty fields."""
    df.write.options(**_DIALECT, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` with the given schema."""
    return spark.read.schema(schema).options(**_DIALECT, multiLine=True).csv(folder)
