"""Read and write CSV files with lossless round trips."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, where only the quote character is special; by default the parser also drops a NUL
# next to a quote. The fixed line separator keeps CRLF inside a value from being normalised.
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a new folder of CSV files, each sorted by `order`. Nulls become empty fields and empty strings `""`."""
    df.sortWithinPartitions(*order).write.options(**_CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on a malformed record."""
    # The parser reports an empty field as `nullValue`, and Spark then converts all matching strings to null.
    # A random sentinel that cannot collide with the data keeps empty strings distinct from nulls.
    sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_FORMAT, multiLine=True, nullValue=sentinel, mode="FAILFAST"
    )
    return reader.csv(path)
