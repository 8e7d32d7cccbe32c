"""Header CSV export that reads back to the same rows.

Spark's CSV reader turns a field equal to the null marker into null, so nulls are
written as a Unicode noncharacter, which text never holds, and empty strings as a
quoted ``""``. Spaces around text, quotes and line breaks come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARK = "\uFDD0"
_AS_WRITTEN = {"header": True, "encoding": "UTF-8", "nullValue": NULL_MARK, "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with a header CSV folder (UTF-8, empty strings quoted)."""
    df.write.mode("overwrite").options(**_AS_WRITTEN).option("emptyValue", '""').csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` with its schema."""
    return spark.read.schema(schema).options(**_AS_WRITTEN).option("multiLine", True).csv(path)
