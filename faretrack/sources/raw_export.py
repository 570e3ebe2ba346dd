"""The raw ride export as headed CSV files, the form in which it is delivered."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrack import schemas

# Fields that mean "no value" in the export.
CSV_NULL_WORDS = ("", "NA", "null", "NaN", "nan", "N/A", "NULL")
# Quotes inside a quoted field are doubled; a backslash is an ordinary character.
_FORMAT = {"header": True, "quote": '"', "escape": '"', "maxCharsPerColumn": -1}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of headed CSV files as text columns, named by the header.

    Files are read in splits by many tasks, line by line. Only files with a line break inside
    a field are read as a whole, one task each. They are found by a line with an odd number of
    quotes, which no whole record has.
    """
    text = T.StructType([T.StructField(name, T.StringType())
                         for name in spark.read.options(**_FORMAT).csv(path).columns])
    file = F.col("_metadata.file_path")
    is_open = F.regexp_count("value", F.lit('"')) % 2 == 1
    broken = [row[0] for row in spark.read.text(path).where(is_open).select(file).distinct().collect()]
    lines = spark.read.options(**_FORMAT).schema(text).csv(path)
    if not broken:
        return lines
    whole = spark.read.options(**_FORMAT, multiLine=True).schema(text).csv([unquote(name) for name in broken])
    return lines.where(~file.isin(broken)).unionByName(whole)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The columns of a CSV export that cleaning needs, found by their names in the header.

    A field that is empty or a word for "no value" becomes null; other text stays as it is.
    A missing file, or one without a required column, fails the job.
    """
    records = read_records(spark, path)
    missing = [name for name in schemas.RAW_HISTORY.names if name not in records.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return records.select(*[
        F.when(~F.col(field.name).isin(*CSV_NULL_WORDS), F.col(field.name)).try_cast(field.dataType).alias(field.name)
        for field in schemas.RAW_HISTORY.fields])
