"""File sources and sinks.

Sinks overwrite their target folder and return the folder read back, so a
caller can check the round trip. Output stays parallel (one file per task);
nothing is funnelled through a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    empty_text_as_empty: bool = True,
) -> DataFrame:
    """Read headed CSV; types are inferred unless a schema is given.

    An empty text field reads as '' rather than NULL (empty numeric fields
    stay NULL). Inference costs an extra pass over the data, so large inputs
    should pass ``schema``.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if empty_text_as_empty:
        cols = _string_columns(df)
        if cols:
            df = df.na.fill("", subset=cols)
    return df


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table, vectors included."""
    return spark.read.parquet(path)


def _vectors_as_text(df: DataFrame) -> DataFrame:
    vec_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, VectorUDT)]
    return df.withColumns({c: F.col(c).cast("string") for c in vec_cols}) if vec_cols else df


def csv_sink(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with headed CSV; vector columns are written as text.

    Returns the folder read back with the header and the written schema.
    """
    out = _vectors_as_text(df)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return out.sparkSession.read.option("header", True).schema(out.schema).csv(path)


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with Parquet and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def joined_line(cols: Sequence[str], sep: str = ", ") -> F.Column:
    """One text line: the values as text joined by ``sep``; NULL written 'null'."""
    return F.array_join(F.array(*[F.col(c).cast("string") for c in cols]), sep, "null")


def text_sink(df: DataFrame, path: str, cols: Sequence[str] | None = None, sep: str = ", ") -> DataFrame:
    """Overwrite ``path`` with headerless text, one line per row."""
    cols = list(cols or df.columns)
    df.select(joined_line(cols, sep).alias("value")).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``; any other trouble is an error."""
    try:
        spark.read.schema("value string").text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def persisted_lookup(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Load the table saved at ``path``; build and save it when there is none.

    A completely saved table is never overwritten, even if the data it was
    built from has changed since. A folder that a failed run left without its
    success marker is written anew.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
