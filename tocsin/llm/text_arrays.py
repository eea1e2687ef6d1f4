"""Small helpers shared by the operators that read text in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tocsin.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Every text as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def few_rows_at_once(documents: DataFrame, most: int = 1000) -> None:
    """Hand Python workers at most so many rows at a time from now on: texts are
    long, and the session's usual batch of them takes several copies of memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = documents.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= most:
        conf.set(setting, str(most))
