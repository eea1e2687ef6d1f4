"""CSV comment exports, read in splits.

Comments hold line breaks, commas and doubled quotes, so a reader that starts in
the middle of a file can't tell a new record from the inside of a comment. The
number of quotes before that place can: it is odd inside a quoted field. A first
pass counts quotes per split, a second one puts lines together to records; the
few records that cross the end of a split are joined afterwards. The rows are the
same for any split size. Quotes may only stand in quoted fields, doubled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.labels import TOXICITY_COLUMNS
from tocsin.session import path_exists

_RECORDS = "fields array<string>, file string, block long, begins boolean, text string"


def _parsed(texts: pa.Array, width: int) -> pa.Array:
    """The fields of each record; blank lines are left out."""
    csv.field_size_limit(1 << 31)
    records = texts.to_pylist()
    rows = list(csv.reader(records))
    if len(rows) != len(records) or any(len(row) > width for row in rows):
        raise ValueError("a CSV record has more fields than the header, or quotes outside quoted fields")
    return pa.array([row + [""] * (width - len(row)) for row in rows if row], pa.list_(pa.string()))


def _lines_to_records(batches: Iterable[pa.RecordBatch], inside: set[tuple[str, int]], width: int) -> Iterator[pa.RecordBatch]:
    """Whole records of each split as ``fields``, parts of others as ``text``;
    ``begins`` tells a record's first part. Splits in ``inside`` begin within a
    quoted field."""
    names = ["fields", "file", "block", "begins", "text"]

    def whole(texts: pa.Array) -> pa.RecordBatch:
        fields = _parsed(texts, width)
        nulls = [pa.nulls(len(fields), kind) for kind in (pa.string(), pa.int64(), pa.bool_(), pa.string())]
        return pa.RecordBatch.from_arrays([fields, *nulls], names)

    def part(lines: pa.Array, begins: bool) -> pa.RecordBatch:
        text = "\n".join(lines.to_pylist())
        columns = [pa.array([None], pa.list_(pa.string())), [split[0]], [split[1]], [begins], [text]]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns], names)

    split: tuple[str, int] | None = None
    held, within, header = pa.array([], pa.string()), False, False
    for batch in batches:
        files = batch.column("file").dictionary_encode()
        place = np.stack([files.indices.to_numpy(), batch.column("block").to_numpy()])
        turns = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(turns, turns[1:]):
            here = files[start].as_py(), int(place[1, start])
            if here != split:
                if len(held):
                    yield part(held, begins=not within)
                split, held, within, header = here, held[:0], here in inside, here[1] == 0
            lines = pa.concat_arrays([held, batch.column("value").slice(start, stop - start)])
            quotes = pc.count_substring(lines, '"').to_numpy()
            after = within + np.cumsum(quotes)
            starts = np.flatnonzero((after - quotes) % 2 == 0)
            if within:
                starts = np.append(0, starts)
            held = lines[int(starts[-1]) :] if after[-1] % 2 else lines[:0]
            bounds = np.append(starts, [] if len(held) else len(lines)).astype(np.int32)
            if within and len(bounds) > 1:
                yield part(lines[: int(bounds[1])], begins=False)
                bounds, within = bounds[1:], False
            if header and len(bounds) > 1:
                bounds, header = bounds[1:], False
            if len(bounds) > 1:
                yield whole(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), lines), "\n"))
    if len(held):
        yield part(held, begins=not within)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """All records of a CSV file, or of a folder of them, as strings.

    Every file starts with the same header, on one line. An empty field, quoted
    or not, is null; so are fields missing at the end of a record. A record with
    too many fields fails, and a missing path raises ``FileNotFoundError``.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"export not found: {path}")
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    first = lines.filter("block = 0").select("value").first()
    columns = next(csv.reader([first.value.removeprefix("\ufeff")])) if first else []

    odd = (F.sum(F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))) % 2).alias("odd")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(odd).withColumn("before", F.sum("odd").over(before))
    inside = {(row.file, row.block) for row in splits.filter("before % 2 = 1").collect()}  # at most one row per split

    records = lines.mapInArrow(lambda batches: _lines_to_records(batches, inside, len(columns)), _RECORDS)
    fields = records.filter("fields is not null").select("fields")
    if inside:
        number = F.sum(F.col("begins").cast("long")).over(Window.partitionBy("file").orderBy("block", "begins"))
        parts = records.filter("fields is null").withColumn("number", number).groupBy("file", "number")
        joined = parts.agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("parts"))
        crossing = joined.select(F.array_join("parts.text", "\n").alias("text"))

        def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([_parsed(batch.column("text"), len(columns))], ["fields"])

        fields = fields.unionByName(crossing.mapInArrow(parsed, "fields array<string>"))
    return fields.select(*[F.nullif(F.col("fields")[i], F.lit("")).alias(name) for i, name in enumerate(columns)])


def read_labelled_csv(spark: SparkSession, path: str, null_tokens: Iterable[str] = ()) -> DataFrame:
    """A labelled export with ``comment_text`` and the label columns it has, these
    as ``int``; other columns (such as an id) are strings."""
    df = read_csv_export(spark, path)
    labels = {c: F.col(c).try_cast("double").cast("int") for c in df.columns if c in TOXICITY_COLUMNS}
    return _apply_null_tokens(df.withColumns(labels), null_tokens)


def read_unlabelled_csv(spark: SparkSession, path: str, null_tokens: Iterable[str] = ()) -> DataFrame:
    """An unlabelled export; every column is a string."""
    return _apply_null_tokens(read_csv_export(spark, path), null_tokens)


def _apply_null_tokens(df: DataFrame, null_tokens: Iterable[str]) -> DataFrame:
    tokens = list(null_tokens)
    if not tokens or "comment_text" not in df.columns:
        return df
    return df.withColumn("comment_text", F.when(~F.col("comment_text").isin(tokens), F.col("comment_text")))
