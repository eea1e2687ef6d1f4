"""Token archives: the ids of a corpus in document order, range-coded.

An archive is a Parquet table of segments. A segment holds whole documents,
their ids in one coded value (see ``range_coder``) and its place in its shard;
shards follow each other in ascending doc_id. Segments decode independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.llm.range_coder import decode_ids, encode_ids
from tocsin.llm.text_arrays import few_rows_at_once
from tocsin.llm.tokens import encoder

#: Ids from which on a segment is closed.
SEGMENT = 8 << 20

SEGMENTS = (
    "shard int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"
)


def write_token_archive(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, segment: int = SEGMENT
) -> None:
    """Write the ids of all ``documents(doc_id, text)`` to a new archive.

    Each document is its text's ids by the tokenizer (the content of its file;
    a null text is empty) and ``end_id``. Null ids come first; rows that share
    an id are ordered by text.
    """

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, end_id)
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(held)
            columns = {
                "shard": pa.array([shard], pa.int32()),
                "first_token": [first],
                "n_tokens": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
                "data": pa.array([encode_ids(ids)], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, lengths = words.encode(part.column("text"))
                held.append(ids)
                counts.append(lengths)
                doc_ids += part.column("doc_id").to_pylist()
                if (size := sum(map(len, held))) >= segment:
                    yield closed()
                    first += size
                    doc_ids, held, counts = [], [], []
        words.trim()
        if doc_ids:
            yield closed()

    few_rows_at_once(documents)
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(coded, SEGMENTS).write.parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` as little-endian unsigned 32-bit numbers. Damaged
    segments fail."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row per shard
    shards = (
        segments.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    )

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["data"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                first = row["shard_start"] + row["first_token"]
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][part], pa.int64()),
                            pa.array(first + starts[part], pa.int64()),
                            pa.array([ids[4 * a : 4 * b] for a, b in zip(starts[part], ends[part])], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    # one row per task that wrote the archive, so small enough for every executor
    return segments.join(F.broadcast(shards), "shard").mapInArrow(decoded, "doc_id long, start long, ids binary")
