"""Exact deduplication of texts by Grace hash partitioning.

Texts are equal when identical after lower-casing A-Z. Records are dealt to
buckets by the hash of their text; Spark's shuffle files are the spill files.
Each bucket streams through an open-addressing table that compares complete
texts. A text that finds the table full leaves the bucket unsettled, with all
its copies, and is dealt again by another hash to more buckets, until none is
left. Copies meet a table of the same kind before the shuffle, so a text that
makes up a third of the corpus travels about once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocsin.llm.text_arrays import few_rows_at_once, utf8_texts
from tocsin.session import fresh_folder

#: Bytes of text that one bucket's table holds.
TABLE_BYTES = 128 << 20
#: Bytes of text held by the table that folds copies before the shuffle.
FOLD_BYTES = 32 << 20

_ADDED = ["text_sha256", "group_size", "settled"]


class ContentTable:
    """Open-addressing hash table from complete texts to 0, 1, 2, ...; it takes
    no new text once the texts held exceed ``most_bytes``."""

    def __init__(self, most_bytes: int):
        self.room = most_bytes
        self.texts: list[bytes] = []
        self.hashes: list[int] = []
        self.slots = [-1] * 1024

    def place(self, text: bytes) -> int:
        """The text's number, or -1 if it is new and the table is full."""
        h = xxhash.xxh3_64_intdigest(text)
        mask = len(self.slots) - 1
        at = h & mask
        while (k := self.slots[at]) >= 0:
            if self.hashes[k] == h and self.texts[k] == text:
                return k
            at = (at + 1) & mask
        if self.room < 0:
            return -1
        self.room -= len(text)
        self.slots[at] = k = len(self.texts)
        self.texts.append(text)
        self.hashes.append(h)
        if 2 * k > mask:
            self._grow()
        return k

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for k, h in enumerate(self.hashes):
            at = h & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = k


def _fold(batches: Iterable[pa.RecordBatch], most_bytes: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """One row per text of the stream, the one with the largest doc_id, and how
    many rows it stands for; rows of texts that found the table full pass on
    unsettled. Settled rows keep their columns only if ``whole``."""
    table = ContentTable(most_bytes)
    best: list[dict] = []
    schema = None
    for batch in batches:
        if schema is None:
            own = [f for f in batch.schema if f.name not in _ADDED]
            schema = pa.schema([*own, *zip(_ADDED, (pa.string(), pa.int64(), pa.bool_()))])
        read = [f.name for f in own] if whole else ["doc_id"]
        ids = batch.column("doc_id").to_pylist()
        sizes = batch.column("group_size").to_pylist() if "group_size" in batch.schema.names else [1] * len(ids)
        passed = []
        for i, text in enumerate(utf8_texts(batch.column("text"))):
            text = text.lower()  # of bytes: A-Z only
            k = table.place(text)
            if k < 0:
                row = {f.name: batch.column(f.name)[i].as_py() for f in own}
                digest = hashlib.sha256(text).hexdigest()
                passed.append(row | {"text_sha256": digest, "group_size": sizes[i], "settled": False})
                continue
            if k == len(best):
                best.append({"doc_id": None, "group_size": 0})
            size = best[k]["group_size"] + sizes[i]
            if size == sizes[i] or ids[i] is not None and (best[k]["doc_id"] is None or ids[i] > best[k]["doc_id"]):
                best[k] = {name: batch.column(name)[i].as_py() for name in read}
            best[k]["group_size"] = size
        if passed:
            yield pa.RecordBatch.from_pylist(passed, schema)
    for start in range(0, len(best), 500):
        rows = [
            row | {"text_sha256": hashlib.sha256(text).hexdigest(), "settled": True}
            for row, text in zip(best[start : start + 500], table.texts[start : start + 500])
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def distinct_texts(
    documents: DataFrame, whole: bool = True, table_bytes: int = TABLE_BYTES, fold_bytes: int = FOLD_BYTES
) -> DataFrame:
    """One row per different text: its row with the largest doc_id, with
    ``text_sha256`` (of the lower-cased text) and ``group_size``.

    A null text counts as empty, a null doc_id as the smallest; of rows that
    tie in both, any one stays. With ``whole`` all columns of ``documents`` are
    kept, else the text and other columns are null. Columns named like the
    added ones are replaced. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    few_rows_at_once(documents)
    documents = documents.drop(*_ADDED)
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in documents.schema]
        + [T.StructField("text_sha256", T.StringType()), T.StructField("group_size", T.LongType())]
        + [T.StructField("settled", T.BooleanType())]
    )

    def folded(rows: DataFrame, most_bytes: int, keep: bool) -> DataFrame:
        return rows.mapInArrow(lambda batches: _fold(batches, most_bytes, keep), schema)

    pending = folded(documents, fold_bytes, True)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settled: list[DataFrame] = []
    while not settled or not pending.isEmpty():
        level = len(settled)
        dealt = pending.repartition(buckets << level, F.xxhash64("text_sha256", F.lit(level)))
        path = fresh_folder(spark, "distinct-texts")
        folded(dealt, table_bytes, whole).write.parquet(path)
        done = spark.read.schema(schema).parquet(path)
        settled.append(done.filter("settled").drop("settled"))
        pending = done.filter("NOT settled")
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result


def duplicate_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``keep_id``, the largest doc_id
    with an equal text, ``group_size``, whether the row is ``kept`` and the
    text's ``text_sha256``. Exactly one row of each group is kept, also where a
    doc_id is repeated with the same text."""
    documents = documents.select("doc_id", "text")
    groups = distinct_texts(documents, whole=False).select(
        "text_sha256", F.col("doc_id").alias("keep_id"), "group_size"
    )

    def digests(batches):
        for batch in batches:
            sums = [hashlib.sha256(text.lower()).hexdigest() for text in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums, pa.string())], ["doc_id", "text_sha256"])

    rows = documents.mapInArrow(digests, "doc_id long, text_sha256 string")
    counted = rows.groupBy("doc_id", "text_sha256").agg(F.count("*").cast("int").alias("copies"))
    return counted.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        "text_sha256",
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )
