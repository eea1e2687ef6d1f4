"""Fixity audit of WARC replicas with Merkle trees.

Every record is hashed where it is read. Leaves are ranges of a file's records
in order of their offsets, hashed over these records; each further level hashes
neighbouring ranges, up to a root per file. A range ends where the hash of a
record's identity says so, not at a fixed offset, so a longer, missing or added
record changes its own range and leaves all later ones alike. Replicas are
compared from the roots down, following only branches whose hashes differ, so
an audit of equal replicas ends at the roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.session import fresh_folder

#: What every record of WARC/1.0 and WARC/1.1 starts with, and what ends it.
VERSION, END = "WARC/1.", "\r\n\r\n"
#: Records of a leaf and branches of a node on average, as powers of two.
LEAF_BITS, FAN_BITS = 6, 4


def _written(table: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files under ``folder``: ``file`` (its name, without
    the random part of Spark's own), ``offset`` in uncompressed bytes,
    ``record_id`` (empty if it has none), ``length`` and ``digest`` of what
    follows ``WARC/1.``, and ``copy``: how many records of the file with the
    same id (or without one, and the same digest) come before it.

    Uncompressed files are read in splits. Only the numbers and hashes of a
    file's records meet in one task, to sum up offsets. Damage that destroys
    the line between two records makes them one. An empty folder has none.
    """
    file = F.regexp_replace(F.col("_metadata.file_name"), r"^(part-\d+)-[0-9a-f-]{36}", "$1")
    value = F.col("value").cast("binary")
    start = F.when(F.startswith(value, F.lit(VERSION.encode())), len(VERSION)).otherwise(0)  # a file's first record
    stop = F.octet_length(value) - F.when(F.endswith(value, F.lit(END.encode())), len(END)).otherwise(0)  # its last one
    rows = spark.read.option("lineSep", END + VERSION).option("recursiveFileLookup", "true").text(folder).select(
        file.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("turn"),
        (F.octet_length(value) + len(END + VERSION)).cast("long").alias("bytes"),
        F.regexp_extract("value", r"WARC-Record-ID: *(\S+)", 1).alias("record_id"),
        (stop - start).cast("long").alias("length"),
        F.sha2(F.substring(value, start + 1, stop - start), 256).alias("digest"),
    )
    in_order = Window.partitionBy("file").orderBy("split", "turn")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("bytes").over(before) - len(VERSION), F.lit(0)).alias("offset")
    alike = Window.partitionBy("file", "record_id", _known_by()).orderBy("split", "turn")
    copy = (F.row_number().over(alike) - 1).alias("copy")
    return _written(rows.select("file", offset, "length", "record_id", "digest", copy), "warc-records")


def _known_by() -> Column:
    """What tells records without an id apart."""
    return F.when(F.col("record_id") == "", F.col("digest")).otherwise("")


def _in_ranges(records: DataFrame, height: int) -> DataFrame:
    """Records with ``nodes``: the range that holds each one on every level,
    leaves first, named after the record that begins it. A file's first range
    and its root have an empty name."""
    identity = F.concat_ws(" ", "record_id", _known_by(), "copy")
    table = records.withColumn("identity", identity).withColumn("mark", F.xxhash64("identity"))
    so_far = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    nodes = []
    for level in range(height):
        begins = F.col("mark").bitwiseAND((1 << (LEAF_BITS + level * FAN_BITS)) - 1) == 0
        nodes.append(F.coalesce(F.last(F.when(begins, F.col("identity")), ignorenulls=True).over(so_far), F.lit("")))
    return _written(table.withColumn("nodes", F.array(*nodes, F.lit(""))).drop("mark"), "warc-ranges")


def _hashed() -> Column:
    """Hash of the parts' digests in order of their offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    return F.sha2(F.array_join(F.transform(parts, lambda x: x["digest"]), ""), 256).alias("digest")


def merkle_levels(ranges: DataFrame, height: int) -> list[DataFrame]:
    """Nodes ``(file, node, parent, offset, digest)`` of each level, leaves
    first; the last level is one root per file."""
    levels, below = [], ranges.withColumn("node", F.col("nodes")[0])
    for level in range(height + 1):
        above = F.slice("nodes", 2, height)
        nodes = below.groupBy("file", "node").agg(_hashed(), F.min("offset").alias("offset"), F.min_by(above, "offset").alias("nodes"))
        levels.append(_written(nodes.withColumn("parent", F.get("nodes", F.lit(0))), "merkle-nodes"))
        below = levels[-1].drop("node").withColumnRenamed("parent", "node")
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either side whose digest the other lacks under the same keys."""
    b = b.select(*keys, *[F.col(c).alias(f"other_{c}") for c in b.columns if c not in keys])
    return a.join(b, keys, "full").filter(~F.col("digest").eqNullSafe(F.col("other_digest")))


def locate_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the original, both given as by
    :func:`warc_records`: ``file``, ``offset`` and ``record_id`` (the
    original's, if it has the record), ``length`` and ``replica_length``, and
    ``damage``: ``changed``, ``missing`` or ``added``.

    Records match by file and id, so one that is longer or gone doesn't count
    against those after it. Repeated ids match in order. A changed record
    without an id is one missing and one added. Equal replicas, empty ones
    among them, give no rows; nor do records that only changed places.
    """
    sizes = original.groupBy("file").count().union(replica.groupBy("file").count())
    most = sizes.agg(F.max("count")).first()[0] or 1
    height = 1 + -(-max(int(most).bit_length() - LEAF_BITS, 0) // FAN_BITS)
    sides = [_in_ranges(records, height) for records in (original, replica)]
    trees = [merkle_levels(ranges, height) for ranges in sides]
    branches = _differing(*[tree[height].select("file", "node", "digest") for tree in trees], ["file", "node"]).select("file", "node")
    for level in range(height - 1, -1, -1):
        above = branches.withColumnRenamed("node", "parent")
        below = [tree[level].join(above, ["file", "parent"], "left_semi").select("file", "node", "digest") for tree in trees]
        branches = _written(_differing(*below, ["file", "node"]).select("file", "node"), "merkle-branches")
    records = [
        ranges.withColumn("node", F.col("nodes")[0]).join(branches, ["file", "node"], "left_semi").drop("node", "nodes")
        for ranges in sides
    ]
    damage = (
        F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    )
    return _differing(*records, ["file", "identity"]).select(
        "file",
        F.coalesce("offset", "other_offset").alias("offset"),
        F.coalesce("record_id", "other_record_id").alias("record_id"),
        "length",
        F.col("other_length").alias("replica_length"),
        damage.alias("damage"),
    )


def audit_replica(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """:func:`locate_damage` between two folders of WARC files."""
    return locate_damage(warc_records(spark, original), warc_records(spark, replica))
