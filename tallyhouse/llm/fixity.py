"""Audit replicas of a WARC collection using Merkle trees.

A replica's leaves are the SHA-256 digests of its stored records. They are hashed in order and
rolled up into 256 KiB and 16 MiB offset ranges, then files, then two levels of file name hash
buckets, and finally a single root. Node ids depend only on position, so they are comparable across
replicas. The audit compares the roots and descends only into mismatched nodes.

Trees can be persisted, so that each site hashes only its own replica, or so that a replica can be
compared with an earlier snapshot of itself.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df, union_all
from tallyhouse.llm.tables import materialize
from tallyhouse.llm.warc import read_warc
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import new_scratch_path

RANGE_BYTES = (256 << 10, 16 << 20)
# Maximum mismatched nodes to push down as an IN filter, so the next level's scan skips row groups.
NAMED_NODES = 1000
_BUCKET_DIGITS = (4, 2, 0)
_MANIFEST_FILE = "trees.json"


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for a set of replicas, stored as one table per level from leaves to roots."""

    replicas: list[str]
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """Return each ``replica`` and its hex ``root`` digest, null if the replica is empty."""
        roots_df = self.levels[-1].select(
            "replica", F.lower(F.hex("digest")).alias("root")
        )
        replica_rows = [{"replica": name} for name in self.replicas]
        return create_literal_df(
            roots_df.sparkSession, replica_rows, "replica string"
        ).join(roots_df, "replica", "left")


def build_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: Sequence[int] = RANGE_BYTES,
    *,
    keep_in: str | None = None,
) -> MerkleTrees:
    """Build a Merkle tree from each replica's folder. Each range size must divide the next.

    ``keep_in`` is a new folder in which to persist the trees for :func:`load_trees`.
    """
    if any(larger % smaller for smaller, larger in zip(range_bytes, range_bytes[1:])):
        raise ValueError("each range size must divide the next")
    file = F.col("file")
    range_keys = [
        F.concat_ws("@", file, F.expr(f"offset div {size}")) for size in range_bytes
    ]
    bucket_keys = [
        F.substring(F.sha2(file, 256), 1, digits) for digits in _BUCKET_DIGITS
    ]
    parent_keys = [*range_keys, file, *bucket_keys, F.lit("")]
    records = union_all(
        read_warc(spark, folder, with_blocks=False).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    )
    leaves = records.drop("block").withColumn(
        "node", F.format_string("%020d", "offset")
    )
    output_dir = Folder(spark, keep_in or new_scratch_path(spark, "trees"))
    levels = [
        materialize(leaves.withColumn("parent", parent_keys[0]), output_dir / "level-0")
    ]
    for height, parent_key in enumerate(parent_keys[1:], 1):
        nodes = _hash_children(levels[-1]).withColumn("parent", parent_key)
        levels.append(
            materialize(
                nodes.sortWithinPartitions("parent"), output_dir / f"level-{height}"
            )
        )
    shape = {"range_bytes": list(range_bytes), "levels": len(levels)}
    output_dir.write_text(
        _MANIFEST_FILE, json.dumps({"replicas": list(replicas), "shape": shape})
    )
    return MerkleTrees(list(replicas), levels)


def load_trees(spark: SparkSession, first: str, *others: str) -> MerkleTrees:
    """Load and combine persisted trees for an audit, without reading the replicas themselves."""
    folders = [Folder(spark, folder) for folder in (first, *others)]
    manifests = [json.loads(folder.read_text(_MANIFEST_FILE)) for folder in folders]
    replicas = [name for manifest in manifests for name in manifest["replicas"]]
    shape = manifests[0]["shape"]
    if any(manifest["shape"] != shape for manifest in manifests):
        raise ValueError("only trees with the same range sizes can be compared")
    if len(set(replicas)) < len(replicas):
        raise ValueError("each replica needs a name of its own")
    levels = [
        spark.read.parquet(*(folder / f"level-{height}" for folder in folders))
        for height in range(shape["levels"])
    ]
    return MerkleTrees(replicas, levels)


def find_suspect_records(trees: MerkleTrees) -> DataFrame:
    """Return the leaf records in the smallest offset ranges that differ between replicas."""
    leaves, *inner_levels = trees.levels
    nodes = inner_levels.pop()
    for level in reversed([leaves, *inner_levels]):
        node_stats = nodes.groupBy(F.col("node").alias("parent")).agg(
            F.count("*").alias("holders"),
            (F.min("digest") != F.max("digest")).alias("differs"),
        )
        mismatches = node_stats.filter(
            F.col("differs") | (F.col("holders") < len(trees.replicas))
        )
        mismatched_ids = [row.parent for row in mismatches.head(NAMED_NODES + 1)]
        if not mismatched_ids:
            return leaves.limit(0)
        if len(mismatched_ids) <= NAMED_NODES:
            nodes = level.filter(F.col("parent").isin(mismatched_ids))
        else:
            frontier = Lookup(mismatches.drop("differs"), ["parent"], "holders")
            nodes = (
                frontier.attach(level)
                .filter("holders IS NOT NULL")
                .select(level.columns)
            )
    return nodes


def audit_replicas(trees: MerkleTrees) -> DataFrame:
    """Report differences between replicas, with a ``finding`` for each affected ``replica``.

    * ``unreadable``: the ``length`` bytes at ``offset`` of ``file`` contain no valid record.
    * ``missing``: the record is not in this replica's file; the location refers to ``repair_from``.
    * ``altered``: the record is valid, but its bytes do not match a majority of its copies.
    * ``moved``: its bytes match the majority, but its offset does not.

    If there is no majority, every copy is reported. Otherwise ``repair_from`` names a replica with
    the majority's bytes. Records that share an id within a file are matched in offset order.
    Identical replicas, including empty ones, produce no rows; corruption common to all replicas is
    only visible through ``read_warc``.
    """
    suspects = materialize(find_suspect_records(trees))
    unreadable = suspects.filter("NOT intact").select(
        "replica", F.lit("unreadable").alias("finding"), "file", "offset", "length"
    )
    return union_all(
        [_compare_copies(suspects.filter("intact"), trees.replicas), unreadable]
    )


def _hash_children(level: DataFrame) -> DataFrame:
    children = F.array_sort(F.collect_list(F.struct("node", "digest")))
    # Domain separation: the prefix byte keeps node digests distinct from record digests.
    digest = F.unhex(F.sha2(F.concat(F.lit("\1"), F.to_json(children)), 256))
    parents = level.groupBy("replica", "parent").agg(
        digest.alias("digest"),
        F.min("file").alias("file"),
        F.min("offset").alias("offset"),
    )
    return parents.withColumnRenamed("parent", "node")


def _compare_copies(records: DataFrame, replicas: list[str]) -> DataFrame:
    occurrence_window = Window.partitionBy("file", "record_id", "replica").orderBy(
        "offset"
    )
    copies = F.array_sort(
        F.collect_list(F.struct("replica", "offset", "length", "digest"))
    )
    matched = (
        records.repartition("file", "record_id")
        .withColumn("nth", F.row_number().over(occurrence_window))
        .groupBy("file", "record_id", "nth")
        .agg(copies.alias("copies"), F.min("target_uri").alias("target_uri"))
    )
    replica_copy = F.get(
        F.filter("copies", lambda copy: copy["replica"] == F.col("replica")), 0
    )
    majority_copy = _majority_copy("digest")
    finding = (
        F.when(replica_copy.isNull(), "missing")
        .when(~replica_copy["digest"].eqNullSafe(majority_copy["digest"]), "altered")
        .when(
            ~replica_copy["offset"].eqNullSafe(_majority_copy("offset")["offset"]),
            "moved",
        )
    )
    location = F.coalesce(replica_copy, majority_copy, F.col("copies")[0])
    findings = matched.withColumn("replica", F.explode(F.lit(replicas))).select(
        "replica",
        finding.alias("finding"),
        "file",
        location["offset"].alias("offset"),
        location["length"].alias("length"),
        "record_id",
        "target_uri",
        majority_copy["replica"].alias("repair_from"),
    )
    return findings.filter("finding IS NOT NULL")


def _majority_copy(field: str) -> Column:
    """Return the first copy whose ``field`` value has a strict majority, or null if none does."""

    def is_majority(copy: Column) -> Column:
        matching_copies = F.filter("copies", lambda other: other[field] == copy[field])
        return 2 * F.size(matching_copies) > F.size("copies")

    return F.get(F.filter("copies", is_majority), 0)
