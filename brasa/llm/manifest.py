"""A Merkle manifest of a dataset, with a proof for every row.

Each group's row digests, in order, are hashed in runs of 16 until one digest is left; the groups'
digests are hashed the same way into one root. A row's proof is what its digest is hashed with on
the way up, so anyone who knows the root can check a single row.

Proofs come from pointer jumping: each node starts with the segment that leads to its parent, and
joining the nodes with themselves doubles the distance and appends the other node's segments. All
rows of a run share the way up from there, so only runs take part, a sixteenth of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.keys import ordered_key
from brasa.session import materialize, read_table

RUN = 16
_DIGEST_BYTES = 32
# A node's number holds its level in the lowest bits; nodes above the groups count downwards from -1.
_LEVELS = 32


def record_digest(*columns: Column) -> Column:
    """SHA-256 (hexadecimal) of the values, each written with its length, so that no two rows are alike."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the row upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: _text(F.concat(s["before"], s["after"]))), ""), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; another than the manifest's if the row was altered."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(_text(s["before"]), below, _text(s["after"])), 256))


def _number(tree: Column | None, place: Column, level: int) -> Column:
    """A node's number: `tree` is the group's first place in the whole order, None above the groups."""
    return -(place * _LEVELS + level) - 1 if tree is None else (tree + place) * _LEVELS + level


def _parents(runs: DataFrame, above: bool, level: int) -> DataFrame:
    """Nodes made of `members`, each run's (place, id, digest) in order."""
    digests = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    return runs.select("tree", "size", "place", F.transform("members", lambda m: m["id"]).alias("members"),
                       _number(None if above else F.col("tree"), F.col("place"), level).alias("id"),
                       F.sha2(digests, 256).alias("digest"), F.unhex(digests).alias("children"), F.lit(above).alias("above"))


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Every `RUN` consecutive nodes of a tree as one row; `size` is how many there are now."""
    members = F.sort_array(F.collect_list(F.struct("place", "id", "digest", *carried)))
    return nodes.groupBy("tree", F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("place") / RUN).alias("place")).agg(
        members.alias("members"))


def _grow(nodes: DataFrame, above: bool, level: int) -> list[DataFrame]:
    """The stored levels over `nodes`, until every tree has a single one."""
    levels = []
    while True:
        nodes = materialize(_parents(_runs(nodes.where("size > 1")), above, level), "manifest")
        if nodes.isEmpty():
            return levels
        levels.append(nodes)
        level += 1


def _ways_up(levels: list[DataFrame]) -> DataFrame | None:
    """(id, path) of each node below the root: the segments from it to the root."""
    ways = None
    for nodes in levels:
        segment = F.array(F.struct("children", F.col("at"), "above"))
        ways_here = nodes.select("id", "children", "above", F.posexplode("members").alias("at", "member")).select(
            F.col("member").alias("id"), F.col("id").alias("up"), segment.alias("path"))
        ways = ways_here if ways is None else ways.unionByName(ways_here)
    distance = 1
    while ways is not None and distance < len(levels):
        ways = materialize(ways, "manifest") if distance == 1 else ways
        # Nodes that are `distance` or more levels up; the more lead to one of them, the fewer they are.
        upper = ways.where((F.col("id") < 0) | (F.col("id") % _LEVELS > distance)).select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        ways = materialize(ways.join(upper, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"),
            F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more")).alias("path")), "manifest")
        distance *= 2
    return ways


def dataset_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """`rows` with `subroot` (their group's digest), `root` and `proof`.

    `digest` holds each row's SHA-256 as lowercase hexadecimal text. Rows follow `order` within their
    group, equal ones by digest; groups follow their names, null first. A proof is an array of
    (before, after), the digests beside the row's own or its ancestor's at each level. Columns
    named like results are replaced. An empty table gives an empty result. The rows are stored
    once on the way, so leave out wide columns.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    plain = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("grp"), F.col(digest).alias("digest"),
                        *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    numbered = ordered_key(plain, ["grp", *[f"order_{i}" for i in range(len(order))], "digest"], "key")
    groups = materialize(numbered.groupBy("grp").agg(F.min("key").alias("tree"), F.count("*").alias("size")), "manifest")
    leaves = numbered.join(groups.withColumnRenamed("grp", "name"), F.col("grp").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("key") - F.col("tree")).alias("place"), (F.col("key") * _LEVELS).alias("id"), "digest", "row")
    runs = materialize(_runs(leaves, "row"), "manifest")
    # A row that is alone in its group is that group's root as it is.
    alone = (F.col("size") == 1) & (F.col("place") == 0) & (F.size("members") == 1)
    first = materialize(_parents(runs.where(~alone), False, 1), "manifest")
    levels = [first, *_grow(first, False, 2)]
    tops = runs.where(alone).select("tree", F.col("members")[0]["id"].alias("id"), F.col("members")[0]["digest"].alias("digest"))
    for nodes in levels:
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "id", "digest"))
    tops = materialize(ordered_key(tops, ["tree"], "place"), "manifest")
    count = tops.count()
    over = _grow(tops.select(F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"),
                             (F.col("place") - 1).alias("place"), "id", "digest"), True, 1)
    root = (over[-1] if over else tops).select("digest").first()
    ways = _ways_up([*levels[1:], *over])
    at_run = runs.withColumn("id", F.when(alone, F.col("members")[0]["id"]).otherwise(_number(F.col("tree"), F.col("place"), 1)))
    if ways is None:
        at_run = at_run.withColumn("path", F.lit(None).cast("array<struct<children: binary, at: int, above: boolean>>"))
    else:
        at_run = at_run.join(ways.select("id", "path"), "id", "left")

    def beside(children: Column, at: Column) -> Column:
        return F.struct(F.substring(children, F.lit(1), at * _DIGEST_BYTES).alias("before"),
                        F.substring(children, (at + 1) * _DIGEST_BYTES + 1, F.lit(RUN * _DIGEST_BYTES)).alias("after"))

    path = F.coalesce("path", F.array().cast("array<struct<children: binary, at: int, above: boolean>>"))
    group_at = F.get(F.filter(path, lambda s: s["above"]), F.lit(0))
    whole = F.lit(root.digest if root else None)
    subroot = F.coalesce(_text(F.substring(group_at["children"], group_at["at"] * _DIGEST_BYTES + 1, F.lit(_DIGEST_BYTES))), whole)
    own = F.unhex(F.array_join(F.transform("members", lambda m: m["digest"]), ""))
    shared = at_run.select("members", alone.alias("alone"), own.alias("own"), subroot.alias("subroot"),
                           F.transform(path, lambda s: beside(s["children"], s["at"])).alias("upper"))
    each = shared.select("alone", "own", "subroot", "upper", F.posexplode("members").alias("at", "member"))
    proof = F.when(F.col("alone"), F.col("upper")).otherwise(F.concat(F.array(beside(F.col("own"), F.col("at"))), "upper"))
    return each.select("member.row.*", "subroot", whole.alias("root"), proof.alias("proof"))


def verify_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and proof, checked after every fifth one lost its capital letters."""
    docs = read_table(spark, data_dir, "documents")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, small).otherwise(F.col("text"))

    def digest(text: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(altered).alias("found"))
    proven = dataset_manifest(rows, "source", ["doc_id"], "leaf")
    checked = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                            folded_root(F.col("found"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
