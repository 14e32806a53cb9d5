"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf. The leaves of a branch, such as a language, stand in order
of a key; every run of eight nodes becomes their parent until one is left, and
the branches' last nodes are joined in the same way up to the root.

The built levels are stored as node rows that name their parent. To prove that
a row belongs to the dataset, a recursive query starts at its leaf and climbs:
each step finds the node above, adds the siblings to the proof and folds the digest.

Leaves meet on the node above them, and near the root that is one node for all.
Nodes above 32,768 leaves are therefore stored once for each 32,768 leaves
below them, which keeps every join key small and adds few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import numbered
from reviewlake.llm.words import stored
from reviewlake.session import ensure_checkpoint_dir

FAN_OUT = 8
SHARED_LEVELS = 5


@dataclass(frozen=True)
class Manifest:
    """A built tree.

    ``leaves`` holds the given rows as ``row``, with their raw digest ``leaf``,
    ``branch`` (its number), ``position`` and ``branch_leaves``; ``nodes`` the parents of every level; ``branches``
    one row for each branch with its ``subroot``; ``root`` the digest of all,
    null for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    branches: DataFrame
    root: str | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: per value its length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest_of(children: Column) -> Column:
    """The digest of nodes given as raw digests one after the other; they are hashed as hex text."""
    return F.sha2(F.lower(F.hex(children)), 256)


def height(leaves: Column) -> Column:
    """How many levels stand above so many leaves: the number of base-8 digits of the last one's place."""
    return F.when(leaves > 1, F.length(F.conv((leaves - 1).cast("string"), 10, FAN_OUT))).otherwise(0)


def runs_above(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes(branch, branch_leaves, number, digest)``, with their ``children``."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("number", "digest"))), lambda x: x["digest"])
    above = nodes.groupBy("branch", "branch_leaves", F.floor(F.col("number") / FAN_OUT).alias("number"))
    joined = above.agg(F.unhex(F.array_join(ordered, "")).alias("children"))
    return joined.withColumn("digest", digest_of(F.col("children")))


def built_levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The leaves and every level above them, each stored; a branch ends where it has one node."""
    levels = [leaves]
    tallest = leaves.agg(F.max(height(F.col("branch_leaves")))).first()[0] or 0
    for level in range(1, tallest + 1):
        below = levels[-1].where(height(F.col("branch_leaves")) >= level)
        levels.append(stored(runs_above(below), f"{name}-{level}"))
    return levels


def build_manifest(leaves: DataFrame, branch: str, key: str) -> Manifest:
    """The tree over ``leaves``, which hold a hex digest ``leaf``, a ``branch`` column and a ``key``.

    Branches stand in byte order, null first; leaves of a branch by key, null
    first, and by digest where keys repeat. An empty table gives no nodes.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    others = F.struct(*[c for c in leaves.columns if c != "leaf"])
    rows = leaves.select(others.alias("row"), F.col(branch).alias("name"), F.col(key).alias("key"), F.unhex("leaf").alias("leaf"))
    # Storing the digests first keeps the sampling of ranges from reading the texts once more.
    placed = numbered(stored(rows, "leaves"), ["key", "leaf"], "position", within=("name",))
    counted = placed.groupBy("name").agg(F.count("*").alias("branch_leaves"))
    order = Window.orderBy(F.col("name").asc_nulls_first())
    named = counted.select(F.col("name").alias("of"), "branch_leaves", (F.row_number().over(order) - 1).alias("branch"))
    named = stored(named, "branches")
    placed = placed.join(named, F.col("name").eqNullSafe(F.col("of"))).select("row", "leaf", "position", "branch", "branch_leaves")
    placed = stored(placed, "placed-leaves")

    columns = ["branch", "branch_leaves", "number", "digest"]
    digests = placed.select("branch", "branch_leaves", F.col("position").alias("number"), F.lower(F.hex("leaf")).alias("digest"))
    levels = built_levels(digests, "level")
    tops = [df.where(height(F.col("branch_leaves")) == k) for k, df in enumerate(levels)]
    subroots = tops[0].select(columns)
    for df in tops[1:]:
        subroots = subroots.unionByName(df.select(columns))
    subroots = stored(subroots, "subroots")

    n_branches = named.count()
    joined = subroots.select(
        F.lit(0).alias("branch"), F.lit(n_branches).alias("branch_leaves"), F.col("branch").cast("long").alias("number"), "digest"
    )
    upper = built_levels(joined, "upper-level")
    root = upper[-1].first()

    nodes = [df.select(*columns, "children", F.lit(k).alias("level")) for k, df in enumerate(levels) if k]
    for k, df in enumerate(upper[1:], 1):
        above = df.select(F.col("number").alias("run"), F.col("digest").alias("top"), "children")
        under = named.join(above, F.floor(F.col("branch") / FAN_OUT**k) == F.col("run"))
        level = height(F.col("branch_leaves")) + k
        number = F.lit(0).cast("long").alias("number")
        nodes.append(under.select("branch", "branch_leaves", number, F.col("top").alias("digest"), "children", level.alias("level")))
    stacked = subroots.limit(0).select(*columns, F.lit(b"").alias("children"), F.lit(0).alias("level"))
    for df in nodes:
        stacked = stacked.unionByName(df)
    branches = stored(named.join(subroots.select("branch", F.col("digest").alias("subroot")), "branch"), "branch-digests")
    return Manifest(placed, stored(linked(stacked), "nodes"), branches, root["digest"] if root else None)


def place(level: Column, number: Column) -> Column:
    """The place of a node among its siblings; above a branch, the branch's own place counts."""
    over = level - height(F.col("branch_leaves"))
    above = F.floor(F.col("branch") / F.pow(F.lit(float(FAN_OUT)), over))
    return (F.when(over >= 0, above).otherwise(number) % FAN_OUT).cast("int")


def linked(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their place among their siblings and the number of their parent, copied for every 32,768 leaves."""
    level, number = F.col("level"), F.col("number")
    size = F.pow(F.lit(float(FAN_OUT)), F.least(level, F.lit(SHARED_LEVELS)))
    copies = F.pow(F.lit(float(FAN_OUT)), F.greatest(level - SHARED_LEVELS, F.lit(0))).cast("long")
    last = F.least((number + 1) * copies, F.ceil(F.col("branch_leaves") / size)) - 1
    copied = nodes.select(
        "branch", "level", "children", place(level, number).alias("place"), F.explode(F.sequence(number * copies, last)).alias("number")
    )
    return copied.withColumn("parent", parent(level, F.col("number")))


def parent(level: Column, number: Column) -> Column:
    return F.when(level < SHARED_LEVELS, F.floor(number / FAN_OUT)).otherwise(number)


CLIMB = """
WITH RECURSIVE climb (branch, position, top, level, parent, place, folded, siblings) AS (
  SELECT branch, position, top, 0, parent, place, claim, X'' FROM {claims}
  UNION ALL
  SELECT c.branch, c.position, c.top, n.level, n.parent, n.place,
    unhex(sha2(lower(hex(concat(substr(n.children, 1, 32 * c.place), c.folded, substr(n.children, 32 * c.place + 33)))), 256)),
    concat(substr(n.children, 1, 32 * c.place), substr(n.children, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON n.branch = c.branch AND n.level = c.level + 1 AND n.number = c.parent
)
SELECT branch, position, level, IF(level = top, folded, NULL) AS folded, siblings
FROM climb WHERE level > 0 OR top = 0 LIMIT ALL
"""


def check_rows(manifest: Manifest, claim: str, *kept: str) -> DataFrame:
    """Fold the digest that each leaf's row has now up to the root.

    ``claim`` names the column with the digest of the row as it is found, null
    for the digest at the time of building. Returns
    ``kept``, leaf, subroot, root, folded_root, proof_sha256 (the digest of all
    siblings on the way) and verified, which is false wherever the row has
    changed. Each step of the climb is a row of its own, so that no step has to
    carry the siblings of those before it.
    """
    number, leaf = F.col("position"), F.lit(0)
    found = F.coalesce(F.unhex(F.col("row")[claim]), "leaf")
    top = height(F.col("branch_leaves")) + height(F.lit(manifest.branches.count()))
    claims = manifest.leaves.select(
        "branch", "position", top.alias("top"), parent(leaf, number).alias("parent"), place(leaf, number).alias("place"), found.alias("claim")
    )
    steps = manifest.leaves.sparkSession.sql(CLIMB, claims=claims, nodes=manifest.nodes)
    siblings = F.transform(F.sort_array(F.collect_list(F.struct("level", "siblings"))), lambda step: F.lower(F.hex(step["siblings"])))
    proofs = steps.groupBy("branch", "position").agg(
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), F.lower(F.hex(F.max("folded"))).alias("folded_root")
    )
    proved = manifest.leaves.drop("branch_leaves").join(proofs, ["branch", "position"])
    return proved.join(manifest.branches.select("branch", "subroot"), "branch").select(
        *[F.col("row")[k].alias(k) for k in kept], F.lower(F.hex("leaf")).alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == manifest.root).alias("verified"),
    )
