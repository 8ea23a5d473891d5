"""A Merkle manifest of a table: a hash tree per source, a tree over the sources, and a proof for every row.

Rows are leaves, ranked by id within their source. The digits of a rank say where a
leaf hangs. They are grouped away one after the other, last digit first, each time
nesting the child structs in their parent, until a struct holds a block of bounded
size. Blocks are the leaves of the next tier in turn, so a source of any size is
never in one row or task. A block that knows what lies above it then emits the
proofs of all its leaves by itself, by transforming and exploding its nested structs.

All of it is built-in functions; only the ranks' starting points and what lies above
a block are joined, one small row for thousands of leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.batches import stored
from chatsieve.operators.joins import join_small

FAN_OUT = 16
# Digits of the rank that are nested in one block.
DIGITS = 3
BLOCK = FAN_OUT**DIGITS
# Siblings of a node on each level, from the leaf up.
PATH = "array<struct<left:string,right:string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: list[Column]) -> Column:
    """The hash of a row: every value as ``length:value`` with its length in bytes, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` within ``tree`` by ``order``, and ``n``, the size of the tree.

    Rows are sorted over all tasks and stored with their place in the whole order. A
    tree then goes on from where its rows in earlier tasks ended, so one tree may take
    up any number of tasks.
    """
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("place", 33).alias("task")
    runs = placed.groupBy("tree", task).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree", "task", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n")
    )
    together = join_small(placed.withColumn("task", task), starts, ["tree", "task"])
    return together.withColumn("rank", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """``tree, rank, n, digest, node`` for every block of ``nodes`` (``tree, rank, n, digest`` and a ``row`` each).

    ``node`` is a struct with its ``children``, nested down to the nodes given; ``rank``
    and ``n`` number the blocks of a tree. A level with a single node is the top of its
    tree: the node goes up as it is.
    """
    places = [F.floor(F.col("rank") / FAN_OUT**i).cast("long") % FAN_OUT for i in range(DIGITS)]
    digits = [f"digit{i}" for i in range(DIGITS)]
    block = F.floor(F.col("rank") / BLOCK).cast("long")
    level = nodes.select("tree", "n", block.alias("block"), *(p.alias(d) for p, d in zip(places, digits, strict=True)), F.struct("digest", "row").alias("node"))
    # All levels of a block meet in the task that this sends them to.
    level = level.repartition("tree", "block")
    for i in range(DIGITS):
        kept = ["tree", "n", "block", *digits[i + 1 :]]
        level = level.groupBy(*kept).agg(F.array_sort(F.collect_list(F.struct(F.col(digits[i]).alias("digit"), "node"))).alias("found"))
        children = F.transform("found", lambda x: x["node"])
        hashes = F.transform("found", lambda x: x["node"]["digest"])
        single = F.col("n") <= FAN_OUT**i
        parent = F.struct(F.when(single, hashes[0]).otherwise(digest(F.array_join(hashes, ""))).alias("digest"), (~single).alias("hashed"), children.alias("children"))
        level = level.select(*kept, parent.alias("node"))
    return level.select("tree", F.col("block").alias("rank"), F.ceil(F.col("n") / BLOCK).cast("long").alias("n"), "node.digest", "node")


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of ``nodes``, blocks of those blocks and so on, until every tree is a single one."""
    out = []
    while True:
        out.append(stored(nested_blocks(nodes), "manifest"))
        if (out[-1].agg(F.max("n")).first()[0] or 1) == 1:
            return out
        nodes = out[-1].select("tree", "rank", "n", "digest", F.lit(None).cast("long").alias("row"))


def with_path(parents: Column, path: str) -> Column:
    """The children of all ``parents``, each with its siblings put in front of its parent's ``path``."""

    def below(parent: Column) -> Column:
        children = parent["node"]["children"]
        hashes = F.transform(children, lambda c: c["digest"])

        def child(node: Column, i: Column) -> Column:
            left, right = F.array_join(F.slice(hashes, 1, i), ""), F.array_join(F.slice(hashes, i + 2, FAN_OUT), "")
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            return F.struct(node.alias("node"), F.when(parent["node"]["hashed"], F.concat(step, parent[path])).otherwise(parent[path]).alias(path))

        return F.transform(children, child)

    return F.flatten(F.transform(parents, below))


def emitted(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """A row for every node in ``blocks``, with its ``path`` to the root; ``above`` has the path of every block."""
    joined = join_small(blocks.select("tree", "rank", "node"), above, ["tree", "rank"])
    rest = [c for c in above.columns if c not in ("rank", "path")]
    nodes = F.array(F.struct("node", "path"))
    for _ in range(DIGITS):
        nodes = with_path(nodes, "path")
    place = F.col("rank") * BLOCK + F.col("at")
    return joined.select(*rest, "rank", F.posexplode(nodes).alias("at", "found")).select(*rest, place.alias("rank"), "found.node.digest", "found.node.row", "found.path")


def all_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Goes down the tiers of blocks: the path of every node at the bottom, from those of the trees' tops."""
    for blocks in reversed(levels):
        found = emitted(blocks, above)
        above = found.drop("digest", "row")
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to, hashed with its siblings level by level."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def manifest(rows: DataFrame, columns: list[str], found: dict[str, Column] | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Leaf, subroot, root and proof of every row, and whether the row still leads to the root.

    ``columns`` are hashed into the leaf. Rows are in order of their id within each
    source, sources in order of their bytes, a null source first. ``found`` gives
    columns the values that are found later, by name; ``folded_root`` is where these
    lead with the recorded siblings, and ``verified`` says that it is the root.
    ``proof_sha256`` is the hash of all siblings up to the root. Rows of equal ids are
    ordered by their hash, null ids come first, and repeated rows are leaves of their
    own. An empty table gives no rows; other columns are not read.
    """
    later = [(found or {}).get(c, F.col(c)) for c in columns]
    source = F.col(source_col).cast("string")
    leaves = rows.select(
        F.when(source.isNull(), "0").otherwise(F.concat(F.lit("1"), source)).alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest([F.col(c) for c in columns]).alias("digest"),
        leaf_digest(later).alias("later"),
    )
    by_source = tiers(ranked(leaves, ["id", "digest"]).select("tree", "rank", "n", "digest", F.struct("id", "later").alias("row")))
    subroots = by_source[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    sources = tiers(ranked(subroots, ["row"]))

    top = sources[-1].select("tree", "rank", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = all_paths(sources, top).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("rank"), "root", F.col("digest").alias("subroot"), "path")
    proofs = all_paths(by_source, above)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    result = proofs.select(
        F.col("row.id").alias(id_col),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("row.later"), F.col("path")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, tried with a fifth of the texts changed to lower case."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})
