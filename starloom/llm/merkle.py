"""A data set's manifest as a Merkle tree: one digest for the whole, and for each
row a proof that it belongs to it.

Every node carries the interval of leaf ranks that it covers. Levels are taken in
bands: a band's subtrees hold up to 1,024 neighbouring nodes and what lies above
them, so a tree of a billion leaves takes three steps up. On the way down, a
subtree joins the node of the next band whose interval contains it, by tree and
position, and so gets all ancestors above the band at once. Within a parent, its
interval less the node's own is that of the sibling.

Trees can be nested: each group of rows has a tree, and the roots of the groups, in
their order, are the leaves of one above. A node with no sibling is hashed alone,
so every leaf of a tree has equally many ancestors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import read_documents
from starloom.operators.keys import ROWS_PER_RANGE, assign_keys
from starloom.operators.staging import stage

#: Levels that one step builds. A subtree has 2 ** BAND nodes at most at its base.
BAND = 10


def digest_of(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of a row's columns, each written as its length in
    bytes, a colon and its text, or as ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return _hash(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _hash(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def _parents(nodes: Column) -> Column:
    def parent(i: Column) -> Column:
        left, right = F.get(nodes, i), F.get(nodes, i + 1)
        return F.struct(left["lo"].alias("lo"), F.coalesce(right["hi"], left["hi"]).alias("hi"),
                        _hash(left["digest"], F.coalesce(right["digest"], F.lit(""))).alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), parent)


def _subtrees(nodes: DataFrame, band: int) -> DataFrame:
    """Neighbouring nodes of a band's lowest level (``tree``, ``height`` above it,
    ``lo``, ``hi``, ``digest``, ``row``) as one row per subtree: ``at``, its place
    among those of its tree, and ``levels``, its nodes from the base to its root."""
    base = (nodes.groupBy("tree", "height", F.shiftright("lo", BAND * (band + 1)).alias("at"))
            .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", "row"))).alias("base")))
    lowest = F.transform("base", lambda n: F.struct(n["lo"].alias("lo"), n["hi"].alias("hi"), n["digest"].alias("digest")))
    levels = F.when(F.col("height") == 0, F.array(lowest)).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.least("height", F.lit(BAND))), F.array(lowest),
        lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))
    return base.select("tree", "height", "at", F.transform("base", lambda n: n["row"]).alias("rows"), levels.alias("levels"))


def _no_siblings() -> Column:
    return F.array().cast("array<struct<left:boolean,digest:string>>")


def _siblings(levels: Column, at: Column) -> Column:
    """The siblings of a subtree's base node and of its ancestors: which side they
    stand on and their digest, which is empty where the parent covers no more."""
    def sibling(level: Column) -> Column:
        place = F.call_function("shiftright", at, level)
        nodes = F.get(levels, level)
        own, parent = F.get(nodes, place), F.get(F.get(levels, level + 1), F.shiftright(place, 1))
        return F.struct((parent["lo"] < own["lo"]).alias("left"),
                        F.when(parent["lo"] < own["lo"], F.get(nodes, place - 1)["digest"])
                        .when(own["hi"] < parent["hi"], F.get(nodes, place + 1)["digest"])
                        .otherwise("").alias("digest"))

    return F.when(F.size(levels) == 1, _no_siblings()).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(levels) - 2), sibling))


def _ranked(rows: DataFrame, order: list[str], rows_per_range: int) -> DataFrame:
    """``rows`` (``tree``, ``digest``, ``row`` and the columns of ``order``) with
    their ``rank`` in their tree, from 0, and its ``size``."""
    numbered = assign_keys(rows, [F.col(c).asc_nulls_first() for c in ("tree", *order, "digest")], "number",
                           rows_per_range=rows_per_range)
    trees = numbered.groupBy(F.col("tree").alias("_tree")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    return (numbered.join(trees, F.col("tree").eqNullSafe(F.col("_tree")))
            .select("tree", "size", (F.col("number") - F.col("first")).alias("rank"), "digest", "row"))


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The subtrees of each band, from the leaves up, and ``tree`` and ``digest`` of
    every root."""
    height = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    nodes = leaves.select("tree", height.alias("height"), F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"),
                          "digest", "row")
    bands: list[DataFrame] = []
    while not bands or nodes.agg(F.max("height")).first()[0]:
        bands.append(stage(_subtrees(nodes, len(bands)), "subtrees"))
        root = F.element_at("levels", -1)[0]
        nodes = bands[-1].select("tree", F.greatest(F.col("height") - BAND, F.lit(0)).alias("height"), root["lo"].alias("lo"),
                                 root["hi"].alias("hi"), root["digest"].alias("digest"), F.lit(True).alias("row"))
    return bands, nodes.select("tree", "digest")


def _descend(bands: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``row``, ``path`` and ``roots`` of every leaf. ``roots`` gives for each tree the
    ``path`` of its root, which is longer than nothing where trees are nested, and
    the digests of the ``roots`` on it."""
    above = roots.withColumn("at", F.lit(0).cast("long"))
    for subtrees in reversed(bands):
        joined = subtrees.join(above.withColumnsRenamed({"tree": "_tree", "at": "_at"}),
                               F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at")))
        placed = F.transform("rows", lambda row, i: F.struct(
            (F.shiftleft("at", BAND) + i).alias("at"), row.alias("row"),
            F.concat(_siblings(F.col("levels"), i), F.col("path")).alias("path")))
        above = joined.select("tree", "roots", F.inline(placed))
    return above.select("row", "path", "roots")


def prove(rows: DataFrame, digest: str, tree: str, order: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """The place of each of ``rows`` in their manifest: ``row``, all its columns;
    ``path``, the siblings of the leaf and its ancestors (``left``: they stand on the
    left); ``subroot``, the root of its group's tree, and ``root``, that of all.

    ``digest`` names the column with the leaf's digest. Rows with equal ``tree`` form
    a group, in which they ascend by ``order``, then by digest, so repeated rows
    stand side by side. Groups ascend by ``tree``; NULLs come first everywhere.
    ``rows`` are read more than once and should be stored. No rows give none."""
    keys = [F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]
    leaves = rows.select(F.col(tree).alias("tree"), *keys, F.col(digest).alias("digest"), F.struct("*").alias("row"))
    groups, subroots = _climb(_ranked(leaves, [f"order_{i}" for i in range(len(order))], rows_per_range))
    subroots = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest",
                               F.struct(F.col("tree").alias("group"), F.col("digest").alias("subroot")).alias("row"))
    whole, root = _climb(_ranked(subroots, ["group"], rows_per_range))
    root = root.select("tree", _no_siblings().alias("path"), F.array("digest").alias("roots"))
    outer = _descend(whole, root).select(F.col("row.group").alias("tree"), "path",
                                         F.concat(F.array("row.subroot"), "roots").alias("roots"))
    return _descend(groups, outer).select("row", "path", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def proof_digest(path: Column | str) -> Column:
    """One digest for all siblings of a path, from the leaf up."""
    return _hash(F.array_join(F.transform(path, lambda s: s["digest"]), ""))


def fold(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest leads to by its path. It equals the manifest's
    root only if the row is unchanged."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda own, s: _hash(F.when(s["left"], F.concat(s["digest"], own))
                                                        .otherwise(F.concat(own, s["digest"]))))


#: Every so many documents, by the CRC-32 of their id, one is altered to show that its proof fails.
ALTERED = 7


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents, grouped by language, put to the test: one in
    ``ALTERED`` documents gets another character count before its proof is followed,
    so ``verified`` is false for it and true for all others."""
    docs = read_documents(spark, data_dir)
    altered = F.crc32(F.col("doc_id").cast("string")) % ALTERED == 0
    claimed = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = stage(docs.select(
        "doc_id", "lang", digest_of("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        digest_of("doc_id", "source", "lang", claimed, "text").alias("claimed")), "leaves")
    proofs = prove(leaves, "leaf", "lang", ["doc_id"])
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
                         fold("row.claimed", "path").alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
