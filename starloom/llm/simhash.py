"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set when more than half of the hashes of
the text's word shingles have it. Texts are linked when their fingerprints
differ in few bits, and a group is everything that links reach.

Links are found by the pigeonring principle. Cut the 64 bits into m segments
on a ring and let two fingerprints differ in at most d bits. Then some segment
starts a chain in which, for every length l, the first l segments differ in at
most l*d/m bits together. With m = 2d + 1, the first two segments must be
equal. That is an equi-join on about 64*2/m bits for each of the m starts, and
the longer chains discard most candidates before all 64 bits are compared.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.text import raw, read_documents, words
from starloom.operators.staging import stage

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Members from which a bucket is linked through shared neighbours, which costs
#: a fixed number of rows per member, instead of comparing its pairs.
CROWDED = 64

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def _shingles(tokens: list[bytes], size: int) -> Iterator[bytes]:
    if len(tokens) < size:
        return iter([b" ".join(tokens)])
    return map(b" ".join, zip(*(tokens[i:] for i in range(size))))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer. A text with fewer words than
    a shingle has one shingle of all its words; one without words gives 0."""
    tokens = words(text)
    if not tokens:
        return 0
    seen, counts = 0, np.zeros(2048, np.int64)
    for block in batched(_shingles(tokens, shingle_words), 65536):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in block), np.uint64, len(block))
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
        seen += len(block)
    ones = counts.reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > seen, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column, as a long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in raw(texts)], pa.int64())

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


class _Ring:
    """Segments of the 64 bits on a ring and what chains of them may differ in."""

    def __init__(self, max_distance: int):
        self.distance = max_distance
        self.segments = 2 * max_distance + 1
        cuts = [BITS * i // self.segments for i in range(self.segments + 1)]
        self.masks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]

    def mask(self, start: int, length: int) -> int:
        return reduce(operator.or_, (self.masks[(start + i) % self.segments] for i in range(length)))

    def mask_of(self, start: Column, length: int) -> Column:
        """The mask of the chain that begins at the segment in ``start``."""
        return F.array(*(F.lit(_signed(self.mask(s, length))) for s in range(self.segments)))[start]

    def keys(self, bits: str) -> Column:
        """For each start, the bits of its first two segments, which must be equal."""
        return F.array(*(F.col(bits).bitwiseAND(F.lit(_signed(self.mask(s, 2)))) for s in range(self.segments)))

    def chain_holds(self, difference: Column, start: Column) -> Column:
        """Every longer chain stays within its share of the distance; the
        longest covers all bits and is the full comparison."""
        return reduce(operator.and_, (
            F.bit_count(difference.bitwiseAND(self.mask_of(start, length))) <= length * self.distance // self.segments
            for length in range(3, self.segments + 1)))

    def flips(self) -> list[tuple[int, int, int]]:
        """For each start, the changes of up to half the distance (rounded up)
        outside its first two segments: (start, bits to flip, their number)."""
        return [(start, _signed(sum(changed)), number)
                for start in range(self.segments)
                for free in [[1 << i for i in range(BITS) if not self.mask(start, 2) >> i & 1]]
                for number in range((self.distance + 1) // 2 + 1)
                for changed in combinations(free, number)]


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``bits``) that differ
    in at most ``max_distance`` bits, enough of them to connect every two such
    fingerprints.

    Buckets of fewer than ``CROWDED`` members compare their pairs. In a crowded
    bucket, pairs would grow with the square of its size. There, each member
    names the points within half the distance, and all members near a point are
    linked to the smallest member closest to it: two fingerprints are within the
    distance exactly when they share such a point, so no link is lost.
    """
    if max_distance == 0:
        return fingerprints.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    ring = _Ring(max_distance)
    keyed = fingerprints.select("bits", F.posexplode(ring.keys("bits")).alias("start", "key"))
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stage(keyed.join(sizes, ["start", "key"]), "buckets")

    small = buckets.where(F.col("members") < CROWDED)
    left, right = small.alias("l"), small.alias("r")
    pairs = left.join(right, (F.col("l.start") == F.col("r.start")) & (F.col("l.key") == F.col("r.key"))
                      & (F.col("l.bits") < F.col("r.bits"))
                      & ring.chain_holds(F.col("l.bits").bitwiseXOR(F.col("r.bits")), F.col("l.start"))
                      ).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))

    flips = fingerprints.sparkSession.createDataFrame(ring.flips(), "start int, flip long, number int")
    near = (buckets.where(F.col("members") >= CROWDED).join(F.broadcast(flips), "start")
            .select("start", "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("point"),
                    (F.col("number") <= max_distance // 2).alias("close")))
    centres = (near.groupBy("start", "point")
               .agg(F.min(F.when(F.col("close"), F.col("bits"))).alias("centre"), F.count("*").alias("members"))
               .where("members > 1 AND centre IS NOT NULL"))
    stars = near.join(centres, ["start", "point"]).where("bits != centre").select(
        F.col("bits").alias("a"), F.col("centre").alias("b"))
    return pairs.union(stars).distinct()


def group_fingerprints(fingerprinted: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For every distinct fingerprint in ``fingerprinted`` (columns ``id``,
    ``bits``): ``root``, the smallest fingerprint that links reach from it, and
    ``group_id``, the smallest ``id`` among theirs. NULL ids count only where a
    group has no other."""
    own = fingerprinted.groupBy("bits").agg(F.min("id").alias("id"))
    found = connected_components(link_fingerprints(own.select("bits"), max_distance))
    rooted = own.join(found, own["bits"] == found["node"], "left").select(
        "bits", "id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("group_id"))
    return rooted.join(smallest, "root").select("bits", "root", "group_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest id. Of rows that share that id, one stays, whichever Spark read
    first. All columns stay as they are; an empty table stays empty."""
    numbered = stage(docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("bits"),
        F.monotonically_increasing_id().alias("position")), "fingerprinted")
    groups = group_fingerprints(numbered.select("id", "bits"), max_distance)
    kept = (numbered.select("id", "bits", "position").join(groups, "bits")
            .where(F.col("id").eqNullSafe(F.col("group_id")))
            .groupBy("root").agg(F.min("position").alias("position")))
    return numbered.join(kept, "position", "left_semi").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the
    smallest doc_id of its near-duplicate group, its own if it stands alone."""
    docs = stage(read_documents(spark, data_dir).select(
        F.col("doc_id").alias("id"), fingerprint("text").alias("bits")), "fingerprints")
    return docs.join(group_fingerprints(docs), "bits").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"))
