"""The manifest, clustering and SentencePiece against brute-force versions and the
library, on odd rows made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starloom.llm import centroids, merkle, pieces
from starloom.llm.text import tokenizer_file
from starloom.sources.storage import new_work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string"
ODD_TEXTS = [None, "", " ", "  ", "a ", " a", "a  b\n\n c ", "▁a▁ b", "<s> x </s>", "Ünï çödé ß\x1c 日本 😀", "word " * 3000, "É" * 5000]


def _write(spark, rows, schema, name):
    folder = new_work_dir(spark, "llm-test")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _documents(spark, n):
    """Odd texts, NULLs, one language with most rows, repeated ids and rows."""
    rnd = random.Random(n)
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], rnd.choice(["en"] * 8 + [None, "", "é", "z"]), rnd.choice([None, "s"]),
             rnd.choice([None, i]), "own") for i in range(n)]
    return _write(spark, rows + rows[:3] + [(1, "another text", "en", None, 1, None)] * bool(n), DOCUMENTS, "documents")


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _path(levels, at):
    path = []
    for nodes in levels[:-1]:
        path.append((at % 2 == 1, nodes[at ^ 1] if at ^ 1 < len(nodes) else ""))
        at //= 2
    return path


def _brute_manifest(rows):
    groups = {}
    for r in rows:
        altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        claimed = None if r.n_chars is None else r.n_chars + altered
        leaf, other = (_h(*map(_field, (r.doc_id, r.source, r.lang, n, r.text))) for n in (r.n_chars, claimed))
        groups.setdefault(r.lang, []).append((r.doc_id, leaf, other))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _levels([leaf for _, leaf, _ in sorted(groups[lang])]) for lang in order}
    whole = _levels([trees[lang][-1][0] for lang in order])
    for place, lang in enumerate(order):
        for at, (doc_id, leaf, folded) in enumerate(sorted(groups[lang])):
            path = _path(trees[lang], at) + _path(whole, place)
            for left, sibling in path:
                folded = _h(sibling, folded) if left else _h(folded, sibling)
            root = whole[-1][0]
            yield doc_id, leaf, trees[lang][-1][0], root, _h(*(s for _, s in path)), folded, folded == root


@pytest.mark.parametrize("band, n", [(10, 0), (10, 1), (10, 60), (2, 60), (1, 21), (3, 260)])
def test_manifest_equals_brute_force(spark, monkeypatch, band, n):
    monkeypatch.setattr(merkle, "BAND", band)  # small bands give small inputs several of them
    folder = _documents(spark, n)
    got = Counter(map(tuple, merkle.verify_documents(spark, folder).collect()))
    assert got == Counter(_brute_manifest(spark.read.parquet(f"{folder}/documents.parquet").collect()))


def test_manifest_ranks_over_several_ranges(spark):
    leaves = spark.range(50).select("id", F.lit("t").alias("tree"), merkle.digest_of("id").alias("leaf"))
    proofs = merkle.prove(leaves, "leaf", "tree", ["id"], rows_per_range=7)
    assert proofs.where(merkle.fold("row.leaf", "path") == F.col("root")).count() == 50
    assert proofs.select("root").distinct().count() == 1


def _brute_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    ranked = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in ranked[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(means))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        means = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(means)]
    found = [(i, *nearest(v)) for i, v in kept]
    of_cluster = Counter()
    for _, distance, n in found:
        of_cluster[n] += distance
    return Counter((i, n, distance, of_cluster[n], sum(of_cluster.values()), _h(",".join(map(str, means[n]))))
                   for i, distance, n in found)


@pytest.mark.parametrize("n", [0, 5, 90])
def test_clusters_equal_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(centroids, "ROWS", 8)
    rnd = random.Random(n)
    rows = [(i, [rnd.choice([-1, 0, 1]) + rnd.gauss(0, .1) for _ in range(64)], "own") for i in range(n)]
    rows += rows[:2] * 3  # repeated vectors tie
    if n:
        rows += [(900, None, None), (901, [1.0] * 63, None), (902, [None] + [1.0] * 63, None), (903, [], None),
                 (904, [math.nan] * 64, None), (905, [math.inf] + [0.0] * 63, None), (906, [-0.0] * 64, None)]
    folder = _write(spark, rows, "vec_id long, embedding array<double>, cluster string", "embeddings")
    got = Counter(map(tuple, centroids.cluster_embeddings(spark, folder).collect()))
    assert got == (_brute_clusters(rows, 16, 3) if n else Counter())


def test_a_centroid_without_vectors_stays(spark):
    vectors = spark.createDataFrame([(1, [0, 0, 1]), (2, [0, 0, 2])], "id long, v array<int>")
    found, moved = centroids.cluster(vectors, "id", "v", np.array([[0, 0, 0], [9, 9, 9]]), rounds=2, width=2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 1)]
    assert moved.tolist() == [[0, 0, 1], [9, 9, 9]]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, library):
    folder = _documents(spark, 40)
    want = Counter()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(r.text or "")
        want[r.doc_id, len(ids), _h(",".join(map(str, ids))), _h(library.decode(ids) if ids else "")] += 1
    assert Counter(map(tuple, pieces.encode_documents(spark, folder).collect())) == want
    assert pieces.encode_documents(spark, _documents(spark, 0)).count() == 0


def test_a_full_table_changes_no_ids_and_stays_small(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    table, rnd = pieces.PieceTable(tokenizer_file("piece_bpe_32k.model")), random.Random(1)
    signs = [*"ab  ▁\n\té日😀<s>/\x00", "  ", "the ", " of", "ing ", "x" * 40]
    for _ in range(40):
        texts = ["".join(rnd.choices(signs, k=rnd.randrange(30))) for _ in range(50)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in table.encode(texts)] == library.encode(texts)
        assert len(table.known) <= 75 + 50 and max(map(len, table.known), default=0) <= pieces.SHORT
