"""Passages that repeat across documents, found by hashing their parts.

A text is cut into clauses: at line ends, after a sentence, and before a
capitalised word, so that a passage pasted into the middle of a sentence still
starts a clause of its own. Where no such border comes for some words, the
hashes of neighbouring words choose one, so that equal passages are cut alike
whatever surrounds them. Clauses are normalised and hashed, digests are
grouped over all documents, and the earliest occurrence (smallest document id,
then offset) keeps its text. Short clauses repeat by chance, so the others are
removed only in runs of adjacent repeated clauses with enough words, or as whole
lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.text import TEXTS, read_documents
from starloom.operators.staging import stage

#: Of so many neighbouring gaps between words, at least one is a border.
SPAN = 16
#: Least words in a run of repeated clauses for its removal: too many to repeat by
#: chance. A shared passage of 50 words has more, since it loses SPAN at each end at most.
MIN_WORDS = 16
#: Least words in whole repeated lines for their removal.
LINE_WORDS = 5

_BREAK = regex.compile(r"\s*\n\s*|(?<=[.!?])\s+|\s+(?=\p{Lu}\p{Ll})")
#: Scripts without spaces between words: each letter counts as a word.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_WORD = regex.compile(rf"[{_UNSPACED}][^\w\s]*|[^\s{_UNSPACED}]+")
_EDGES = " \t\r\x0b\x0c.,;:!?\"'()[]"
#: A clause: its place and offsets in the text; ``edges`` is 1 if it begins a line, 2 if it ends one, 3 if both.
_CLAUSES = T.StructType([T.StructField("digest", T.LongType()),
                         *(T.StructField(name, T.IntegerType()) for name in ("index", "start", "end", "words", "edges")),
                         T.StructField("again", T.BooleanType())])


def clauses(text: str) -> Iterator[tuple[int, int, list[str], bool, bool]]:
    """Start, end and lower-cased words of each clause that has any, and whether it
    begins and ends a line."""
    start, begins = 0, True
    for gap in [*_BREAK.finditer(text), None]:
        stop, ends = (gap.start(), "\n" in gap.group()) if gap else (len(text), True)
        pieces = list(_pieces(text, start, stop)) if stop > start else []
        for i, piece in enumerate(pieces, 1):
            yield *piece, begins and i == 1, ends and i == len(pieces)
        if pieces or ends:
            begins = ends
        start = gap.end() if gap else stop


def _pieces(text: str, start: int, end: int) -> Iterator[tuple[int, int, list[str]]]:
    """A clause, cut at the gap with the smallest hash among any SPAN in a row."""
    clause = text[start:end]
    parts = clause.lower().split()
    if not parts:
        return
    if len(parts) <= SPAN and clause.isascii():
        yield start, end, parts
        return
    found = list(_WORD.finditer(text, start, end))
    parts = [word.group().lower() for word in found]
    hashes = [xxhash.xxh32_intdigest(f"{a} {b}") for a, b in pairwise(parts)]
    first = 0
    for cut_at in _smallest(hashes):
        yield start, found[cut_at].end(), parts[first:cut_at + 1]
        first, start = cut_at + 1, found[cut_at + 1].start()
    yield start, end, parts[first:]


def _smallest(hashes: list[int]) -> Iterator[int]:
    """Where the smallest of each SPAN neighbours stands, the last one if equal."""
    best = -1
    for last in range(SPAN - 1, len(hashes)):
        begin = last - SPAN + 1
        if best < begin:
            at = min(range(last, begin - 1, -1), key=hashes.__getitem__)
        elif hashes[last] <= hashes[best]:
            at = last
        else:
            continue
        yield (best := at)


def _hash_clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each clause with the first two columns of its row. ``again``: the same text has
    had the clause before."""
    for batch in batches:
        for lot in (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS)):
            rows, found = [], []
            for row, text in enumerate(lot.column(2).to_pylist()):
                seen: set[int] = set()
                for index, (start, end, parts, begins, ends) in enumerate(clauses(text or "")):
                    digest = xxhash.xxh3_64_intdigest(" ".join(parts).strip(_EDGES)) - (1 << 63)
                    found.append((digest, index, start, end, len(parts), begins + 2 * ends, digest in seen))
                    seen.add(digest)
                    rows.append(row)
            columns = list(zip(*found)) or [[]] * len(_CLAUSES.fields)
            yield pa.RecordBatch.from_arrays(
                [lot.column(i).take(pa.array(rows, pa.int32())) for i in (0, 1)]
                + [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, _CLAUSES)],
                ["id", "text_hash", *_CLAUSES.fieldNames()])


def repeated_clauses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each text with repeated clauses: ``id``, ``text_hash`` and ``clauses``.

    A clause counts as repeated when a smaller id has it too, or the same text
    has it earlier. Rows that share an id tie and do not count against each
    other. NULL ids come last. Digests are reduced to their smallest id before
    any join, so a line found in a third of all documents costs one row a task;
    only clauses that another text has are then gathered by text."""
    source = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = stage(source.mapInArrow(_hash_clauses, T.StructType([*source.schema.fields[:2], *_CLAUSES])), "clauses")
    new = found.where("NOT again").drop("again")
    shared = (new.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("texts"))
              .where("texts > 1 AND first IS NOT NULL").select("digest", "first"))
    later = new.join(shared, "digest").where("id IS NULL OR id > first")
    clause = F.struct("index", "start", "end", "words", "edges")
    return (later.select("id", "text_hash", clause.alias("clause"))
            .union(found.where("again").select("id", "text_hash", clause.alias("clause")))
            .groupBy("id", "text_hash").agg(F.collect_set("clause").alias("clauses")))


def removable(repeated: Sequence[dict], min_words: int = MIN_WORDS, line_words: int = LINE_WORDS) -> list[dict]:
    """The spans to remove from a text: runs of adjacent repeated clauses with
    ``min_words`` or more, and of other runs the whole lines in them, if these have
    ``line_words`` or more together."""
    runs: list[list[dict]] = []
    for clause in sorted(repeated, key=itemgetter("index")):
        if runs and runs[-1][-1]["index"] == clause["index"] - 1:
            runs[-1].append(clause)
        else:
            runs.append([clause])
    spans = []
    for run in runs:
        least = min_words
        if sum(clause["words"] for clause in run) < min_words:
            first = next((i for i, clause in enumerate(run) if clause["edges"] & 1), len(run))
            last = next((i for i in range(len(run), 0, -1) if run[i - 1]["edges"] & 2), 0)
            run, least = run[first:last], line_words
        words = sum(clause["words"] for clause in run)
        if run and words >= least:
            spans.append({"start": run[0]["start"], "end": run[-1]["end"], "words": words})
    return spans


_SPAN = T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "end", "words")])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """``id``, ``text_hash`` and ``spans``, in character offsets, of each text that has
    something to remove."""
    @F.arrow_udf(T.ArrayType(_SPAN))
    def spans(repeated: pa.Array) -> pa.Array:
        found = (removable(clauses.as_py(), min_words, line_words) for clauses in repeated)
        return pa.array([removed or None for removed in found], to_arrow_type(T.ArrayType(_SPAN)))

    found = repeated_clauses(docs, id_col, text_col).select("id", "text_hash", spans.asNondeterministic()("clauses").alias("spans"))
    return found.where("spans IS NOT NULL")


def cut(text: str, spans: Sequence[dict]) -> str:
    """``text`` without the given spans."""
    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(text)]
    return "".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` without its repeated passages and
    lines, and ``spans``, what was removed at which original offsets, in characters
    (NULL if nothing). Every row stays; a text that was repeated whole ends up empty.

    The spans are stored first, so that Spark knows their size when it joins them:
    whole texts are shuffled only if the spans are too many to broadcast."""
    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((text.as_py() and cut(text.as_py(), removed.as_py() or ()) for text, removed in zip(texts, spans)), pa.string())

    spans = stage(repeated_spans(docs, id_col, text_col, min_words, line_words), "spans")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.hash(text_col).alias("own_hash"))
    joined = rows.join(spans, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    text, has_any = F.col(f"row.{text_col}"), F.col("spans").isNotNull()
    # The worker gets only the texts that change.
    return joined.select("row", F.when(has_any, without(F.when(has_any, text), "spans")).otherwise(text).alias("text"), "spans")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an
    earlier part of its own text, already has; with the removed spans."""
    cleaned = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select(
        "row.doc_id", "text", "spans",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"]), F.lit(0).cast("long"))
        .alias("removed_words"))
