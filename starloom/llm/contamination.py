"""Benchmark questions inside documents, also with other numbers or names.

Both sides are turned into templates: numbers, units after a number, and
capitalised words inside a sentence become typed placeholders. Windows of
template words are joined by equality, and so are windows of the plain words in
lower case, since capitals and the word before decide what is a name. A match counts when enough of its words
are those of the question, whatever became of the others, or when every value of
the question is replaced by one value throughout, as in a re-parameterised copy.
A template needs plain words to say anything: without them, every row of numbers
would be a copy of every other. A question shorter than a window is one window of
plain words for the same reason.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import raw, read_documents
from starloom.operators.staging import stage

WINDOW = 8
#: Matched words from which a document counts as contaminated, or the whole
#: question if it is shorter.
MIN_WORDS = 13
#: Plain words that a window needs to count as a template, and the share of a
#: match by templates that plain words must make up.
WINDOW_PLAIN, MATCH_PLAIN = 3, 0.4
#: Units of measure that may follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters
    mg g kg t oz lb lbs gram grams kilogram kilograms ton tons pound pounds ounce ounces
    ml cl l liter liters gallon gallons s sec min h hr second seconds minute minutes hour hours
    day days week weeks month months year years % percent dollar dollars euro euros cent cents
    $ € £ °c °f degrees w kw v hz gb mb kb""".split())
PLAIN, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = ("", "<number>", "<unit>", "<name>")
#: log2 of the bits in the filter of question windows. It goes to every task and
#: takes 1 MB whatever the questions; more of them only let more windows through
#: to the exact join.
FILTER_BITS = 23
REMEMBERED = 200_000

_NUMBER = regex.compile(r"[$€£]?[+-]?\d[\d.,:/]*(%|\p{L}{0,3})")
_EDGES = ".,;:!?\"'()[]{}«»„“”¿¡"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS = "at int, total int, slot long, words string, values array<string>"


class _Words:
    """What is known of each distinct word, in arrays by its index."""

    def __init__(self):
        self.index: dict[bytes, int] = {}
        self.core: list[str] = []
        self._rows = np.empty((1024, 5), np.uint64)  # hash, number, unit, capital, ends a sentence

    def __getitem__(self, words: list[bytes]) -> np.ndarray:
        if len(self.index) > REMEMBERED:
            self.__init__()
        for word in set(words).difference(self.index):
            self._add(word)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def _add(self, word: bytes) -> None:
        text, at = word.decode(), len(self.core)
        core = text.strip(_EDGES) or text
        if at == len(self._rows):
            self._rows = np.concatenate([self._rows, np.empty_like(self._rows)])
        self._rows[at] = (xxhash.xxh64_intdigest(core.lower()), _NUMBER.fullmatch(core) is not None,
                          core.lower() in UNITS, core[0].isupper(), text.rstrip("\"')]»”")[-1:] in tuple(".!?:"))
        self.core.append(core.lower())
        self.index[word] = at

    def template(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a text's word indices: the kind of each word, its hash, and its
        hash in the template, which is that of the placeholder for all but
        plain words."""
        hashes, number, unit, capital, ends = self._rows[at].T
        after = np.concatenate([[False], number[:-1] > 0])
        begins = np.concatenate([[True], ends[:-1] > 0])
        kinds = np.select([number > 0, (unit > 0) & after, (capital > 0) & ~begins], [NUMBER, UNIT, NAME], PLAIN)
        return kinds, hashes, np.where(kinds == PLAIN, hashes, kinds.astype(np.uint64))


_known = _Words()


def _mixed(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The hashes of all windows of one word, of two words, and so on to ``size``."""
    mixed = np.zeros(len(hashes), np.uint64)
    for i in range(min(size, len(hashes))):
        mixed = (mixed[:len(hashes) - i] ^ hashes[i:]) * _FACTOR
        yield mixed


def _windows(text: bytes | None, size: int, short: Set[int], filled: np.ndarray | None) -> Iterator[tuple]:
    """(position, words in the text, filter slot, words, the value of each
    placeholder and None for each plain word) of each window, or only of those
    whose slot is in the filter. Windows with placeholders come a second time
    with their plain words and no values. So do windows of the ``short`` sizes,
    once a text; without a filter, only the whole of a text below ``size``.
    """
    words = text.split() if text else []
    if not words:
        return
    if filled is None:
        short = {len(words)} if len(words) < size else set()
    at = _known[words]
    kinds, plain, template = _known.template(at)

    def chosen(mixed: np.ndarray, among: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
        slots = (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        wanted = np.ones(len(slots), bool) if filled is None else (filled[slots >> 3] >> (slots & 7) & 1) > 0
        starts = np.flatnonzero(wanted if among is None else wanted & among)
        return zip(starts.tolist(), slots[starts].tolist())

    def cores(start: int, n: int) -> list[str]:
        return [_known.core[i] for i in at[start:start + n]]

    for n, mixed in enumerate(_mixed(plain, size), 1):
        if n in short:
            found = {" ".join(cores(start, n)): (start, slot) for start, slot in chosen(mixed)}
            yield from ((start, len(words), slot, key, None) for key, (start, slot) in found.items())
    if len(words) < size:
        return
    *_, patterns = _mixed(template, size)
    plain_words = np.convolve(kinds == PLAIN, np.ones(size, int), "valid")
    for start, slot in chosen(patterns, plain_words >= min(WINDOW_PLAIN, size)):
        span = list(zip(kinds[start:start + size].tolist(), cores(start, size)))
        yield (start, len(words), slot, " ".join(PLACEHOLDERS[k] or core for k, core in span),
               [f"{PLACEHOLDERS[k]}{core}" if k != PLAIN else None for k, core in span])
    for start, slot in chosen(mixed, mixed != patterns):
        yield start, len(words), slot, " ".join(cores(start, size)), None


def _scan(size: int, short: Set[int], filled: bytes | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = None if filled is None else np.frombuffer(filled, np.uint8)
    names = [f.split()[0] for f in _WINDOWS.split(", ")]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.string())]
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(raw(batch.column(2))):
            before = len(found)
            found.extend(_windows(text, size, short, bits))
            rows.extend([row] * (len(found) - before))
            if len(found) > 20_000 or row == batch.num_rows - 1:
                columns = list(zip(*found)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).take(pa.array(rows, pa.int32())) for i in (0, 1)]
                    + [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "text_hash", *names])
                rows, found = [], []


def _word_windows(table: DataFrame, id_col: str, text_col: str, size: int,
                  short: Set[int] = frozenset(), filled: bytes | None = None) -> DataFrame:
    source = table.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    schema = T.StructType([*source.schema.fields[:2], *T._parse_datatype_string(_WINDOWS).fields])
    return source.mapInArrow(partial(_scan, size, short, filled), schema)


def _filter(windows: DataFrame) -> bytes:
    """One bit for each slot that a question's window falls in."""
    parts = windows.groupBy(F.shiftright("slot", 5).cast("int").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")).alias("bits")).collect()
    filled = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    for part, bits in parts:
        filled[part] = bits
    return filled.tobytes()


def _covered(starts: str, size: Column) -> Column:
    """How many words the windows of ``size`` words at ``starts`` cover."""
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + size - 1)))))


def find_questions(docs: DataFrame, questions: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a question: ``id``, ``text_hash`` (of the document's
    text), ``item_id``, ``matched_words`` and ``changed``, whether the copy has
    other numbers, units or names.

    A question with fewer words than a window must stand there word for word.
    NULL texts and questions, and those without words, match nothing. Repeated questions are reported under each of their ids.
    """
    asked = stage(_word_windows(questions, item_col, item_text_col, window), "questions").select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("total").alias("item_words"),
        "slot", "words", F.col("values").alias("item_values"))
    short = {n for n, in asked.where(F.col("item_words") < window).select("item_words").distinct().collect()}
    held = _word_windows(docs, id_col, text_col, window, short, _filter(asked)).select(
        "id", "text_hash", "at", "words", "values")
    slots = F.filter(F.transform(F.arrays_zip("item_values", "values"), lambda slot, i: F.struct(
        (F.col("item_at") + i).alias("at"), slot["item_values"].alias("item"), slot["values"].alias("copy"))),
        lambda slot: slot["item"].isNotNull())
    pairs = held.join(asked, "words").withColumn("slots", slots)
    aligned = pairs.groupBy("id", "text_hash", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("starts"),
        F.collect_set(F.when(F.col("slots").isNotNull(), F.col("item_at"))).alias("template_starts"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    size = F.least(F.lit(window), F.col("item_words"))
    judged = (aligned.withColumn("matched_words", _covered("starts", size))
              .withColumn("changes", F.size(F.filter("slots", lambda slot: slot["item"] != slot["copy"]))))
    values = F.array_distinct(F.transform("slots", lambda slot: F.struct(slot["item"], slot["copy"])))
    consistent = F.size(values) == F.size(F.array_distinct(F.transform("slots", lambda slot: slot["item"])))
    needed = F.least(F.lit(min_words), F.col("item_words"))
    by_template = _covered("template_starts", size)
    filled = F.size(F.array_distinct(F.transform("slots", lambda slot: slot["at"])))
    return (judged.where((F.col("matched_words") - F.col("changes") >= needed)
                         | (consistent & (by_template >= needed) & (by_template - filled >= MATCH_PLAIN * by_template)))
            .withColumn("changed", F.col("changes") > 0)
            .groupBy("id", "text_hash", "item_id")
            .agg(F.max("matched_words").alias("matched_words"), F.min("changed").alias("changed")))


def drop_contaminated(docs: DataFrame, questions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a question, all columns kept."""
    held = find_questions(docs, questions, id_col, text_col).select("id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    return rows.join(held, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")),
                     "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a question of the benchmark, with the question."""
    found = find_questions(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "matched_words", "changed")
