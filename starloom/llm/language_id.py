"""Language identification by cross-parsing.

Some labelled text of each language is kept in a suffix automaton. A new text
is parsed against each: as long as the characters read occur together in the
reference, the phrase goes on; where they stop, a new phrase begins. Texts need
few, long phrases in their own language. The phrases are weighed by the bits it
takes to point into the reference, and the language with the least wins. Only
letters count: whatever lies between them is read as one gap.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import read_documents

#: Labelled characters kept for each language, a piece from each of up to
#: ``SAMPLE_TEXTS`` texts chosen by hash. Each worker holds about 0.5 kB for each.
SAMPLE_CHARACTERS = 30_000
SAMPLE_TEXTS = 64
#: Letters that a language tells apart. Rarer ones share the code of a more frequent
#: one, so a language knows every letter of its reference. 0 is a letter it lacks.
ALPHABET = 62
GAP = 1
#: Characters parsed in step with others. A phrase that crosses the border of a
#: block counts as two, in every language alike.
BLOCK = 1024
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of ``codes``, from state 0."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            target = moves[state][code]
            if length[target] != length[state] + 1:  # reached by longer strings too: split it
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        last = new
    return moves


class CrossParser:
    """Counts the phrases of texts against one reference text per language."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in references]
        texts = [text.lower() for _, text in references]
        letters = [Counter(c for c in text if c.isalpha() and ord(c) < 1 << 16) for text in texts]
        self.codes = np.array([0 if chr(i).isalpha() else GAP for i in range(1 << 16)], np.uint16)
        every = sorted(set().union(*letters))
        self.codes[[ord(letter) for letter in every]] = np.arange(len(every)) + GAP + 1
        #: The code of each letter in each language.
        self.own = np.zeros((len(texts), len(every) + GAP + 1), np.uint8)
        self.own[:, GAP] = GAP
        for own, counts in zip(self.own, letters):
            for rank, (letter, _) in enumerate(counts.most_common()):
                own[self.codes[ord(letter)]] = rank % ALPHABET + GAP + 1
        self.bits = np.log2([len(text) + 2.0 for text in texts])
        tables, self.roots, first = [np.zeros((1, ALPHABET + 2), np.int32)], [], 1
        for text, own in zip(texts, self.own):
            moves = suffix_automaton(own[self._encode(text)].tolist())
            table = np.zeros((len(moves), ALPHABET + 2), np.int32)
            for state, targets in enumerate(moves):
                for code, target in targets.items():
                    table[state, code] = target + first if code else 0
            self.roots.append(first)
            tables.append(table)
            first += len(moves)
        self.moves = np.concatenate(tables)  # one table for all; state 0 is none

    def _encode(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        codes = self.codes[np.minimum(points, (1 << 16) - 1)]
        gap = codes == GAP
        return codes[~(gap & np.concatenate([[False], gap[:-1]]))]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        blocks, owners = [], []
        for row, text in enumerate(texts):
            codes = self._encode(text.lower())
            for start in range(0, len(codes), BLOCK):
                blocks.append(codes[start:start + BLOCK])
                owners.append(row)
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
        for start in range(0, len(order), 2048):
            some = order[start:start + 2048]
            np.add.at(total, [owners[i] for i in some], self._parse([blocks[i] for i in some]))
        return total

    def _parse(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Phrases of each block; the longest blocks come first."""
        width, lengths = len(blocks[0]), np.array([len(b) for b in blocks])
        codes = np.zeros((width, len(blocks)), np.uint16)
        for i, block in enumerate(blocks):
            codes[:len(block), i] = block
        roots = np.array(self.roots, np.int32)[:, None]
        states = np.repeat(roots, len(blocks), axis=1)
        found = np.ones(states.shape, np.int64)
        for at in range(width):
            active = int(np.searchsorted(-lengths, -at))  # blocks longer than this position
            code = self.own[:, codes[at, :active]]
            after = self.moves[states[:, :active], code]
            ended = after == 0
            found[:, :active] += ended
            anew = self.moves[roots, code]
            states[:, :active] = np.where(ended, np.where(anew == 0, roots, anew), after)
        return found.T

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how much more the next best needs, as
        a share. Ties go to the first language by name, with score 0."""
        cost = self.phrases([text or "" for text in texts]) * self.bits
        best = cost.argmin(axis=1)
        least = cost.min(axis=1, initial=np.inf)
        cost[np.arange(len(texts)), best] = np.inf
        second = cost.min(axis=1, initial=np.inf)
        known = [text is not None and any(map(str.isalpha, text)) for text in texts]
        scores = 1 - np.divide(least, second, out=np.ones(len(texts)), where=second > 0)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                [float(score) if k else 0.0 for score, k in zip(scores, known)])


@lru_cache(1)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(references)


def sample_references(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[tuple[str, str], ...]:
    """A bounded sample of text for each language, the same for the same rows.
    Texts are dealt to ``SAMPLE_TEXTS`` buckets by hash, and the smallest hash
    of each is taken, so no language's texts are ever gathered. Each gives an equal
    share of ``SAMPLE_CHARACTERS``, from a place that the hash picks."""
    hashed = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    chosen = hashed.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("bucket")).agg(F.min("hash").alias("hash"))
    taken = [(row.lang, row.hash) for row in chosen.collect()]
    shares = {lang: SAMPLE_CHARACTERS // n for lang, n in Counter(lang for lang, _ in taken).items()}
    if not taken:
        return ()
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    start = F.pmod(F.shiftright("hash", 8), F.greatest(F.length("text") - share, F.lit(0)) + 1) + 1
    texts: dict[str, list[str]] = {}
    for row in (hashed.where(F.col("hash").isin([h for _, h in taken]))
                .select("lang", "hash", F.substring("text", start, share).alias("text"))
                .distinct().orderBy("lang", "hash").collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return tuple((lang, "\n".join(parts)[:SAMPLE_CHARACTERS]) for lang, parts in sorted(texts.items()))


def identify(text: Column | str, references: tuple[tuple[str, str], ...]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text. Without
    references, or a letter in the text, the language is ``und``."""
    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        if not references:
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        else:
            langs, scores = [], []
            for start in range(0, len(texts), 1000):
                some = _parser(references).identify(texts.slice(start, 1000).to_pylist())
                langs += some[0]
                scores += some[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return of(text)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir)
    references = sample_references(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text", references).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
