"""SentencePiece encoding and decoding by a table of distinct chunks.

The model writes a space as a marker and puts one before the text. Its pieces have
markers at their start only, or consist of nothing else, so none crosses from a word
into the marker that follows. A chunk, which is a run of markers and the word after
it, is therefore segmented the same way wherever it stands. Each task keeps a table
of the chunks it has met: the library segments a chunk once, and the ids are joined
back to the texts by position. The tables stay in the tasks, since the words of all
texts would take several times the texts' size to shuffle.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import id_lists, map_texts, read_documents, tokenizer_file

MARKER = "▁"
#: Letters in a chunk, and chunks, that a task remembers: some 50 MB at most.
SHORT, REMEMBERED = 24, 200_000

_chunks = re.compile(" +[^ ]*").findall


class PieceTable:
    """The ids of every chunk met so far, as bytes of 32-bit integers."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        inner = [p for p in map(self.model.id_to_piece, range(len(self.model))) if MARKER in p.lstrip(MARKER)]
        if inner:
            raise ValueError(f"pieces such as {inner[0]!r} cross a marker, so words cannot be segmented apart")
        # The library gives no ids for an empty text, but a lone marker has one.
        self.lone = np.int32(self.model.piece_to_id(MARKER)).tobytes()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for NULL or an empty one."""
        chunked = [_chunks(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        distinct = set(chain.from_iterable(chunked))
        table = {chunk: self.known[chunk] for chunk in distinct if chunk in self.known}
        new = [chunk for chunk in distinct if chunk not in table]
        # The library puts the first marker of a chunk there itself.
        found = self.model.encode([chunk[1:] for chunk in new], num_threads=1)
        table.update(zip(new, (array("i", ids).tobytes() for ids in found)))
        if " " in table:
            table[" "] = self.lone
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {chunk: ids for chunk, ids in table.items() if chunk in self.known}  # the frequent ones
        self.known.update((chunk, table[chunk]) for chunk in new[:REMEMBERED // 2] if len(chunk) <= SHORT)
        return [b"".join(map(table.__getitem__, chunks)) for chunks in chunked]


@lru_cache(1)
def load(model_path: str) -> PieceTable:
    return PieceTable(model_path)


def encode_and_decode(docs: DataFrame, keep: Sequence[str], model_path: str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, the ``ids`` of each whole text, without begin or
    end ids, and the text ``decoded`` from them. NULL encodes as empty. Bytes that are
    no UTF-8 decode to replacement characters. Every machine must be able to read the model."""
    def derive(texts: list[str | None]) -> list[pa.Array]:
        table = load(model_path)
        ids = id_lists(table.encode(texts))
        return [ids, pa.array([table.model.decode(i) if i else "" for i in ids.to_pylist()], pa.string())]

    return map_texts(docs, keep, text_col, "ids array<int>, decoded string", derive)


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """For every document, the number of its ids, and SHA-256 digests of the ids and of
    the text decoded from them, to compare runs and models. The model defaults to
    piece_bpe_32k.model of TOKENIZER_DIR."""
    model_path = model_path or tokenizer_file("piece_bpe_32k.model")
    encoded = encode_and_decode(read_documents(spark, data_dir), ["doc_id"], model_path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
