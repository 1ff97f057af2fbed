"""Words as every operator here takes them: runs of anything but ASCII white
space, with only A-Z lower-cased. Bytes do both at once, since Python's
``bytes.split`` and ``bytes.lower`` know ASCII alone."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for NULL."""
    return text.lower().split() if text else []


def raw(texts: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of a column, one after the other."""
    return (value.as_py() for value in texts.cast(pa.binary()))


#: Chunks that a worker remembers before it starts afresh, and the letters that a
#: chunk may have for it: some 50 MB at most.
REMEMBERED, SHORT = 200_000, 24


class ChunkEncoder:
    """Encodes texts with a function that splits each text into pieces of its
    own: a space with other signs on both sides must always start a piece. What
    lies between such spaces is then encoded once and remembered. Texts with
    other white space next to a space are encoded as a whole.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]]):
        self._encode_all = encode_all
        self._known: dict[str, bytes | None] = {}

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        known = self._known
        if len(known) + len(rest) > REMEMBERED:
            known.clear()
        unknown = set(rest).difference(known)
        known.update(dict.fromkeys(unknown))
        new = [c for c in unknown if c and not c[0].isspace() and not c[-1].isspace()]
        known.update(zip(new, self._encode_all([" " + c for c in new])))
        encoded = list(map(known.__getitem__, rest))
        for chunk in unknown:
            if len(chunk) > SHORT:
                del known[chunk]
        if rest and (None in encoded or not first or first[-1].isspace()):
            return self._encode_all([text])[0]
        return self._encode_all([first])[0] + b"".join(encoded)


#: Texts whose results a worker holds at once.
TEXTS = 256


def map_texts(docs: DataFrame, keep: Sequence[str], text_col: str, added: str,
              derive: Callable[[list[str | None]], list[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``derive`` makes from each text,
    declared by ``added``; of a column that both have, the derived one stays. Texts go
    through one worker a task, in small lots, so memory does not follow the batch size."""
    new = T._parse_datatype_string(added).fields
    kept = [c for c in keep if c not in {field.name for field in new}]
    source = docs.select(*kept, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS)):
                yield pa.RecordBatch.from_arrays([*lot.columns[:-1], *derive(lot.columns[-1].to_pylist())],
                                                 [*kept, *(field.name for field in new)])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *new]))


def id_lists(packed: list[bytes]) -> pa.Array:
    """Ids packed as 32-bit integers as an Arrow array of lists."""
    ends = list(accumulate((len(ids) // 4 for ids in packed), initial=0))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
