"""Token ids in files of length-delimited binary records, with an offset index.

A record is framed so that a reader can skip, seek and verify it:

    unsigned 64-bit length of the data | masked CRC-32 of these 8 bytes
    data: one byte for the width of an id (2 or 4), then the ids
    masked CRC-32 of the data

All integers are little-endian. A checksum is masked (rotated and shifted by a
constant), because data that holds its own plain checksum defeats it. The index
is a Parquet table with one row per document; it names the file and offset of
its record, so that training can read documents in any order. Only files that
the index names belong to the data set: what a failed task left is not in it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import read_documents, tokenizer_file
from starloom.sources.storage import new_work_dir

END_ID = 0
_INDEX = "part int, file string, offset long, before long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record for the ids of a document."""
    width = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def read_record(file) -> np.ndarray:
    """The ids of the record at the file's position. Raises ValueError when a
    checksum does not fit."""
    head = file.read(12)
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("the record's length is damaged")
    body = file.read(struct.unpack("<Q", head[:8])[0] + 4)
    data, crc = body[:-4], body[-4:]
    if masked_crc(data) != struct.unpack("<I", crc)[0]:
        raise ValueError("the record's data are damaged")
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


#: Bytes of text that are encoded at once, and words in one call of the tokenizer.
LOT, CALL = 1 << 24, 256


class WordEncoder:
    """Encodes a column of texts so that each different word goes through the tokenizer
    once a lot. A space with other signs on both sides must always start a piece of the
    tokenizer: texts are split there. Texts with other white space next to a space are
    encoded as a whole."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # of each token; a sign stands for a byte
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, text: str) -> bytes:
        return next(self.encode_column(pa.array([text]))).tobytes()

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        lots = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // LOT
        cuts = [0, *(np.flatnonzero(np.diff(lots)) + 1).tolist(), len(texts)]
        for start, end in pairwise(cuts):
            yield from self._encode_lot(texts.slice(start, end - start))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a space before it, and how many each has.
        Words are encoded as one text, which saves most of the cost of a call, and its
        ids counted up to where the bytes of a word end."""
        text = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        ids = self._encode([text])[0]
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        reached = np.cumsum(self._n_bytes[ids])
        last = np.searchsorted(reached, ends)
        if reached[-1] == ends[-1] and (reached[last] == ends).all():
            return ids, np.diff(last, prepend=-1)
        each = self._encode([f" {word}" for word in words.to_pylist()])
        return np.concatenate(each), np.array(list(map(len, each)))

    def _encode_lot(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if not len(texts):
            return
        split = pc.split_pattern(texts, " ")
        chunks = split.flatten()
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        follows = np.ones(len(chunks), bool)  # a space
        follows[starts] = False
        coded = chunks.filter(pa.array(follows)).dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        n_bytes = pc.binary_length(words).to_numpy()
        plain = (n_bytes > 0) & (pc.binary_length(pc.utf8_trim_whitespace(words)).to_numpy() == n_bytes)
        usable = words.filter(pa.array(plain))
        found = [self._encode_words(usable.slice(i, CALL)) for i in range(0, len(usable), CALL)]
        counts = np.zeros(len(words), np.int64)
        if found:
            counts[plain] = np.concatenate([n for _, n in found])
        ids = np.concatenate([np.empty(0, np.uint32), *(i for i, _ in found)])
        by_word = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
        encoded = by_word.take(coded.indices).flatten().to_numpy()

        borders = np.append(0, ends - np.arange(1, len(ends) + 1))  # of the texts among the chunks after a space
        reached = np.append(0, np.cumsum(counts[codes]))[borders].tolist()
        odd = np.diff(np.append(0, np.cumsum(~plain[codes]))[borders]) > 0
        firsts = chunks.take(pa.array(starts)).to_pylist()
        for i, (first, own) in enumerate(zip(firsts, self._encode(firsts))):
            more = borders[i + 1] > borders[i]
            if more and (odd[i] or not first or first[-1].isspace()):
                yield self._encode([texts[i].as_py()])[0]
            else:
                yield np.concatenate([own, encoded[reached[i]:reached[i + 1]]])


@lru_cache(2)
def _encoder(tokenizer_path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return WordEncoder(tokenizer)


def _write(tokenizer_path: str, folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_path)
    store, path = fs.FileSystem.from_uri(folder)
    part = TaskContext.get().partitionId()
    name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
    store.create_dir(path)
    offset = before = 0
    with store.open_output_stream(f"{path}/{name}") as out:
        for batch in batches:
            rows = []
            for found in encoder.encode_column(batch.column(1)):
                ids = np.append(found, np.uint32(END_ID))
                record = frame(ids)
                out.write(record)
                rows.append((part, name, offset, before, len(ids)))
                offset, before = offset + len(record), before + len(ids)
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             ["id", "part", "file", "offset", "before", "n_tokens"])


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encodes each whole text, ends it with ``END_ID`` and writes the records
    under ``folder``/data in ascending order of ``id_col``, NULL first; rows that
    share an id follow the hash of their text. Returns the index, also written
    to ``folder``/index: ``id``, ``file``, ``offset``, ``start`` (ids in all
    records before it) and ``n_tokens``. A NULL text counts as empty.

    ``folder`` and ``tokenizer_path`` must be reachable from every task.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")))
    schema = T.StructType([ordered.schema["id"], *T._parse_datatype_string(_INDEX).fields])
    written = ordered.mapInArrow(partial(_write, tokenizer_path, f"{folder}/data"), schema)
    written.write.parquet(f"{folder}/index")
    index = spark.read.schema(schema).parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()  # one row a file
    starts = accumulate((n for _, n in files), initial=0)
    first = spark.createDataFrame([(part, start) for (part, _), start in zip(files, starts)], "part int, first long")
    return index.join(F.broadcast(first), "part").select(
        "id", "file", "offset", (F.col("first") + F.col("before")).alias("start"), "n_tokens")


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    name, file = None, None
    for batch in batches:
        for piece in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            found = []
            for own, offset in zip(piece["file"].to_pylist(), piece["offset"].to_pylist()):
                if own != name:
                    name, file = own, store.open_input_file(f"{path}/{own}")
                file.seek(offset)
                found.append(read_record(file).tobytes())
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found, pa.binary())], [*piece.schema.names, "ids"])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with ``ids``, the token ids of each record as little-endian
    unsigned 32-bit integers. Checksums are verified."""
    schema = T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())])
    return index.mapInArrow(partial(_read, f"{folder}/data"), schema)


def write_and_read_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as records in a new work folder and describes each
    as it reads back: the ids before it, their number and their CRC-32. The
    tokenizer defaults to byte_bpe_50k.json of TOKENIZER_DIR."""
    tokenizer_path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    folder = new_work_dir(spark, "records")
    index = write_records(read_documents(spark, data_dir), folder, tokenizer_path)
    return read_records(index, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
