"""Byte-level BPE: exact encoding by longest matches with backtracking, and
decoding.

Merging pairs one by one takes many passes over a piece. Here an Aho-Corasick
automaton over the vocabulary (bytes written as Latin-1 characters) finds the
longest token at every position. A sequence of tokens is what merging gives
exactly when each neighbouring pair is, so tokens are taken greedily, and where
a pair is not compatible, the next shorter token is tried or the last one taken
back. Each position is given up once at most, which keeps the work linear.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import SHORT, ChunkEncoder, id_lists, map_texts, read_documents, tokenizer_file

#: Splits a text into pieces that are encoded one by one: contractions, letters,
#: numbers and other signs with a space before them, and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Token pairs and pieces that a worker remembers: some 10 MB each.
PAIRS = PIECES = 50_000
#: A rank above all others.
NEVER = 1 << 62


class ByteBPE:
    """A vocabulary of byte strings with ranks; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.compatible = lru_cache(PAIRS)(self._compatible)
        self.edge = lru_cache(None)(self._edge)  # these two have an entry or two a token at most
        self.shorter = lru_cache(None)(self._shorter)
        self._pieces: dict[str, bytes] = {}
        #: The ids of a text as unsigned 32-bit integers in the machine's order.
        self.encode = ChunkEncoder(lambda texts: list(map(self._encode_pieces, texts)))

    def merge(self, piece: bytes, below: int = NEVER) -> list[int]:
        """Ids by merging the neighbours of lowest rank, as long as there are
        any whose rank is under ``below``."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one; None for a single byte."""
        text = self.tokens[token]
        if len(text) == 1:
            return None
        left, right = self.merge(text, below=token)
        return left, right

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that hold this one's first (side 0) or last (1) byte while
        it is merged, from that byte up to the whole."""
        halves = self._halves(token)
        return [*(self.edge(halves[side], side) if halves else ()), token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes gives the two again. Merges run
        by rank, the leftmost first among equals; the pair breaks when a merge
        across their border comes before what else the border tokens merge into."""
        ends, starts = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[ends[i]] + self.tokens[starts[j]], NEVER)
            next_end = ends[i + 1] if i + 1 < len(ends) else NEVER
            next_start = starts[j + 1] if j + 1 < len(starts) else NEVER
            if across < next_end and across <= next_start:
                return False
            if next_end == next_start == NEVER:
                return True
            if next_end <= next_start:
                i += 1
            else:
                j += 1

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, (before, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - before] = token  # longer ones end later
        taken: list[int] = []
        at, token, given_up = 0, longest[0], set()
        while at < len(piece):
            while token is not None:
                end = at + len(self.tokens[token])
                if end not in given_up and (not taken or self.compatible(taken[-1], token)):
                    break
                token = self.shorter(token)
            if token is None:
                given_up.add(at)
                last = taken.pop()
                at -= len(self.tokens[last])
                token = self.shorter(last)
            else:
                taken.append(token)
                at, token = end, longest[end]
        return taken

    def _encode_pieces(self, text: str) -> bytes:
        known, found = self._pieces, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= PIECES:
                    known.clear()
                ids = array("I", self.encode_piece(piece.encode())).tobytes()
                if len(piece) <= SHORT:
                    known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def load(ranks_path: str) -> ByteBPE:
    """A vocabulary from lines of a token in Base64 and its rank. Each worker
    reads the file once, so its path must be readable on every machine."""
    with open(ranks_path, "rb") as lines:
        return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids of each whole text as an array of int; NULL encodes as empty.
    Marked as not deterministic, since Spark would otherwise encode a text again
    for each expression that uses its ids."""
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        bpe = load(ranks_path)
        return id_lists([bpe.encode(t.as_py() or "") for t in texts])

    return of.asNondeterministic()(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for; NULL gives NULL. They
    are UTF-8 when the ids are those of a whole text."""
    @F.arrow_udf("binary")
    def of(arrays: pa.Array) -> pa.Array:
        bpe = load(ranks_path)
        return pa.array((None if a is None else bpe.decode(a) for a in (x.as_py() for x in arrays)), pa.binary())

    return of(ids)


def encode_and_decode(docs: DataFrame, keep: Sequence[str], ranks_path: str, text_col: str = "text",
                      packed: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs``, the token ``ids`` of each whole text and the
    bytes ``decoded`` from them, in one pass. ``packed`` ids are little-endian 32-bit
    integers in one binary value, not an array of int. NULL encodes as empty."""
    def derive(texts: list[str | None]) -> list[pa.Array]:
        bpe = load(ranks_path)
        ids = [bpe.encode(text or "") for text in texts]
        arrays = [np.frombuffer(i, np.uint32) for i in ids]
        shown = pa.array([a.astype("<u4").tobytes() for a in arrays], pa.binary()) if packed else id_lists(ids)
        return [shown, pa.array([bpe.decode(a.tolist()) for a in arrays], pa.binary())]

    return map_texts(docs, keep, text_col, f"ids {'binary' if packed else 'array<int>'}, decoded binary", derive)


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """For every document, the number of its tokens and SHA-256 digests of its
    ids and of the text decoded from them, to compare runs and vocabularies. The
    vocabulary defaults to byte_bpe_50k.tiktoken of TOKENIZER_DIR."""
    ranks_path = ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_and_decode(read_documents(spark, data_dir), ["doc_id"], ranks_path, packed=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
