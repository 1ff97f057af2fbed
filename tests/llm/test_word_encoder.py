"""Texts that are encoded together: each different word once, with the ids of the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm import records
from starloom.llm.text import tokenizer_file


def _library():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library


def test_a_word_of_many_texts_is_encoded_once():
    library, encoded = _library(), []

    class Counting:
        get_vocab = library.get_vocab

        @staticmethod
        def encode_batch_fast(texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    texts = [f"{i} tea and cake" for i in range(50)]
    found = list(records.WordEncoder(Counting()).encode_column(pa.array(texts)))
    assert [ids.tolist() for ids in found] == [library.encode(text).ids for text in texts]
    assert " ".join(encoded).split().count("cake") == 1


def test_odd_texts_get_the_ids_of_the_library(monkeypatch):
    # Made-up texts: random rows of signs, odd white space and a special token's name.
    signs = ["a", "Zo", " ", " ", " ", "  ", "\n", "\t", "\xa0", "\x85", " ", "　", "\x1c", "​", "́", ".", "'s", "1",
             "é", "日本", "😀", "<|endoftext|>"]
    rng = random.Random(1)
    texts = [None, "", " ", *("".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(5000)), None]
    library = _library()
    monkeypatch.setattr(records, "LOT", 3000)
    monkeypatch.setattr(records, "CALL", 7)
    found = list(records.WordEncoder(library).encode_column(pa.array(texts)))
    assert len(found) == len(texts)
    for text, ids in zip(texts, found):
        assert np.array_equal(ids, library.encode(text or "", add_special_tokens=False).ids), repr(text)
