"""Ids in token records are those of the tokenizers library."""

import numpy as np
from tokenizers import Tokenizer

from starloom.llm import records
from starloom.llm.text import tokenizer_file


def test_ids_are_the_librarys_and_new_words_of_a_text_take_one_call(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    encoded = []

    class Counting:
        get_vocab = library.get_vocab

        @staticmethod
        def encode_batch_fast(texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(Tokenizer, "from_file", lambda _: Counting())
    encode = records._encoder.__wrapped__(path)
    # Made-up texts with signs of several bytes, odd white space and a special token's name.
    for text in ["one two three four five", "ñandú é 日本 語 😀 x", "<|endoftext|> b <|endoftext|>", " a  b\n c", "", " "]:
        assert encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
    assert encoded[:2] != ["one", "two"] and len(encoded[0].split()) == 4
