"""The encoder must give the same ids as the tokenizers library does for whole texts."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelstats.llm.tokens import TextEncoder

#: Parts of texts made up for the test: letters of several scripts, marks, and all kinds of white space.
PARTS = [*" \t\n\r\x0b\xa0\u3000\x85',.!-_ab1é²ªßΩ中ﬁ…»", "  ", "\n\n", "'s", " don't", "...", "<|endoftext|>", " word", "é,", "😀"]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("cached_words", [0, 10, 400_000])
def test_ids_equal_those_of_whole_texts(vocabulary, cached_words, plain_specials):
    choose = random.Random(7)
    texts = ["".join(choose.choices(PARTS, k=choose.randrange(25))) for _ in range(5000)] + [None, "", "a" * 5000]
    library = Tokenizer.from_buffer(vocabulary)
    library.encode_special_tokens = plain_specials
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TextEncoder(vocabulary, plain_specials, cached_words).encode(pa.array(texts)) == expected


def test_slices_and_empty_columns(vocabulary):
    encode = TextEncoder(vocabulary).encode
    texts = pa.array(["one", "two words", None, "three, more words"])
    assert encode(texts.slice(1, 3)) == encode(texts)[1:]
    assert encode(pa.array([], pa.string())) == []
    assert encode(pa.array([None, ""], pa.string())) == [b"", b""]


def test_special_tokens_in_texts(vocabulary):
    texts = pa.array(["a <|endoftext|> b"])
    assert np.frombuffer(TextEncoder(vocabulary).encode(texts)[0], "<u4").tolist() == [64, 220, 50256, 275]
    assert 50256 not in np.frombuffer(TextEncoder(vocabulary, plain_specials=True).encode(texts)[0], "<u4")
