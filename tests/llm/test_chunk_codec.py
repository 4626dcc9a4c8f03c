"""Encoding by chunks must give the library's ids, and decoding the texts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelstats.llm import chunk_codec

#: Parts of texts made up for the test.
PARTS = [*"ab1'\n\t sredl.,|<>é\x1cà\xa0　。，、中文字", "  ", "'re", " don't", "<|endoftext|>", "中文，", "\r\n", " word"]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


def _texts() -> list:
    choose = random.Random(3)
    texts = ["".join(choose.choices(PARTS, k=choose.randrange(300))) for _ in range(3000)]
    shared = choose.choices(texts, k=40)  # passages that many texts hold
    texts += ["".join(choose.choices(shared, k=5)) for _ in range(200)]
    return texts + [None, "", "a" * 9000, " " * 9000, "ab" * 4000, "中" * 3000, "é " * 3000, "x <|endoftext|>" * 500]


@pytest.mark.parametrize("mean_chunk, store_bytes", [(8, 1000), (64, 1 << 20), (100_000, 0)])
def test_ids_equal_those_of_whole_texts(vocabulary, mean_chunk, store_bytes):
    texts, library = _texts(), Tokenizer.from_buffer(vocabulary)
    encoder = chunk_codec.ChunkEncoder(vocabulary, mean_chunk, store_bytes)
    found = [ids for part in encoder.encode(pa.array(texts)) for ids in part.to_pylist()]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_a_shared_passage_is_encoded_once(vocabulary):
    choose = random.Random(5)
    passage = " ".join("".join(choose.choices("abcdefgh", k=6)) for _ in range(10_000))
    encoder = chunk_codec.ChunkEncoder(vocabulary)
    encoded = []
    plain = encoder._text_encoder.encode
    encoder._text_encoder.encode = lambda pieces: encoded.extend(pieces.to_pylist()) or plain(pieces)
    for i in range(20):
        list(encoder.encode(pa.array([f"beginning {i} " + passage])))
    assert sum(map(len, encoded)) < 1.5 * len(passage)


def test_tables_keep_rows_and_other_columns(spark, vocabulary):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, None, 6), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    both = chunk_codec.decode_tokens(chunk_codec.encode_texts(docs, vocabulary), vocabulary)
    assert both.columns == ["doc_id", "text", "tokens", "decoded"]
    found = sorted((row.doc_id or 0, row.text or "", row.decoded) for row in both.collect())
    assert found == [(0, "", ""), (1, "one two", "one two"), (1, "one two", "one two"), (2, "", "")]
    assert chunk_codec.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_ids_that_split_a_character(spark, vocabulary):
    half = Tokenizer.from_buffer(vocabulary).encode("字").ids[:1]
    table = spark.createDataFrame([(1, half), (2, None), (3, []), (4, [64, 50256])], "doc_id long, tokens array<int>")
    decoded = chunk_codec.decode_tokens(table, vocabulary).orderBy("doc_id").collect()
    assert [row.decoded for row in decoded] == [Tokenizer.from_buffer(vocabulary).decode(half), "", "", "a<|endoftext|>"]
