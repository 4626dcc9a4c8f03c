"""Alignment against a token-by-token version with both libraries."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelstats.llm import token_alignment
from panelstats.llm.vocabularies import byte_spelling

#: Parts of texts made up for the test.
PARTS = [*"ab1'\n\t sredl.,|<>é\xa0　。中ﬁ字😀", "  ", " ", "'re", " don't", "<|endoftext|>", "<s>", "<unk>", "<0x41>", "straße", " words", "internationally"]


def _files() -> tuple[bytes, bytes]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


def _groups(text, a_library, b_library) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, found by walking over both lists of tokens."""
    if not text:
        return []
    spelling = byte_spelling()
    a = [(i, bytes(spelling[c] for c in a_library.id_to_token(i))) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in b_library.encode(text):
        piece = b_library.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in b) != (" " + text).encode():
        return []
    groups, a_end, b_end = [], 0, 0
    while a:
        left, right = [], []
        while not left or a_end != b_end:
            if a_end <= b_end:
                i, spelled = a.pop(0)
                left.append(i)
                a_end += len(spelled)
            else:
                i, spelled = b.pop(0)
                right.append(i)
                b_end += len(spelled)
        groups.append((left, right))
    return groups


def test_equals_walking_over_both_token_lists(spark):
    vocabulary, model = _files()
    a_library, b_library = Tokenizer.from_buffer(vocabulary), SentencePieceProcessor(model_proto=model)
    a_library.encode_special_tokens = True
    choose = random.Random(11)
    texts = ["".join(choose.choices(PARTS, k=choose.randrange(40))) for _ in range(1500)]
    texts += [None, "", " ", "   ", "a" * 3000, "a ▁ b", texts[5], texts[5]]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_a int")

    aligned = token_alignment.align_tokens(docs, vocabulary, model)
    rows = {row.doc_id: row for row in token_alignment.score_links(aligned, token_alignment.count_links(aligned)).collect()}
    expected = [_groups(text, a_library, b_library) for text in texts]
    count = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    assert len(rows) == len(texts)
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert rows[i].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[i]
        assert (rows[i].n_a, rows[i].n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (rows[i].n_groups, rows[i].n_links) == (len(groups), len(links))
        assert rows[i].count_sum == sum(count[link] for link in links)
        assert rows[i].n_best == sum(count[link] == highest[link[1]] for link in links)


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]])
def test_tables_without_tokens(spark, rows):
    aligned = token_alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *_files())
    scored = token_alignment.score_links(aligned, token_alignment.count_links(aligned)).collect()
    assert [tuple(row)[1:] for row in scored] == [(0, 0, 0, "", 0, 0, 0)] * len(rows)
