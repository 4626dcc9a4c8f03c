"""What the ids of public tokenizers stand for."""

from __future__ import annotations

from functools import lru_cache


def byte_spelling() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: printable Latin-1 characters stand for themselves, the rest for U+0100 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=1)
def token_bytes(vocabulary: bytes) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary of the tokenizers library, added tokens as they are spelled."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    spelling = byte_spelling()
    added = {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
    ids = tokenizer.get_vocab()
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = added[i] if i in added else bytes(spelling[c] for c in token)
    return tokens
