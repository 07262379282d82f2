"""Byte-level BPE encoding with the ``tokenizers`` library, caching the token IDs of each distinct word."""

import codecs
import json
import string
from array import array
from itertools import count

import numpy as np
from tokenizers import Tokenizer

from cartlake.llm.word_cache import CachedWordEncoder

# The final UTF-8 byte of each whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def byte_bpe_encoder(definition: bytes) -> CachedWordEncoder:
    """Build an encoder from a JSON tokenizer definition, matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into words only for the standard byte-level pre-tokenizer. Other tokenizers receive whole texts.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_standard = _uses_standard_pretokenizer(config)
    alphabet = _build_byte_alphabet()
    apply_bpe = tokenizer.model.tokenize

    def encode_word(word: bytes) -> list[int]:
        text = word.decode()
        # Skip pre-tokenization for a run of letters: it would not be split, and that step dominates the library's cost.
        if is_standard and text.removeprefix(" ").isalpha():
            return [
                token.id
                for token in apply_bpe(
                    codecs.charmap_decode(word, "strict", alphabet)[0]
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    split_table = (
        _build_safe_split_table(config["added_tokens"])
        if is_standard
        else np.zeros((256, 256), bool)
    )
    return CachedWordEncoder(
        split_table,
        lambda words: [array("i", encode_word(word)).tobytes() for word in words],
    )


def _uses_standard_pretokenizer(config: dict) -> bool:
    pretokenizer = config["pre_tokenizer"] or {}
    has_conflicting_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].replace(" ", "a").isalpha()
        for token in config["added_tokens"]
    )
    is_byte_level = (
        pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer["add_prefix_space"]
    )
    return is_byte_level and not has_conflicting_tokens and not config["normalizer"]


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, count(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _build_safe_split_table(added_tokens: list[dict]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the standard pre-tokenizer always splits, regardless of context.

    It splits between a visible character and a space, and between a letter and punctuation or a newline.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[:, ord(" ")] = True
    split_table[_WHITESPACE_LAST_BYTES, ord(" ")] = False
    split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?\n"))] = True
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = False
    return split_table
