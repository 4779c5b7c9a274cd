"""Utilities for reading the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from supplycast.errors import InputError, SettingError
from supplycast.llm.chunks import CLOSING_PUNCTUATION
from supplycast.sources.storage import Storage

# Precomposed Latin, Greek and Cyrillic letters with a single lowercase form in every Unicode version.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


def encode_byte_level(text: str) -> str:
    """Encode text in the alphabet used by byte-level vocabularies."""
    return text.encode().decode("latin-1").translate(BYTE_ALPHABET)


def decode_byte_level(encoded: str) -> bytes:
    """Decode the output of :func:`encode_byte_level` to raw bytes."""
    return encoded.translate(_CHAR_TO_BYTE).encode("latin-1")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise SettingError("Name the folder of tokenizer files, or set TOKENIZER_DIR.")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from the local or cluster file system. Executors do not need a copy."""
    if Path(path).is_file():
        return Path(path).read_text("utf-8")
    if not Storage(spark).exists(path):
        raise InputError(f"There is no tokenizer file at {path}.")
    return Storage(spark).read_text(path)


def added_tokens_are_chunk_safe(config: Mapping[str, Any]) -> bool:
    """Return True if no added token can match inside a word, span a chunk boundary or depend on text beyond it."""
    return not any(
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or token["content"].isalpha()
        or re.search(rf"[\s{CLOSING_PUNCTUATION}]", token["content"])
        for token in config["added_tokens"]
    )
