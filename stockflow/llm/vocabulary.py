"""Load tokenizers and split text at word boundaries that are safe for byte-level BPE.

Tokenizer files are read on the driver and broadcast, so executors need no local copy.
"""

import json
import os
import struct

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import split
from tokenizers import Tokenizer

from stockflow.llm.frames import sanitize_text

# Tokens never cross a text-to-whitespace or letter-to-punctuation boundary.
_WORD_BOUNDARY = r"(?=[ \n.,;])(?:(?<=\p{L})|(?=\s)(?<![\t-\r\x85\p{Z}]))"

ID_BYTES = 4

# The vocabulary's byte-to-Unicode mapping: printable bytes map to themselves, and the rest map to
# consecutive code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a ``.json`` file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_byte_level_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer, raising ValueError if :func:`split_words` could change its token ids."""
    tokenizer = load_tokenizer(path)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    unsafe_tokens = [
        token
        for token in config["added_tokens"]
        if any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        or token["content"].strip().isalpha()
        or regex.search(_WORD_BOUNDARY, token["content"], pos=1)
    ]
    if (
        config["normalizer"]
        or unsafe_tokens
        or not required.items() <= pre_tokenizer.items()
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that encodes word by word"
        )
    return tokenizer


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving whitespace so that concatenation restores the text."""
    return split(sanitize_text(text), _WORD_BOUNDARY)


def id_bytes(*ids: int) -> bytes:
    """Serialize token ids as consecutive little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    """Tokenize each word and serialize its token ids with :func:`id_bytes`.

    Pre-tokenization never splits a run of Basic Multilingual Plane letters, so these words go
    directly to the BPE model, which is three times as fast as the full tokenizer pipeline.
    """
    bpe_tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if word.removeprefix(" ").isalpha() and max(word) <= "\uffff":
            byte_level_word = word.encode().decode("latin-1").translate(BYTE_ALPHABET)
            return [token.id for token in bpe_tokenize(byte_level_word)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return pa.array(
        [id_bytes(*encode_word(word)) for word in words.to_pylist()], pa.binary()
    )
