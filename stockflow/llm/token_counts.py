"""Exact token counts without materializing all of a long text's token ids at once."""

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm.batching import batch_by_size
from stockflow.llm.frames import sanitize_text
from stockflow.llm.vocabulary import load_tokenizer

_WHITESPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"


class _SentencePieceCounter:
    """SentencePiece token counter. Allows splits between characters that no piece spans."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        self._joined = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def may_cut(self, text: str, pos: int) -> bool:
        bigram = text[pos - 1 : pos + 1]
        if (
            bigram[0].isspace()
            or bigram.replace(" ", _WHITESPACE_PIECE) in self._joined
        ):
            return False
        context = text[max(pos - 2, 0) : pos + 2]
        return self._model.normalize(context).endswith(
            context.replace(" ", _WHITESPACE_PIECE)
        )


class _HuggingFaceCounter:
    """Hugging Face token counter. Allows splits between words if the pre-tokenizer splits there."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        probe = (
            tokenizer.normalizer.normalize_str("a b") if tokenizer.normalizer else "a b"
        )
        words = (
            tokenizer.pre_tokenizer.pre_tokenize_str(probe)
            if tokenizer.pre_tokenizer
            else []
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_words = len(words) > 1 and not any(
            " " in token.content for token in added_tokens
        )

    def lengths(self, texts: list[str]) -> list[int]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def may_cut(self, text: str, pos: int) -> bool:
        is_word_boundary = text[pos] == " " and text[pos - 1 : pos + 2 : 2].isalnum()
        return self._cuts_words and is_word_boundary


class _TextChunk(NamedTuple):
    """A text chunk whose token count is added to or subtracted from its row's total."""

    row: int
    sign: int
    text: str


def _chunk_text(
    row: int,
    text: str,
    counter: _SentencePieceCounter | _HuggingFaceCounter,
    chunk_size: int,
) -> Iterator[_TextChunk]:
    """Split ``text`` at the first safe boundary after every ``chunk_size`` characters.

    Tokenizers treat the start of a text specially, so each later chunk is prefixed with the
    preceding character, and that character's standalone token count is subtracted.
    """
    start, end = 0, chunk_size
    while end < len(text):
        if counter.may_cut(text, end):
            yield _TextChunk(row, 1, text[start:end])
            yield _TextChunk(row, -1, text[end - 1])
            start, end = end - 1, end + chunk_size
        else:
            end += 1
    yield _TextChunk(row, 1, text[start:])


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    batch_bytes: int = 1 << 20,
    chunk_chars: int = 4096,
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, without adding special tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. An Arrow
    UDF splits long texts at boundaries that no token can span, encodes the chunks in batches of
    ``batch_bytes`` and returns only the counts. No shuffle is required.

    A null or empty text has zero tokens. All rows, including duplicates, and all columns are
    preserved; an existing ``n_tokens`` column is replaced. Empty input gives empty output.
    """
    if tokenizer_path.endswith(".model"):
        counter_cls = _SentencePieceCounter
        tokenizer = SentencePieceProcessor(
            model_proto=Path(tokenizer_path).read_bytes()
        )
    else:
        counter_cls, tokenizer = _HuggingFaceCounter, load_tokenizer(tokenizer_path)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("long")
    def token_count(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(broadcast_tokenizer.value)
        for texts in arrays:
            counts = np.zeros(len(texts), np.int64)
            chunks = (
                chunk
                for row, value in enumerate(texts)
                for chunk in _chunk_text(row, value.as_py(), counter, chunk_chars)
            )
            for batch in batch_by_size(
                chunks, lambda chunk: len(chunk.text.encode()), batch_bytes
            ):
                rows, signs, chunk_texts = map(list, zip(*batch))
                np.add.at(
                    counts, rows, np.multiply(signs, counter.lengths(chunk_texts))
                )
            yield pa.array(counts)

    return docs.withColumn("n_tokens", token_count(sanitize_text(text)))
