"""SentencePiece ids of whole texts, and texts of ids.

No piece of a model trained with whitespace splitting holds a space after
another character, so no merge crosses from one space-marked word to the next.
Each Python worker therefore keeps a table of the distinct marked words it has
met, segments every one of them once, and puts a text's ids together from the
table in word order.  The ids equal those of encoding the text in one piece.

Ids are kept as BINARY, four little-endian bytes an id, the form in which
training jobs store them.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.words import WordTable

SPACE_MARK = "▁"
ID_BYTES = 4
_MARKED_WORD = re.compile(" +[^ ]*")


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _word_ids(model: bytes) -> WordTable:
    """Packed ids by marked word; keys leave out the word's first space."""
    processor = _processor(model)
    lone_mark = processor.piece_to_id(SPACE_MARK)
    return WordTable(lambda word: _packed(processor.encode(word) if word else [lone_mark]))


def marked_words(text: str) -> list[str]:
    """The words of a text with the spaces before them, less one space each."""
    text = text.replace(SPACE_MARK, " ")
    if "  " in text or text.startswith(" "):
        return [word[1:] for word in _MARKED_WORD.findall(" " + text)]
    return text.split(" ") if text else []


def read_model(path: str) -> bytes:
    """A model file's content, checked to suit segmentation word by word."""
    with open(path, "rb") as file:
        model = file.read()
    processor = _processor(model)
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    crossing = next((piece for piece in pieces if re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece)), None)
    if crossing is not None:
        raise ValueError(f"{path}: piece {crossing!r} crosses a word boundary")
    return model


def encode(text: Column, model: bytes) -> Column:
    """Ids of each text with begin and end ids, as BINARY.

    NULL counts as an empty text, which has the begin and end ids only.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        table, processor = _word_ids(model), _processor(model)
        begin, end = _packed([processor.bos_id()]), _packed([processor.eos_id()])
        packed = (
            b"".join((begin, *map(table.__getitem__, marked_words(text.as_py() or "")), end))
            for text in texts
        )
        return pa.array(packed, pa.binary())

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that a column of packed ids stands for; NULL gives an empty text."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        processor = _processor(model)
        texts = (
            processor.decode(np.frombuffer(packed.as_py() or b"", dtype="<u4").tolist())
            for packed in column
        )
        return pa.array((text or "" for text in texts), pa.string())

    return text(ids)


def count(ids: Column) -> Column:
    """Number of ids in a column of packed ids."""
    return (F.octet_length(ids) / ID_BYTES).cast("long")
