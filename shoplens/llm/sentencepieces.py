"""SentencePiece encoding and decoding that segments each distinct word once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.batches import text_slices

MARK = "▁"
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Bytes of words, ids and texts that a worker process keeps, with about 200 for the objects of each
# word; a full table is emptied, which costs time, never results.
TABLE_BYTES = 30_000_000


class ChunkTable:
    """Ids and text of each distinct marked word of one model.

    Pieces have the white-space marker at their start only, so no merge joins two marked
    words and each can be segmented alone. Texts of a model with other pieces, or without a
    marker at their start, are segmented whole. Words are kept without their first marker,
    ids as the bytes of 32-bit integers, and decoded texts where they differ from the word.
    """

    def __init__(self, model: bytes, decodes: bool = True) -> None:
        from sentencepiece import SentencePieceProcessor

        self.decodes, self.size = decodes, 0
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = self.model.normalize("a") == f"{MARK}a" and not any(MARK in x.lstrip(MARK) for x in pieces)
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def _cut(self, text: str) -> list[str]:
        """The marked words of a text; several markers in a row belong to the word behind."""
        marked = self.model.normalize(text)
        if MARK + MARK in marked or marked.endswith(MARK):
            return [x[1:] for x in CHUNK.findall(marked)]
        return marked.split(MARK)[1:]

    def _segment(self, words: set[str]) -> None:
        """Add distinct words to the table."""
        if self.size > TABLE_BYTES:
            self.ids.clear()
            self.texts.clear()
            self.size = 0
        missing = [x for x in words if x not in self.ids]
        found = self.model.encode([x.replace(MARK, " ") for x in missing], num_threads=1)
        if "" in missing:  # a lone marker: the library adds none to an empty text
            found[missing.index("")] = self.model.encode("a ")[len(self.model.encode("a")) :]
        for word, ids in zip(missing, found, strict=True):
            self.ids[word] = array("i", ids).tobytes()
            self.size += 200 + 2 * len(word) + 4 * len(ids)
        if self.decodes:
            for word, text in zip(missing, self.model.decode(found), strict=True):
                if text != word:
                    self.texts[word] = text
                    self.size += 200 + 2 * len(text)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """All ids of each text, and what they decode to, if the table ``decodes``."""
        if not self.splits:
            ids = self.model.encode(texts, num_threads=1)
            return [np.array(x, np.int32) for x in ids], self.model.decode(ids) if self.decodes else []
        cut = [self._cut(text) for text in texts]
        self._segment(set().union(*cut))
        ids = [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32) for words in cut]
        if not self.decodes:
            return ids, []
        changed = self.texts
        return ids, [" ".join(words if changed.keys().isdisjoint(words) else [changed.get(x, x) for x in words]) for words in cut]


def encode_pieces(docs: DataFrame, model: bytes, decode: bool = True) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of the whole ``text``, and ``decoded``, their text.

    ``model`` is the content of a SentencePiece model file. The ids equal those of the
    library's ``encode`` without begin and end ids, and ``decoded`` is its ``decode(ids)``.
    Null and empty texts have no ids and decode to an empty text. Existing columns named ids
    or decoded are replaced. Without ``decode`` there is no ``decoded``, which saves its memory.
    """
    docs = docs.drop("ids", "decoded")
    results = [T.StructField("ids", T.ArrayType(T.IntegerType())), *[T.StructField("decoded", T.StringType())] * decode]
    schema = T.StructType([*docs.schema.fields, *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model, decode)
        for part in text_slices(batches, "text"):
            found, texts = table.encode([text or "" for text in part.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found))
            columns = [*part.columns, ids, *[pa.array(texts, pa.string())] * decode]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)
