"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

An Aho-Corasick automaton over all pieces runs once over a text. Wherever it reports the
pieces that end at a character, the best score up to their starts gives the best score there,
so one pass finds the segmentation of highest total score. Characters that are no piece
become bytes where the others cannot do without them, and so does the character that stands
for a space when a text holds it, so decoding returns every text exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from logstrand.llm.hashing import slices

SPACE = "▁"
#: Score of places that no piece has reached yet.
UNREACHED = -1e300
#: Parts of a text whose pieces a worker remembers, and the most characters of such a part.
REMEMBERED, LONGEST = 1 << 17, 48
#: Bytes of text that are coded at a time, unless one text is longer.
CODED = 1 << 20


class PieceCoder:
    """Encodes and decodes single texts with the pieces of a model file's contents."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        self.texts: list[bytes] = []
        self.sizes = [1] * source.vocab_size()
        self.bytes = [0] * 256
        self.automaton = ahocorasick.Automaton()
        inner = False
        scores = np.array([source.get_score(i) for i in range(source.vocab_size())])
        if (scores == np.round(scores)).all():
            # Merge ranks, 0, -1, -2, ..., are no log-probabilities; frequencies fall about as 1 / rank.
            scores = -np.log((2 - np.minimum(scores, 0)) * np.log(len(scores) + 1))
        for i in range(source.vocab_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.texts.append(b"")
            else:
                self.sizes[i] = len(piece)
                self.automaton.add_word(piece, (i, len(piece), float(scores[i])))
                self.texts.append(piece.replace(SPACE, " ").encode())
                inner |= SPACE in piece.lstrip(SPACE)
        self.automaton.make_automaton()
        self.lengths = np.array([len(t) for t in self.texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(self.texts), np.uint8)
        # No piece goes on from a word into the next space, so words can be encoded one by one.
        self.parts = re.compile(".+" if inner else " +[^ ]*|[^ ]+", re.DOTALL)
        self._remembered = lru_cache(REMEMBERED)(self._best_pieces)

    def _best_pieces(self, part: str) -> bytes:
        """The pieces of highest total score, as 4-byte ids; where scores tie, the first one reported."""
        n = len(part)
        best, last = [0.0] + [UNREACHED] * n, [-1] * (n + 1)
        text = part.replace(SPACE, "\0").replace(" ", SPACE)
        for end, (i, length, score) in self.automaton.iter(text):
            end += 1
            score += best[end - length]
            if score > best[end]:
                best[end], last[end] = score, i
        if best[n] <= UNREACHED / 2:
            return self._with_bytes(part, text)
        found = array("i")
        while n:
            i = last[n]
            found.append(i)
            n -= self.sizes[i]
        found.reverse()
        return found.tobytes()

    def _with_bytes(self, part: str, text: str) -> bytes:
        """The best pieces of a part that has characters without a piece: those become bytes."""
        alone = {c for c in set(text) if c not in self.automaton}
        cut = re.split("([" + re.escape("".join(alone)) + "])", text)
        found, at = [], 0
        for run in cut:
            own = part[at : at + len(run)]
            at += len(run)
            if run in alone:
                found.append(array("i", [self.bytes[b] for b in own.encode()]).tobytes())
            elif run:
                found.append(self._best_pieces(own))
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a text, which is taken to begin with a space."""
        parts = self.parts.findall(" " + text) if text else []
        found = [self._remembered(p) if len(p) <= LONGEST else self._best_pieces(p) for p in parts]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding put before it."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())
        return self.letters[at].tobytes().decode("utf-8", "replace")[1:]


@lru_cache(1)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each text; null stays null, an empty text has no pieces.

    ``ids_col`` must be a name that ``docs`` does not have yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [None if t is None else coder.encode(t) for t in part[text_col].to_pylist()]
                ids = pa.array(rows, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, ids_col])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of piece ids; null stays null.

    ``text_col`` must be a name that ``docs`` does not have yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [coder.decode(x.values.to_numpy()) if x.is_valid else None for x in part[ids_col]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text_col]
                )

    return docs.mapInArrow(decode, StructType([*docs.schema.fields, StructField(text_col, StringType())]))


def read_model(path: str | None = None) -> bytes:
    """The contents of a model file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """The pieces of every document and whether they decode to the very same text.

    Both ways run in one pass, so each task needs one worker and the pieces do not travel between two.
    A null text has null for its pieces and their number, and counts as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for part in slices(batch, "text", CODED):
                texts = part["text"].to_pylist()
                ids = [None if t is None else coder.encode(t) for t in texts]
                same = [t is None or coder.decode(i) == t for t, i in zip(texts, ids, strict=True)]
                columns = {
                    "doc_id": part["doc_id"],
                    "n_pieces": pa.array([None if i is None else len(i) for i in ids], pa.int64()),
                    "pieces": pa.array(ids, pa.list_(pa.int32())),
                    "restored": pa.array(same, pa.bool_()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, n_pieces long, pieces array<int>, restored boolean")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents and decode them again."""
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(model_path))
