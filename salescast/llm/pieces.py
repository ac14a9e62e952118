"""Encode texts into the pieces of a SentencePiece vocabulary, and back, with weighted transducers.

Three transducers are compiled from the vocabulary and composed with each input:

* the normaliser puts one space before the text and writes spaces as ``▁``;
* the piece transducer has an arc for every piece at every place it matches;
* characters outside the vocabulary have arcs to the pieces of their bytes.

The vocabulary is of the merging kind: its scores order merges and do not add
up to the weight of a path. The order is therefore compiled into the arcs. Two
neighbouring pieces weigh nothing if merging their joint text yields exactly
these two, and infinitely much otherwise. One path through the composition has
finite weight, the shortest in the tropical semiring, and it is the encoding
that step-by-step merging gives. Searching it takes time linear in the text.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.text import in_slices
from salescast.session import ship_package
from salescast.sources.tables import scan_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# What a Python worker remembers from task to task, by vocabulary: the ids of recent chunks and which pieces
# may follow each other. An entry takes about 200 bytes, so this stays near 160 MB at most.
_REMEMBERED: dict[int, tuple[list[dict[str, bytes]], Callable[[str, str], bool]]] = {}
RECENT_CHUNKS = 240_000  # twice as many are kept: those in use since the last change of guard, and those before
KNOWN_PAIRS = 300_000


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_vocabulary(path: str) -> tuple[dict[str, tuple[int, float]], list[int], list[str]]:
    """Pieces with id and score, the ids of the 256 byte pieces, and the text of every id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize(" ﬁ  Å ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}Å{SPACE}":
        raise ValueError(f"{path} rewrites characters or drops spaces; only vocabularies that keep the text are supported")
    ids = range(model.vocab_size())
    texts = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return ({texts[i]: (i, model.get_score(i)) for i in plain}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], texts)


class PieceTransducer:
    """The composed transducers of one vocabulary; cheap to pickle, compiled where it is used."""

    def __init__(self, path: str):
        self.pieces, self.bytes, self.texts = read_vocabulary(path)
        # Merges never cross from a letter to a following space, nor a line end outside the vocabulary.
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError("pieces that cross word boundaries are not supported")
        self._halves = {p: halves for p in self.pieces if len(p) > 1 and (halves := self._last_merge(p))}
        self._compile()

    def __getstate__(self):
        return self.pieces, self.bytes, self.texts, self._halves

    def __setstate__(self, state):
        self.pieces, self.bytes, self.texts, self._halves = state
        self._compile()

    def _compile(self) -> None:
        self._order = {p: -score for p, (_, score) in self.pieces.items()}
        self._reach: dict[str, int] = {}  # longest piece by its first two characters
        for p in self._halves:
            self._reach[p[:2]] = max(len(p), self._reach.get(p[:2], 0))
        self._chunks = re.compile("\n| *[^ \n]+| +")
        self._known, self._finite = _REMEMBERED.setdefault(
            zlib.crc32("\n".join(self.texts).encode()), ([{}, {}], lru_cache(KNOWN_PAIRS)(self._may_follow)))
        self._byte_value = {i: b for b, i in enumerate(self.bytes)}
        self._is_byte = np.isin(np.arange(len(self.texts)), self.bytes)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes ``piece``; none if merging its characters ends elsewhere."""
        parts = list(piece)
        while len(parts) > 2:
            score, at = max(((joint[1], -i) for i in range(len(parts) - 1)
                             if (joint := self.pieces.get(parts[i] + parts[i + 1]))), default=(0, 1))
            if at > 0:
                return None
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts[0], parts[1]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``: no merge across their boundary came before those that made them.

        Merges are undone from the latest back, so each step compares one merge with its rival across the boundary.
        """
        order, halves = self._order, self._halves
        if left + right in order:
            return False
        while True:
            made_left = order[left] if len(left) > 1 else -1.0
            made_right = order[right] if len(right) > 1 else -1.0
            if made_left > made_right:
                left = halves[left][1]
                if order.get(left + right, made_left) < made_left:
                    return False
            elif made_right >= 0:
                right = halves[right][0]
                if order.get(left + right, made_right + 1) <= made_right:
                    return False
            else:
                return True

    def _shortest_path(self, text: str) -> list[str]:
        """The one path of finite weight, longest arcs first; places found to lead nowhere are not tried again."""
        halves, reach, finite, n = self._halves, self._reach, self._finite, len(text)
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        at, width = 0, reach.get(text[:2], 1)
        while at < n:
            left = path[-1] if path else ""
            while width:
                piece = text[at:at + width]
                if ((width == 1 or piece in halves) and (not left or finite(left, piece))
                        and (not dead or (at + width, piece) not in dead)):
                    break
                width -= 1
            if width:
                path.append(piece)
                at += len(piece)
                width = reach.get(text[at:at + 2], 1)
            else:
                dead.add((at, left))
                path.pop()
                at -= len(left)
                width = len(left) - 1
        return path

    def _ids(self, chunk: str) -> bytes:
        ids = array("i")
        for piece in self._shortest_path(chunk):
            known = self.pieces.get(piece)
            if known:
                ids.append(known[0])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of ``text``; none for NULL and empty texts."""
        if not text:
            return np.zeros(0, np.int32)
        recent, earlier = self._known
        # Chunks are remembered with plain spaces: in most texts they then take one byte a character.
        chunks = self._chunks.findall(" " + text.replace(SPACE, " "))
        out = list(map(recent.get, chunks))
        if None in out:
            for i, chunk in enumerate(chunks):
                if out[i] is None:
                    out[i] = recent.get(chunk) or earlier.get(chunk) or self._ids(chunk.replace(" ", SPACE))
                    if len(recent) >= RECENT_CHUNKS:
                        recent, earlier = self._known[:] = {}, recent
                    if len(chunk) <= 64:
                        recent[chunk] = out[i]
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: pieces joined, byte pieces read as UTF-8, the leading space removed."""
        ids = np.asarray(ids, dtype=np.int32)
        is_byte = self._is_byte[ids]
        texts, out, done = self.texts, [], 0
        ids = ids.tolist()
        ends = np.flatnonzero(np.diff(np.r_[False, is_byte, False])).tolist()
        for start, end in zip(ends[::2], ends[1::2]):
            out += map(texts.__getitem__, ids[done:start])
            out.append(bytes(self._byte_value[i] for i in ids[start:end]).decode("utf-8", "replace"))
            done = end
        out += map(texts.__getitem__, ids[done:])
        return "".join(out).replace(SPACE, " ")[1:]


def encode_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``piece_ids`` (array of int) and ``restored`` to ``doc_id`` of ``docs`` (``doc_id``, ``text``).

    ``restored`` tells whether decoding the ids gives the text again; it is
    false only for texts that themselves hold the character U+2581. NULL and
    empty texts have no ids. Repeated rows and other columns change nothing.
    """
    ship_package(docs.sparkSession)
    transducer = PieceTransducer(path or model_path())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [transducer.encode(t) for t in texts]
            restored = [transducer.decode(i) == (t or "") for i, t in zip(ids, texts)]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                 pa.array(restored)], ["doc_id", "piece_ids", "restored"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, piece_ids array<int>, restored boolean"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    encoded = encode_pieces(scan_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "restored", "piece_ids")
