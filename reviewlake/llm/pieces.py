"""SentencePiece vocabularies: encoding by Viterbi over an Aho-Corasick automaton, and decoding.

The automaton reads a text once. At each position its output links name every
piece that ends there, and each of them may improve the best score of that
position. Characters without a piece are spelled in byte pieces, so decoding
always gives back the exact text.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlake.llm.words import free_name
from reviewlake.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
CACHE_ENTRIES = 300_000

# Pieces hold spaces only at their start and no line feed, so none of them
# crosses from one of these segments into the next.
SEGMENT = re.compile(r"\n| *[^ \n]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores as natural log probabilities; ``spelling`` maps bytes to piece ids."""

    pieces: tuple[str | None, ...]
    scores: tuple[float, ...]
    spelling: tuple[int, ...]

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, piece in enumerate(self.pieces):
            if piece:
                found.add_word(piece, (len(piece), number, self.scores[number]))
        found.make_automaton()
        return found

    @cached_property
    def single(self) -> set[str]:
        """The characters that are pieces of their own."""
        return {piece for piece in self.pieces if piece and len(piece) == 1}

    @cached_property
    def decoded(self) -> list[bytes]:
        as_bytes = {piece: bytes([byte]) for byte, piece in enumerate(self.spelling)}
        return [as_bytes.get(number, (piece or "").encode()) for number, piece in enumerate(self.pieces)]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default the one in the folder TOKENIZER_DIR.

    Unigram models store log probabilities. BPE models store merge ranks,
    which become log probabilities by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    numbers = range(model.get_piece_size())
    plain = [not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n)) for n in numbers]
    pieces = tuple(model.id_to_piece(n).replace("▁", " ") if plain[n] else None for n in numbers)
    scores = np.array([model.get_score(n) for n in numbers])
    if scores.min() < -1000:
        ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
        scores = -np.log(ranks + 2.0)
        scores -= np.log(np.exp(scores).sum())
    spelling = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    return Vocabulary(pieces, tuple(scores.tolist()), spelling)


def best_pieces(vocabulary: Vocabulary, segment: str) -> list[int]:
    """The pieces of the segmentation with the highest total score."""
    if not vocabulary.single.issuperset(segment):
        return best_pieces_or_bytes(vocabulary, segment)
    best = [0.0] + [-math.inf] * len(segment)
    back = [(0, 0)] * (len(segment) + 1)
    for last, (size, piece, score) in vocabulary.automaton.iter(segment):
        start = last + 1 - size
        total = best[start] + score
        if total > best[last + 1]:
            best[last + 1] = total
            back[last + 1] = (start, piece)
    found = []
    at = len(segment)
    while at:
        at, piece = back[at]
        found.append(piece)
    return found[::-1]


def best_pieces_or_bytes(vocabulary: Vocabulary, segment: str) -> list[int]:
    """Spell the characters without a piece in bytes, and segment what lies between them.

    No piece holds such a character, so the parts do not depend on each other.
    """
    found: list[int] = []
    for unknown, run in itertools.groupby(segment, lambda char: char not in vocabulary.single):
        part = "".join(run)
        found += [vocabulary.spelling[b] for b in part.encode()] if unknown else best_pieces(vocabulary, part)
    return found


# Encoded segments by vocabulary; a Python worker keeps them between its tasks.
_CACHES: dict[int, dict[str, bytes]] = {}


class SegmentCache(dict):
    """Remembers the ids of segments as packed integers, up to a fixed number of entries."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, segment: str) -> bytes:
        packed = array("i", best_pieces(self.vocabulary, segment)).tobytes()
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(segment) <= 64:
            self[segment] = packed
        return packed


def segment_cache(vocabulary: Vocabulary) -> SegmentCache:
    name = hash((vocabulary.pieces[-1], len(vocabulary.pieces), vocabulary.scores))
    if name not in _CACHES:
        _CACHES[name] = SegmentCache(vocabulary)
    return _CACHES[name]


def encode_text(cache: SegmentCache, text: str) -> np.ndarray:
    """Piece ids of a text; like any word, its first one is marked by a space before it."""
    if not text:
        return np.empty(0, np.int32)
    return np.frombuffer(b"".join(map(cache.__getitem__, SEGMENT.findall(" " + text))), np.int32)


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of a sequence of piece ids, without the space that marks its start."""
    return b"".join(map(vocabulary.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def with_fields(df: DataFrame, *added: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([*df.schema.fields, *[T.StructField(name, kind) for name, kind in added]])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``restored`` (decoding them gives back the text) to ``docs``.

    An empty text has no ids; a null text has null ids and counts as restored.
    Clashing column names of the input are kept, the new ones get underscores.
    """
    ship_package(docs.sparkSession)
    ids_name, restored_name = free_name(docs, "piece_ids"), free_name(docs, "restored")
    schema = with_fields(docs, (ids_name, T.ArrayType(T.IntegerType())), (restored_name, T.BooleanType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = segment_cache(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = batch.column(text).to_pylist()
                ids = [None if t is None else encode_text(cache, t) for t in texts]
                restored = [t is None or decode_ids(cache.vocabulary, i) == t for t, i in zip(texts, ids)]
                lists = pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, pa.array(restored)], names=[*batch.schema.names, ids_name, restored_name]
                )

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of the piece ids; null ids give a null text."""
    ship_package(encoded.sparkSession)
    name = free_name(encoded, "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = (x.values.to_numpy() if x.is_valid else None for x in batch.column(ids))
            texts = pa.array([None if x is None else decode_ids(vocabulary, x) for x in lists], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, name])

    return encoded.mapInArrow(run, with_fields(encoded, (name, T.StringType())))
