"""SentencePiece encoding that keeps each piece's place in the original text.

A SentencePiece model first normalises a text: at each position the longest
prefix found in the model's compiled character map is replaced, blanks are
trimmed where the model asks for it, and spaces become a visible mark. This
module does that step itself and records, for every normalised byte, the source
byte it came from; after segmentation each piece is projected through that
record to a byte span of the original text.

Segmentation runs on short stretches that no piece can cross (a new word mark,
a line feed), so each distinct stretch is encoded once per task and then looked up.

Defined results: a null or empty text has only the begin and end ids and decodes
to an empty text; the begin, end and leading blank pieces have empty spans.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from sentencepiece import sentencepiece_model_pb2

from heliofeat.llm.batches import map_texts
from heliofeat.tables import read_table

MARK = "▁"
CACHED_STRETCHES = 200_000
LONGEST_CACHED = 60
USER_DEFINED, BYTE = 4, 6


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie and its zero-ended strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.strings = compiled[4 + size:]

    def longest(self, source: bytes, begin: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at ``begin``."""
        found, node = None, _child_base(self.units[0])
        for at in range(begin, len(source)):
            node ^= source[at]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != source[at]:
                break
            node ^= _child_base(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = at + 1 - begin, self.strings[value:self.strings.index(b"\0", value)]
        return found


def _child_base(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """One model's normaliser, segmentation and decoder."""

    def __init__(self, model_path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError("piece spans need a model with byte fallback")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.mark = MARK.encode() if self.rules.escape_whitespaces else b" "
        self.widths = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in model.pieces], np.int64)
        names = [p.piece for p in model.pieces if p.type != BYTE]
        separable = not any(MARK in name.lstrip(MARK) for name in names) and all(p.type != USER_DEFINED for p in model.pieces)
        lines = not any("\n" in name and len(name) > 1 for name in names)
        self.stretch = re.compile((f"\n|{MARK}*[^{MARK}\n]+|{MARK}+" if lines else f"{MARK}*[^{MARK}]+|{MARK}+") if separable else "(?s:.+)")
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the source byte offset of each of them and of the end."""
        source = text.encode()
        data, origin = np.frombuffer(source, np.uint8), np.arange(len(source))
        if self.map:
            data, origin = self._mapped(source)
        end = len(source)
        if self.rules.remove_extra_whitespaces and len(data):
            space = data == 0x20
            keep = ~space | ~np.concatenate([[True], space[:-1]])
            if space[-1]:
                solid = np.flatnonzero(~space)
                last = solid[-1] + 1 if len(solid) else 0
                end, keep[last:] = int(origin[last]), False
            data, origin = data[keep], origin[keep]
        if not len(data):
            return b"", np.array([end])
        lead = self.mark if self.rules.add_dummy_prefix else b""
        widths = np.where(data == 0x20, len(self.mark), 1)
        first = int(origin[0])
        return lead + data.tobytes().replace(b" ", self.mark), np.concatenate([np.full(len(lead), first), np.repeat(origin, widths), [end]])

    def _mapped(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes after replacing the longest mapped prefix at each position, with their source offsets."""
        parts, sizes, begins, at = [], [], [], 0
        while at < len(source):
            found = self.map.longest(source, at)
            if not found:
                lead = source[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = size, source[at:at + size]
            parts.append(found[1])
            sizes.append(len(found[1]))
            begins.append(at)
            at += found[0]
        return np.frombuffer(b"".join(parts), np.uint8), np.repeat(np.array(begins, np.int64), sizes)

    def ids(self, normalised: list[str]) -> list[np.ndarray]:
        """Piece ids of each normalised text."""
        stretches = [self.stretch.findall(text) for text in normalised]
        if len(self.known) > CACHED_STRETCHES:
            self.known = {}
        new = list(set().union(*stretches) - self.known.keys())
        self.known.update(zip(new, [array("I", ids).tobytes() for ids in self.segmenter.encode(new, num_threads=1)]))
        packed = [b"".join(map(self.known.__getitem__, text)) for text in stretches]
        for stretch in new:
            if len(stretch) > LONGEST_CACHED:
                del self.known[stretch]
        return [np.frombuffer(ids, np.uint32) for ids in packed]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids with begin and end ids, and each id's first and past-the-end source byte."""
        normalised = [self.normalise(text) for text in texts]
        encoded = []
        for inner, (_, origin) in zip(self.ids([data.decode() for data, _ in normalised]), normalised):
            bounds = np.zeros(len(inner) + 3, np.int64)
            np.cumsum(self.widths[inner], out=bounds[2:-1])
            bounds[-1] = bounds[-2]
            edges = origin[bounds]
            edges[0] = edges[1] = 0
            encoded.append((np.concatenate([[self.decoder.bos_id()], inner, [self.decoder.eos_id()]]), edges[:-1], edges[1:]))
        return encoded

    def columns(self, texts: list[str]) -> list[pa.Array]:
        encoded = self.encode(texts)
        decoded = self.decoder.decode([ids.tolist() for ids, _, _ in encoded], num_threads=1)
        packed = [pa.array([numbers.astype("<u4").tobytes() for numbers in column], pa.binary()) for column in zip(*encoded)]
        return [pa.array([len(ids) for ids, _, _ in encoded], pa.int64()), *packed, pa.array(decoded, pa.string())]


@lru_cache(maxsize=2)
def _encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode_pieces(docs: DataFrame, model_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text.

    Returns the ``keep`` columns, ``n_tokens``, ``ids`` (with begin and end ids),
    ``span_begins`` and ``span_ends`` (byte offsets of each id's stretch of the
    original UTF-8 text) and ``decoded``. The three lists are packed as
    little-endian unsigned 32-bit numbers; ``unpacked`` turns one into an array.
    """
    schema = {"n_tokens": "bigint", "ids": "binary", "span_begins": "binary", "span_ends": "binary", "decoded": "string"}
    return map_texts(docs, text_col, keep, lambda: _encoder(model_path).columns, schema)


@F.pandas_udf(ArrayType(LongType()))
def unpacked(packed: pd.Series) -> pd.Series:
    """Numbers of a packed list column as an array."""
    return packed.map(lambda value: np.frombuffer(value, "<u4").astype(np.int64))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), model, ["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
