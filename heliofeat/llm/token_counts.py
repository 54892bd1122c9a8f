"""Counting byte-level BPE tokens with finite-state transducers, without building the tokens.

Two deterministic transducers are compiled from the tokenizer file:

* ``WordTransducer`` cuts a text into words. Its input symbols are character
  classes with one look-ahead; it has eight states. The text is cut into chunks
  of equal length, all chunks are run at once from every state, which gives each
  chunk a map from entry state to exit state, and a parallel prefix scan composes
  the maps, so every chunk's true entry state is known.
* ``CountTransducer`` reads a word byte by byte. A transition is annotated with
  the change of the token count it causes. States are made when first reached: a
  state holds the positions from which a token may still grow, each with the
  token that ends there. BPE output is locally checkable (a token sequence is the
  tokenizer's own exactly if each neighbouring pair is), so that is all the past
  a continuation can depend on.

Defined results: a null or empty text has 0 tokens; an added special token that
occurs inside a text counts as one, as in the tokenizers library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.batches import map_texts
from heliofeat.tables import read_table

CHUNK = 256
CACHED_WORDS = 400_000
CACHED_STATES = 200_000

# States of the word transducer: between words; inside letters, digits, other signs
# or blanks; after a single space that joins the next word; one or two characters
# left of a contraction.
FREE, LETTERS, DIGITS, SIGNS, BLANKS, SPACE, ONE_LEFT, TWO_LEFT = range(8)
# Symbols: the three kinds of visible character; an apostrophe before a one- or
# two-letter contraction; a blank before another blank or the end; the last space
# and the last other blank before a visible character; the break between two texts.
LETTER, DIGIT, SIGN, SHORT, LONG, INNER_BLANK, LAST_SPACE, LAST_BLANK, BREAK = range(9)
BREAK_SIGN = "\ud800"  # half of a surrogate pair, which no text can hold


def _word_table() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word starts, for each state and symbol."""
    target = np.array([LETTERS, DIGITS, SIGNS, ONE_LEFT, TWO_LEFT, BLANKS, SPACE, FREE, FREE], np.uint8)
    move, starts = np.tile(target, (8, 1)), np.ones((8, 9), bool)
    for state, symbols in ((LETTERS, [LETTER]), (DIGITS, [DIGIT]), (SIGNS, [SIGN, SHORT, LONG]), (BLANKS, [INNER_BLANK]), (SPACE, [LETTER, DIGIT, SIGN, SHORT, LONG])):
        starts[state, symbols] = False
    for state in (SIGNS, SPACE):
        move[state, [SHORT, LONG]] = SIGNS
    move[ONE_LEFT], move[TWO_LEFT] = FREE, ONE_LEFT
    starts[[ONE_LEFT, TWO_LEFT]] = False
    return move, starts


class WordTransducer:
    """Word starts of joined texts under the byte-level tokenizer's split rule."""

    def __init__(self):
        self.move, self.starts = _word_table()
        every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
        self.kinds = np.full(0x110000, SIGN, np.uint8)
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", INNER_BLANK)):
            for match in regex.finditer(pattern, every):
                self.kinds[match.start():match.end()] = kind
        self.kinds[ord(BREAK_SIGN)] = BREAK

    def symbols(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        blank = kinds == INNER_BLANK
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & (kinds[1:] != BREAK))
        kinds[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
        quotes = np.flatnonzero(points == ord("'"))
        if len(quotes):
            one, two = (np.append(points, [0, 0])[quotes + ahead] for ahead in (1, 2))
            pair = one * 0x110000 + two
            kinds[quotes[np.isin(pair, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
            kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        return kinds

    def word_starts(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        size = -(-len(points) // CHUNK) * CHUNK
        symbols = np.zeros(size, np.uint8)
        symbols[:len(points)] = self.symbols(points)
        chunks = symbols.reshape(-1, CHUNK).T
        maps = np.tile(np.arange(8, dtype=np.uint8)[:, None], (1, chunks.shape[1]))
        if chunks.shape[1] > 1:
            for column in chunks:
                maps = self.move[maps, column]
        state = entry_states(maps)
        begins = np.empty(chunks.shape, bool)
        for at, column in enumerate(chunks):
            begins[at] = self.starts[state, column]
            state = self.move[state, column]
        return np.flatnonzero(begins.T.ravel()[:len(points)])


def entry_states(maps: np.ndarray) -> np.ndarray:
    """State in which each chunk is entered, from all chunks' state maps by a prefix scan.

    ``maps[s, c]`` is the state after chunk ``c`` when entered in state ``s``. Each
    round composes every map with the one ``step`` chunks before it.
    """
    composed, step = maps.copy(), 1
    while step < maps.shape[1]:
        composed[:, step:] = np.take_along_axis(composed[:, step:], composed[:, :-step].astype(np.intp), axis=0)
        step *= 2
    return np.concatenate([[FREE], composed[FREE, :-1]]).astype(np.uint8)


class CountTransducer:
    """Token count of one word's bytes."""

    def __init__(self, vocabulary: dict[bytes, int], merges: dict[tuple[bytes, bytes], int]):
        self.vocabulary, self.merges = vocabulary, merges
        self.halves = {a + b: (a, b, rank) for (a, b), rank in merges.items()}
        self.prefixes = {token[:n] for token in vocabulary for n in range(1, len(token))}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.reset()

    def reset(self) -> None:
        self.states = [((b"", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Parts that touch the token's first (0) or last (1) byte while it is built, each with the rank that ends it."""
        if (token, side) not in self.edges:
            parts, end = [(token, 1 << 60)], token
            while end in self.halves:
                rank, end = self.halves[end][2], self.halves[end][side]
                parts.append((end, rank))
            self.edges[token, side] = parts
        return self.edges[token, side]

    def neighbours(self, left: bytes | None, right: bytes) -> bool:
        """Whether the tokenizer would leave the two tokens side by side: no merge across comes first."""
        if left is None:
            return True
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state and the change of the token count."""
        grown = [(tail + bytes([byte]), last, count) for tail, last, count in self.states[state]]
        token, total = next((tail, count + 1) for tail, last, count in grown if tail in self.vocabulary and self.neighbours(last, tail))
        live = [(tail, last, count - total) for tail, last, count in grown if tail in self.prefixes]
        key = (*live, (b"", token, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], total

    def count(self, word: bytes) -> int:
        if len(self.states) > CACHED_STATES:
            self.reset()
        state = total = 0
        for byte in word:
            edge = self.moves.get(state << 8 | byte)
            if edge is None:
                edge = self.moves[state << 8 | byte] = self.move(state, byte)
            state, change = edge
            total += change
        return total


def _byte_signs() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(0x100) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class TokenCounter:
    """Token counts of texts for one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE files without a normaliser or a leading space are supported")
        signs = _byte_signs()
        special = [token["content"] for token in spec["added_tokens"]]
        plain = lambda token: bytes(signs[c] for c in token)
        vocabulary = {plain(token): number for token, number in spec["model"]["vocab"].items() if token not in special}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        self.counts = CountTransducer(vocabulary, {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(pairs)})
        self.words = WordTransducer()
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        cut = [self.special.subn(BREAK_SIGN, text) for text in texts]
        joined = BREAK_SIGN.join(["", *(text for text, _ in cut)])
        starts = self.words.word_starts(joined)
        ends = [*starts[1:].tolist(), len(joined)]
        words = [joined[begin:end] for begin, end in zip(starts.tolist(), ends)]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        self.known[BREAK_SIGN] = 0
        for word in set(words) - self.known.keys():
            self.known[word] = self.counts.count(word.encode())
        totals = np.concatenate([[0], np.cumsum([self.known[word] for word in words], dtype=np.int64)])
        bounds = np.cumsum([0, *(len(text) + 1 for text, _ in cut)])
        return np.diff(totals[np.searchsorted(starts, bounds)]) + [number for _, number in cut]


@lru_cache(maxsize=2)
def _counter(tokenizer_path: str) -> TokenCounter:
    return TokenCounter(tokenizer_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text."""

    def make():
        counter = _counter(tokenizer_path)
        return lambda texts: [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counter.count(texts), pa.int64())]

    return map_texts(docs, text_col, keep, make, {"n_bytes": "bigint", "n_tokens": "bigint"})


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), path, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
