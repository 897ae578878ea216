"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is first cut into slices (words with their leading space, number runs,
symbol runs, white space, English contractions), then each slice is merged into
token ids on its own. The cuts are found without a regular expression: every
code point gets a class, each class stands for a transition function of a small
automaton, and an associative scan composes these functions over the whole
text, which yields the automaton's state in front of every character at once.
Merged slices are cached, since words repeat.

Ids are kept as bytes (little-endian unsigned 32-bit), and the number of ids up
to the end of each slice is kept beside them, so that decoding works slice by
slice and any slice can be decoded alone.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from sluice.llm.common import short_batches

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Cached slices per worker; the cache starts anew when it is full.
CACHE_SLICES = 400_000

# Character classes, after a look at the following characters:
# letter, number, symbol, a space that joins the next slice, single white space
# in front of a slice, white space inside a run, and the apostrophe of a
# contraction with one or two letters.
LETTER, NUMBER, SYMBOL, GLUE, LONE, GAP, SHORT, LONG = range(8)

# Automaton states: inside a letter, number or symbol run, after a joining
# space, inside white space, after a closed slice, and one or two letters
# before the end of a contraction.
IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, AFTER_GLUE, IN_GAP, CLOSED, ONE_LEFT, TWO_LEFT = range(8)

# Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, char: int) -> tuple[int, bool]:
    """Next state, and whether a new slice starts at this character."""
    if char == LETTER:
        if state == TWO_LEFT:
            return ONE_LEFT, False
        if state == ONE_LEFT:
            return CLOSED, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_GLUE)
    if char == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_GLUE)
    if char == GLUE:
        return AFTER_GLUE, True
    if char == LONE:
        return CLOSED, True
    if char == GAP:
        return IN_GAP, state != IN_GAP
    if state in (IN_SYMBOLS, AFTER_GLUE):
        return IN_SYMBOLS, False
    return {SYMBOL: IN_SYMBOLS, SHORT: ONE_LEFT, LONG: TWO_LEFT}[char], True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The functions the classes generate, closed under composition.

    Returns the composition table (first function, then second), the value of
    each function on the start state, whether it is constant, and the table of
    slice starts by (state, class). The first eight functions are the classes'.
    """
    functions = [tuple(_step(s, c)[0] for s in range(8)) for c in range(8)]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    i = 0
    while i < len(functions):
        for j in range(8):
            for f in (functions[i], functions[j]), (functions[j], functions[i]):
                both = tuple(f[1][s] for s in f[0])
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
        i += 1
    table = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions],
                     dtype=np.uint8)
    value = np.array([f[CLOSED] for f in functions], dtype=np.uint8)
    constant = np.array([len(set(f)) == 1 for f in functions])
    starts = np.array([[_step(s, c)[1] for c in range(8)] for s in range(8)])
    return table, value, constant, starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, symbol or white space (GAP) for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], SYMBOL)
                       for i in range(0x110000)), dtype=np.uint8, count=0x110000)
    out[WHITE_SPACE] = GAP
    return out


def slice_starts(text: str) -> np.ndarray:
    """Offsets (code points) at which the slices of ``text`` start."""
    if not text:
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    chars = _classes()[points]
    # The last white space of a run in front of a slice: a space joins it,
    # other white space stands alone.
    last = np.flatnonzero((chars[:-1] == GAP) & (chars[1:] != GAP))
    chars[last] = np.where(points[last] == 0x20, GLUE, LONE)
    for at in np.flatnonzero(points == 0x27):
        following = text[at + 1:at + 3]
        if following[:1] in ("s", "t", "m", "d"):
            chars[at] = SHORT
        elif following in ("re", "ve", "ll"):
            chars[at] = LONG
    table, value, constant, starts = _automaton()
    # Inclusive scan by doubling. Once every prefix that does not reach the
    # start of the text composes to a constant function, longer ones change nothing.
    scan, reach = chars, 1
    while reach < len(scan) and not constant[scan[reach:]].all():
        scan = np.concatenate([scan[:reach], table[scan[:-reach], scan[reach:]]])
        reach *= 2
    state = np.empty_like(chars)
    state[0] = CLOSED
    state[1:] = value[scan[:-1]]
    return np.flatnonzero(starts[state, chars])


class _Slices(dict):
    """Slice of text -> its ids as bytes, merged on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # The pattern takes a slice as it is: the cuts are made already.
        self.merger = tiktoken.Encoding("slices", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                        special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merger.encode_ordinary(piece), dtype="<u4").tobytes()
        if len(self) >= CACHE_SLICES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, rank_path: str):
        with open(rank_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.slices = _Slices(ranks)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids, and for each slice the number of ids up to its end."""
        starts = slice_starts(text).tolist()
        slices = self.slices
        parts = [slices[text[a:b]] for a, b in zip(starts, [*starts[1:], len(text)])]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)
        return b"".join(parts), ends.astype("<u4").tobytes()

    def decode(self, ids: bytes, ends: bytes, first: int = 0, last: int | None = None) -> bytes:
        """The bytes of slices ``first`` to ``last`` (exclusive; all by default)."""
        stops = np.frombuffer(ends, dtype="<u4")[:last]
        if len(stops) <= first:
            return b""
        begin = int(stops[first - 1]) if first else 0
        chosen = np.frombuffer(ids, dtype="<u4")[begin:int(stops[-1])]
        return b"".join(map(self.tokens.__getitem__, chosen.tolist()))


@lru_cache(maxsize=1)
def codec(rank_path: str) -> Codec:
    """One codec per Python worker, kept between batches and tasks."""
    return Codec(rank_path)


def rank_path(folder: str | None = None) -> str:
    """Path of the rank file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks: str | None = None) -> DataFrame:
    """``(id_col, ids, slice_ends)`` for every row, both as packed bytes.

    A null or empty text has no ids and no slices. Other columns are not
    carried, repeated rows stay repeated, and an empty table gives an empty one.
    """
    path = ranks or rank_path()
    short_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            coded = [own.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c[0] for c in coded], pa.binary()),
                 pa.array([c[1] for c in coded], pa.binary())], [id_col, "ids", "slice_ends"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, ids binary, slice_ends binary")


def decode_ids(encoded: DataFrame, id_col: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """``(id_col, ids, decoded)``: the ids of ``encode_texts`` and their bytes.

    Null ids decode to the empty text.
    """
    path = ranks or rank_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            decoded = [own.decode(i.as_py() or b"", e.as_py() or b"")
                       for i, e in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(decoded, pa.binary())],
                [id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids", "slice_ends").mapInArrow(
        run, f"`{id_col}` {kind}, ids binary, decoded binary")
