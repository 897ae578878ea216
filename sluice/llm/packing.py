"""Best-fit packing of tokenised documents into fixed-length sequences.

Each document's ids, closed by one end token, are placed whole wherever they
fit into a sequence; only documents longer than a sequence are cut. Placement
follows the sum-of-squares rule: with N(g) the number of open sequences that
have g tokens left, a document goes where the sum of all N(g) squared becomes
smallest. That keeps the open gaps varied, so that later documents find a fit.

Lengths alone decide the placement, so only a narrow table is shuffled. Groups
of a bounded number of pieces are packed in parallel; the sequences that a group
could not fill are opened again and packed together in the next round, until one
group holds what is left.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import tiktoken
from tokenizers import Tokenizer

from sluice.llm.common import short_batches, staged

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0

# Closes a word for the fast merger; no word of letters contains it.
WORD_END = "\0"
# Symbols that never share a piece with the letters before them.
SYMBOLS = ".,;:!?*#%&$|()=\""

# Pieces one task packs, and cached words per worker.
GROUP_PIECES = 1 << 16
CACHE_WORDS = 500_000

# The first round spreads even a small table over this many tasks.
FIRST_GROUPS = 32


class _Words(dict):
    """Word (text between spaces and line ends) -> its ids as bytes.

    Neither the normaliser nor the splitter of the tokenizer looks across a
    space, so the ids of a text are those of its words in order. Words of plain
    Latin letters are a single piece that the normaliser only lower-cases; a
    faster merger with the same vocabulary handles them. Its merges go by the
    rank of the merged token, which gives the same ids as long as every token's
    own spelling merges back into that token.
    """

    def __init__(self, path: str):
        super().__init__()
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        self.merger = tiktoken.Encoding("words", pat_str=r"(?s:.+)", special_tokens={},
                                        mergeable_ranks=letter_ranks(self.full))

    def __missing__(self, word: str) -> bytes:
        head = word.rstrip(SYMBOLS)
        if not (head.isalpha() and (head.isascii() or max(head) < "İ")):
            ids = array("I", self.full.encode(word, add_special_tokens=False).ids).tobytes()
        elif head != word:
            ids = self[head] + self[word[len(head):]]
        elif (low := word.lower()) != word:
            ids = self[low]
        else:
            ids = array("I", self.merger.encode_ordinary(word + WORD_END)).tobytes()
        if len(self) >= CACHE_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def letter_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary as bytes, with the end of a word written as WORD_END."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        if token not in special:
            stem = token.removesuffix("</w>")
            ranks[bytes(byte[c] for c in stem) + WORD_END.encode() * (stem != token)] = i
    return ranks


@lru_cache(maxsize=1)
def words(path: str) -> _Words:
    """One tokenizer with its cache per Python worker."""
    return _Words(path)


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, and the gap its sequence ends with.

    Longer pieces go first. Ties between gaps go to the smallest gap, and an
    open sequence is preferred to a new one.
    """
    count = np.zeros(size + 1, dtype=np.int64)   # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    left: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # How the sum of squares changes, halved: one gap g less, one g - n more.
        change = (count[:size - n] - count[n:size]) + 1.0
        if n < size:
            change[0] = 0.5 - count[n]
            change[count[n:size] == 0] = np.inf
            best = int(change.argmin())
            fresh = count[size - n] + 0.5
        if n < size and change[best] <= fresh:
            gap = best + n
            at = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, at = size, len(left)
            left.append(size)
        sequence[i], offset[i] = at, size - gap
        left[at] = gap - n
        if gap > n:
            count[gap - n] += 1
            open_by_gap[gap - n].append(at)
    return sequence, offset, np.array(left, dtype=np.int64)[sequence] if left else offset


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Each document's ids and its end token, cut only where longer than ``size``.

    Columns: ``id_col, piece, start, length, ids`` (ids as packed little-endian
    unsigned 32-bit integers). A null text counts as empty: its only piece is
    the end token. Repeated rows are documents of their own.
    """
    path = tokenizer or tokenizer_path()
    end = array("I", [END_ID]).tobytes()
    short_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = words(path)
        for batch in batches:
            rows, starts, parts = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = own.ids(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * size):
                    rows.append(row)
                    starts.append(start // 4)
                    parts.append(ids[start:start + 4 * size])
            first = np.array(starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array((first // size).astype(np.int32)), pa.array(first),
                 pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary())],
                [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def place_pieces(lengths: DataFrame, size: int = SEQUENCE_TOKENS,
                 group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``(piece_key, sequence_id, offset)`` for each ``(piece_key, length)``.

    Lengths lie between 1 and ``size`` and keys are unique. An empty table
    gives an empty one.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset, gap = place(rows["length"].to_numpy(), size)
        return pd.DataFrame({"piece_key": rows["piece_key"], "length": rows["length"],
                             "sequence_id": rows["part"] * (1 << 24) + sequence,
                             "offset": offset, "gap": gap})

    done, todo, left, turn = [], lengths.select("piece_key", "length"), lengths.count(), 0
    while True:
        parts = max(-(-left // group_pieces), 1 if turn else FIRST_GROUPS)
        part = F.lit(turn << 32) + F.pmod(F.xxhash64("piece_key", F.lit(turn)), F.lit(parts))
        dealt = todo.withColumn("part", part)
        packed = staged((dealt.coalesce(1) if parts == 1 else dealt).groupBy("part").applyInPandas(
            pack, "piece_key long, length long, sequence_id long, offset long, gap long"), "packed")
        unfilled = packed.where("gap > 0")
        before, left, turn = left, unfilled.count(), turn + 1
        # The last group, or lengths that leave gaps in any order: keep as placed.
        if parts == 1 or not left or (turn > 1 and left > before // 2):
            done.append(packed)
            break
        done.append(packed.where("gap = 0"))
        todo = unfilled.select("piece_key", "length")
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return placed.select("piece_key", "sequence_id", "offset")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack: the columns of ``token_pieces``, ``ids_crc32``,
    ``sequence_id`` and the piece's ``offset`` in its sequence.

    Within a sequence the pieces lie gapless from offset 0. Sequence ids are
    unique, not consecutive.
    """
    pieces = staged(token_pieces(docs, id_col, text_col, size, tokenizer)
                    .withColumn("ids_crc32", F.crc32("ids"))
                    .withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    return pieces.join(place_pieces(pieces, size), "piece_key").drop("piece_key")
