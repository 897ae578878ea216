"""SimHash near-duplicate groups by exact comparison in tiles.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles. Documents are linked where their fingerprints differ in at most
``radius`` bits, and linked documents form a group.

All pairs of distinct fingerprints are compared exactly, with exclusive-or and
bit counts on arrays, except those that cannot match: two fingerprints differ in
at least as many bits as the set bits of their four 16-bit quarters differ in
number. So each combination of four counts is a tile, and a tile meets only the
tiles whose counts lie within the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import short_batches, staged, text_of
from sluice.llm.components import connected_components, local_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

# Distinct fingerprints up to which a tile's visitors stay in one task.
TILE_TABLE_ROWS = 1 << 24
# Comparisons held in memory at once, and links after which they are condensed.
BLOCK = 1 << 22


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text (zero without any word)."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle_words, len(parts))
    stops = ends[width - 1:]
    starts = (ends - sizes)[:len(stops)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())],
                         dtype="<u8", count=len(stops))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fingerprint)`` with the fingerprint's bits as a signed long.

    A null text counts as empty. Other columns are not carried.
    """
    short_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle_words)
                               for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _tile_links(home: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs of ``home`` with
    ``home`` and ``other`` within the radius do, one for each joined fingerprint."""
    both = np.concatenate([home, other])
    found_a = found_b = np.zeros(0, dtype=np.int64)
    step = max(1, BLOCK // max(1, len(both)))
    for at in range(0, len(home), step):
        near = np.bitwise_count(home[at:at + step, None] ^ both[None, at:]) <= radius
        a, b = np.nonzero(near)
        found_a, found_b = np.concatenate([found_a, a + at]), np.concatenate([found_b, b + at])
        if len(found_a) > BLOCK // 4 or at + step >= len(home):
            root = local_components(len(both), found_a, found_b)
            found_a = np.flatnonzero(root != np.arange(len(both)))
            found_b = root[found_a]
    return both[found_a], both[found_b]


def near_links(prints: DataFrame, radius: int = RADIUS,
               table_rows: int = TILE_TABLE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within the radius.

    ``prints`` has distinct values in ``fingerprint``. Groups of near
    fingerprints come out as trees, not as all of their pairs.
    """
    # Half of the tiles around a tile: each pair of tiles meets once.
    around = [d for d in itertools.product(range(-radius, radius + 1), repeat=4)
              if sum(map(abs, d)) <= radius and d > (0, 0, 0, 0)]
    shifts = F.array(*[F.lit(sum(v * 32 ** i for i, v in enumerate(d))) for d in around])
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
              for i in range(4)]
    tile = sum((c * 32 ** i for i, c in enumerate(counts)), F.lit(0))
    parts = max(1, -(-prints.count() // table_rows))
    tiled = prints.select("fingerprint", tile.alias("tile"))
    own = tiled.select("fingerprint", "tile", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                       F.lit(True).alias("home"))
    visits = tiled.select("fingerprint", F.explode(F.transform(shifts, lambda s: F.col("tile") + s)).alias("tile"),
                          F.pmod(F.xxhash64("fingerprint"), F.lit(parts)).cast("int").alias("part"),
                          F.lit(False).alias("home"))

    def compare(rows: pa.Table) -> pa.Table:
        home = rows["home"].to_numpy()
        # Unsigned, since the bits of a negative number would be counted without its sign.
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        a, b = values[:0], values[:0]
        if home.any():
            a, b = _tile_links(values[home], values[~home], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return own.unionByName(visits).groupBy("tile", "part").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints, the row's own included. Texts without words have fingerprint
    zero and are linked like others. Repeated rows stay repeated; an empty
    table gives an empty one.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct, radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Documents without an id come after those with one. Where an id is repeated with
    different texts, each text is a document of its own; equal ones count as one.
    """
    row_id = F.struct(F.col(id_col).isNull(), id_col, F.xxhash64(text_of(text_col)))
    rows = docs.withColumn("__row", row_id)
    groups = near_duplicates(rows, "__row", text_col, shingle_words, radius)
    kept = groups.where(F.col("__row") == F.col("component_id")).select("__row")
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
