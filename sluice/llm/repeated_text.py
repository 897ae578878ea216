"""Removal of long passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. The windows of a document whose smallest
hashed word run is the same form a stretch, and that run is its anchor. Equal windows
have equal anchors, wherever they stand, so only stretches with a common anchor are
compared: each different one is streamed through the suffix automaton of those from
documents with smaller ids, and every word that completes a match of a whole window
marks that window as repeated. Equal stretches are compared once.

An anchor inside a very common passage can have too many different stretches for one
automaton. Their windows are dealt out by their own digests instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import short_batches, staged

WINDOW = 50
# Words of an anchor.
ANCHOR_WORDS = 8
# Different stretches that one automaton is made of at most.
AUTOMATON_STRETCHES = 2048
# Stretches that a task compares at a time.
TASK_STRETCHES = 1 << 15

SEED = 42
NO_ID = np.iinfo(np.int64).max
SPAN = "struct<start: int, stop: int>"


class WordHashes(dict):
    """Remembered hashes of words, up to a number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 19:
            self.clear()
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:])


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each stretch of a text's hashed words."""
    runs = np.zeros(len(hashes) - ANCHOR_WORDS + 1, np.uint64)
    for i in range(ANCHOR_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    anchor = lowest(runs ^ (runs >> np.uint64(32)), WINDOW - ANCHOR_WORDS + 1)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[starts], starts, np.diff(starts, append=len(anchor))


def word_ends(words: list[bytes]) -> np.ndarray:
    """Where each word ends in the words joined by single spaces."""
    return np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of the texts, with a hash of their words."""
    hashes = WordHashes()
    for batch in batches:
        rows, columns = [], [[np.empty(0, np.int64)] for _ in range(4)]
        for row, text in enumerate(batch["text"].to_pylist()):
            words = text.split()
            if len(words) < WINDOW:
                continue
            anchor, start, count = anchors(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            joined, ends = b" ".join(words), word_ends(words)
            left = np.append(0, ends + 1)[start].tolist()
            right = ends[start + count + WINDOW - 2].tolist()
            digests = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(left, right)]
            rows.append(np.full(len(start), row))
            for column, values in zip(columns, (anchor.view(np.int64), np.array(digests, np.uint64).view(np.int64),
                                                start, count)):
                column.append(values)
        anchor, digest, start, count = map(np.concatenate, columns)
        row = pa.array(np.concatenate(rows or [np.empty(0, np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(row), batch["print"].take(row), pa.array(anchor), pa.array(digest),
             pa.array(start, pa.int32()), pa.array(count, pa.int32())],
            ["id", "print", "anchor", "digest", "start", "windows"])


class SuffixAutomaton:
    """All word sequences that occur in the texts added so far."""

    def __init__(self):
        self.steps: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]

    def _state(self, steps: dict[bytes, int], shorter: int, longest: int) -> int:
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.steps) - 1

    def _exactly(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word``, split off if it also stands for longer sequences."""
        target, longest = self.steps[state][word], self.longest[state] + 1
        if self.longest[target] == longest:
            return target
        split = self._state(self.steps[target].copy(), self.shorter[target], longest)
        self.shorter[target] = split
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = split
            state = self.shorter[state]
        return split

    def add(self, words: Iterable[bytes]) -> None:
        end = 0
        for word in words:
            if word in self.steps[end]:
                end = self._exactly(end, word)
                continue
            state, new = end, self._state({}, 0, self.longest[end] + 1)
            while state >= 0 and word not in self.steps[state]:
                self.steps[state][word] = new
                state = self.shorter[state]
            if state >= 0:
                self.shorter[new] = self._exactly(state, word)
            end = new

    def matches(self, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield length


def spans_of(windows: Iterable[int]) -> list[dict[str, int]]:
    """The words under windows that start at the given places, in ascending order, as spans."""
    spans = []
    for at in windows:
        if spans and at <= spans[-1]["stop"]:
            spans[-1]["stop"] = at + WINDOW
        else:
            spans.append({"start": at, "stop": at + WINDOW})
    return spans


def match_stretches(table: pa.Table) -> pa.Table:
    """The repeated words of each stretch of some anchors, by suffix automata."""
    table = table.sort_by([("anchor", "ascending"), ("id", "ascending")])
    before, automaton, waiting, found = (None, None), SuffixAutomaton(), [], []
    for anchor, of, text in zip(table["anchor"].to_pylist(), table["id"].to_pylist(), table["words"].to_pylist()):
        if anchor != before[0]:
            automaton, waiting = SuffixAutomaton(), []
        elif of != before[1]:
            for words in waiting:
                automaton.add(words)
            waiting = []
        before = anchor, of
        waiting.append(text.split())
        found.append(spans_of(i - WINDOW + 1 for i, length in enumerate(automaton.matches(waiting[-1]))
                              if length >= WINDOW))
    spans = pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
    return pa.table([table["anchor"], table["digest"], spans], ["anchor", "digest", "spans"])


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted stretches of each text."""
    for batch in batches:
        row = pa.array(np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy(zero_copy_only=False)))
        wanted, parts = batch["wanted"].flatten(), []
        for text, stretches in zip(batch["text"].to_pylist(), batch["wanted"].to_pylist()):
            words = text.split()
            parts += [b" ".join(words[s["start"]:s["start"] + s["windows"] + WINDOW - 1]) for s in stretches]
        yield pa.RecordBatch.from_arrays(
            [wanted.field("anchor"), wanted.field("digest"), batch["id"].take(row), pa.array(parts, pa.binary())],
            ["anchor", "digest", "id", "words"])


def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the stretches, by a digest of its words."""
    for batch in batches:
        counts, digests, places = [], [], []
        for text in batch["words"].to_pylist():
            ends = word_ends(text.split())
            left, right = np.append(0, ends + 1)[:len(ends) - WINDOW + 1], ends[WINDOW - 1:]
            digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(left.tolist(), right.tolist())]
            places.append(np.arange(len(left)))
            counts.append(len(left))
        row = pa.array(np.repeat(np.arange(len(counts)), counts))
        yield pa.RecordBatch.from_arrays(
            [batch["anchor"].take(row), batch["digest"].take(row), batch["id"].take(row),
             pa.array(digests, pa.binary()), pa.array(np.concatenate(places), pa.int32())],
            ["anchor", "digest", "id", "window", "place"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(id, print, start, stop)``: the words of ``texts (id, print, text)`` under windows
    that also start in a text with a smaller id."""
    stretches = staged(texts.mapInArrow(
        cut_stretches, "id long, print long, anchor long, digest long, start int, windows int"), "stretches")
    shared = stretches.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    repeats = staged(stretches.join(shared.select("anchor"), "anchor"), "shared-stretches")
    # The first text with each different stretch stands for all that have it.
    firsts = staged(repeats.groupBy("anchor", "digest").agg(F.min(F.struct("id", "print", "start", "windows")).alias("first"))
                    .select("anchor", "digest", "first.*"), "different-stretches")
    several = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    wanted = (firsts.join(several, "anchor").groupBy("id", "print")
              .agg(F.collect_list(F.struct("anchor", "digest", "start", "windows")).alias("wanted")))
    words = staged(texts.dropDuplicates(["id", "print"]).join(wanted, ["id", "print"]).select("id", "text", "wanted")
                   .mapInArrow(cut_words, "anchor long, digest long, id long, words binary")
                   .join(several, "anchor"), "stretch-words")

    few = words.where(F.col("different") <= AUTOMATON_STRETCHES).drop("different")
    tasks = few.count() // TASK_STRETCHES + 1
    matched = few.groupBy((F.xxhash64("anchor") % tasks).alias("task")).applyInArrow(
        match_stretches, f"anchor long, digest long, spans array<{SPAN}>")
    windows = staged(words.where(F.col("different") > AUTOMATON_STRETCHES).drop("different").mapInArrow(
        cut_windows, "anchor long, digest long, id long, window binary, place int"), "common-windows")
    owners = windows.groupBy("window").agg(F.min("id").alias("owner"))
    dealt = windows.join(owners, "window").where("owner < id").groupBy("anchor", "digest").agg(
        F.collect_list(F.struct(F.col("place").alias("start"), (F.col("place") + WINDOW).alias("stop"))).alias("spans"))

    judged = firsts.select("anchor", "digest", F.col("id").alias("owner")).join(
        matched.unionByName(dealt), ["anchor", "digest"], "left")
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("windows") + WINDOW - 1).alias("stop")))
    return (repeats.join(judged, ["anchor", "digest"])
            .select("id", "print", F.col("start").alias("from"),
                    F.explode(F.when(F.col("id") > F.col("owner"), whole).otherwise(F.col("spans"))).alias("span"))
            .select("id", "print", (F.col("from") + F.col("span.start")).alias("start"),
                    (F.col("from") + F.col("span.stop")).alias("stop")))


def drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words of their spans."""
    for batch in batches:
        kept, sizes, removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = text.split()
            stays = np.ones(len(words), bool)
            for span in spans or ():
                stays[span["start"]:span["stop"]] = False
            kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays).tolist()]))
            sizes.append(len(words))
            removed.append(len(words) - int(stays.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: each document's words, joined by single
    spaces, without those under a window that also starts in a document with a smaller id.

    Words are split at white space and compared unchanged. All windows are judged on the
    texts as given, not on what is left of them. One row is returned per row of
    ``docs (doc_id, text)``: null texts have no words, repeated ids do not count as
    smaller than each other, and documents without an id come after all others. Other
    columns are ignored.
    """
    short_batches(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))
    spans = (repeated_spans(texts.drop("doc_id")).groupBy("id", "print")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return (texts.join(spans, ["id", "print"], "left").select("doc_id", "text", "spans")
            .mapInArrow(drop_spans, "doc_id long, text binary, n_words long, n_removed long")
            .withColumn("text", F.col("text").cast("string")))
