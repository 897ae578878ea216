"""Phrases whose words occur together far more often than apart, per language.

Every task counts phrases in a trie over word numbers. Its leaves are hash containers;
one that grows too full bursts into two, cut between words. When the trie holds too many
phrases, its fullest subtrees leave as sorted runs, and Spark adds up the runs of all
tasks. Runs are dealt out by whole phrases rather than by first words, as one first word
can lead a large part of all phrases.

Phrases of three words are counted in a second pass, and only where both pairs in them
are frequent enough, as no longer phrase is more frequent than its parts. Tasks look the
pairs up in a bitmap of fixed size, which may let some more phrases through but misses
none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import short_batches, staged

LEAST_COUNT = 10
# A phrase is left out when a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 50
MOST_PHRASES = 2000
NO_LANGUAGE = "und"

# Lower-cases A-Z and turns all that ends a piece into full stops.
FOLD = bytes(46 if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()
BREAK = 1

# Three word numbers fit one 63-bit phrase number.
WORD_BITS = 21
# Words counted at a time, and different words and phrases held by a task.
STEP = 1 << 19
WORDS_HELD = 1 << 20
PHRASES_HELD = 1 << 22
CONTAINER = 1 << 17

PAIR_BITS = 26


class Container:
    """A hash table from phrase numbers to counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.used = 0
        self._resize(len(keys))
        self.add(keys, counts)

    def _resize(self, room: int) -> None:
        self.keys = np.zeros(1 << max(10, (2 * room).bit_length()), np.int64)
        self.counts = np.zeros(len(self.keys), np.int64)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases in order, with their counts."""
        at = np.flatnonzero(self.keys)
        at = at[np.argsort(self.keys[at])]
        return self.keys[at], self.counts[at]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count different phrases."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            held = self.entries()
            self._resize(self.used + len(keys))
            self.used = 0
            self.add(*held)
        last = len(self.keys) - 1
        # The highest bits: short phrases end in zero bits, which leave the lower ones alike.
        place = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - last.bit_length())).astype(np.int64)
        while len(keys):
            free = self.keys[place] == 0
            self.keys[place[free]] = keys[free]
            own = self.keys[place] == keys
            self.counts[place[own]] += counts[own]
            self.used += int((own & free).sum())
            keys, counts, place = keys[~own], counts[~own], (place[~own] + 1) & last


class PhraseTrie:
    """Containers in the order of their phrases, each from its lowest phrase number on."""

    def __init__(self):
        nothing = np.empty(0, np.int64)
        self.lowest = [0]
        self.containers = [Container(nothing, nothing)]

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        cuts = [*np.searchsorted(keys, self.lowest), len(keys)]
        for i in reversed(range(len(self.containers))):
            self.containers[i].add(keys[cuts[i]:cuts[i + 1]], counts[cuts[i]:cuts[i + 1]])
            self._burst(i)

    def _burst(self, i: int) -> None:
        """Cut an overfull container in two, between first words if it has several, else
        between second or third ones."""
        if self.containers[i].used <= CONTAINER:
            return
        keys, counts = self.containers[i].entries()
        for bits in (2 * WORD_BITS, WORD_BITS, 0):
            middle = int(keys[len(keys) // 2]) >> bits << bits
            if middle > keys[0]:
                break
        cut = int(np.searchsorted(keys, middle))
        self.lowest.insert(i + 1, middle)
        self.containers[i:i + 1] = [Container(keys[:cut], counts[:cut]), Container(keys[cut:], counts[cut:])]
        self._burst(i + 1)
        self._burst(i)

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the fullest containers until at most ``keep`` phrases are held."""
        held = sum(c.used for c in self.containers)
        nothing = np.empty(0, np.int64)
        for i in sorted(range(len(self.containers)), key=lambda i: -self.containers[i].used):
            if held <= keep:
                return
            held -= self.containers[i].used
            yield self.containers[i].entries()
            self.containers[i] = Container(nothing, nothing)


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where pairs of hashed words lie in the bitmap."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


class WordNumbers(dict):
    """One language's words with their numbers; a word gets the next one when it is first looked up."""

    def __init__(self, words: list[bytes]):
        super().__init__({b".": BREAK})
        self.words = words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


class PhraseCounter:
    """Counts one task's phrases: of one and two words, or of three words whose pairs are
    in the bitmap ``pairs``."""

    def __init__(self, pairs: np.ndarray | None):
        self.pairs = pairs
        self.trie = PhraseTrie()
        self._forget_words()

    def _forget_words(self) -> None:
        self.numbers: dict[str, WordNumbers] = {}
        self.words, self.languages, self.hashes = [b"", b""], ["", ""], np.zeros(2, np.uint64)
        self.waiting, self.size = [], 0

    def _number(self, language: str, words: list[bytes]) -> np.ndarray:
        if language not in self.numbers:
            self.numbers[language] = WordNumbers(self.words)
        numbers = np.fromiter(map(self.numbers[language].__getitem__, words), np.int64, len(words))
        self.languages += [language] * (len(self.words) - len(self.languages))
        return numbers

    def read(self, language: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Count a text's phrases; yields what had to leave the trie."""
        words = text.translate(FOLD).replace(b".", b" . ").split()
        for start in range(0, len(words), STEP):
            # The two words after a part complete the phrases that start in it.
            part = self._number(language, words[start:start + STEP + 2])
            self.waiting += [(part, np.arange(len(part)) < STEP), (np.array([BREAK]), np.array([False]))]
            self.size += len(part)
            if self.size >= STEP:
                self._count()
                yield from self.runs(0 if len(self.words) > WORDS_HELD else PHRASES_HELD)

    def _count(self) -> None:
        if not self.waiting:
            return
        words, starts = (np.concatenate(parts) for parts in zip(*self.waiting))
        self.waiting, self.size = [], 0
        first, second = words[:-1], words[1:]
        starts = starts & (words != BREAK)
        pair = starts[:-1] & (second != BREAK)
        if self.pairs is None:
            pairs = (first << 2 * WORD_BITS | second << WORD_BITS)[pair]
            self.trie.add(np.append(words[starts] << 2 * WORD_BITS, pairs))
            return
        new = self.words[len(self.hashes):]
        self.hashes = np.append(self.hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)))
        at = pair_places(self.hashes[first], self.hashes[second])
        frequent = (self.pairs[at >> 3] >> (at & 7) & 1).astype(bool)
        triple = pair[:-1] & (words[2:] != BREAK) & frequent[:-1] & frequent[1:]
        self.trie.add((first[:-1] << 2 * WORD_BITS | second[:-1] << WORD_BITS | words[2:])[triple])

    def runs(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of phrases, until at most ``keep`` are left; words are forgotten with the last."""
        self._count()
        text = None
        for keys, counts in self.trie.spill(keep):
            text = text or (pa.array(self.words, pa.binary()), pa.array(self.languages, pa.string()))
            words, languages = text
            parts = [keys >> 2 * WORD_BITS, keys >> WORD_BITS & (1 << WORD_BITS) - 1, keys & (1 << WORD_BITS) - 1]
            joined = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in parts), b" ")
            size = sum((p > 0).astype(np.int32) for p in parts)
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(parts[0])), pc.utf8_rtrim(joined.cast(pa.string()), " "),
                 pa.array(size, pa.int32()), pa.array(counts)], ["lang", "phrase", "words", "n"])
        if not keep:
            self._forget_words()


def count_batches(batches: Iterator[pa.RecordBatch], pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    counter = PhraseCounter(pairs)
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            yield from counter.read(language, text)
    yield from counter.runs(0)


def pair_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bitmap's bit for each frequent pair, as a byte and its place."""
    for batch in batches:
        words = [phrase.encode().split(b" ") for phrase in batch["phrase"].to_pylist()]
        hashes = np.array([[xxhash.xxh64_intdigest(w) for w in pair] for pair in words], np.uint64).reshape(-1, 2)
        at = pair_places(hashes[:, 0], hashes[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(at >> 3, pa.int32()), pa.array(1 << (at & 7), pa.int32())],
                                         ["place", "bits"])


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """The bitmap of frequent pairs: 8 MB, however many there are."""
    found = (pairs.select("phrase").mapInArrow(pair_bits, "place int, bits int")
             .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(1 << PAIR_BITS - 3, np.uint8)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def part(first: int, words: Column | int) -> Column:
    """``words`` words of the phrase from its word number ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words with at least ``least`` occurrences, as ``(lang,
    phrase, words, n)``, and each language's number of words ``(lang, total)``."""
    texts = docs.select(F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    schema = "lang string, phrase string, words int, n long"

    def frequent(runs: DataFrame) -> DataFrame:
        return runs.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    runs = staged(texts.mapInArrow(lambda batches: count_batches(batches, None), schema), "phrase-runs")
    totals = runs.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    short = staged(frequent(runs), "phrases")
    pairs = docs.sparkSession.sparkContext.broadcast(pair_bitmap(short.where("words = 2")))
    long = staged(frequent(texts.mapInArrow(lambda batches: count_batches(batches, pairs.value), schema)), "phrases")
    return short.unionByName(long), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``most`` tightest phrases.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends, then at blanks. A
    phrase of two or three words with ``a >= least`` occurrences scores the lowest
    ``1,000,000 * a * a / (l * r)``, rounded down, over its cuts into a first part with
    ``l`` and a rest with ``r`` occurrences; ``n`` is the language's number of words.
    Phrases that mostly occur inside a frequent longer one are left out. Equal scores rank
    by ``a``, highest first, then by phrase.

    Null texts have no words, and a null ``lang`` counts as ``und``. Repeated rows count
    each time. Other columns of ``docs (text, lang)`` are ignored.
    """
    short_batches(docs.sparkSession)
    known, totals = phrase_counts(docs, least)
    count_of = known.select("lang", "phrase", "n")
    found = known.where("words > 1").withColumnRenamed("n", "a")

    inside = found.where("words = 3").select("lang", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"), "a")
    covered = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", part(1, F.col("cut"))).withColumn("rest", F.expr(
        "substring(phrase, length(first) + 2)"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(count_of.withColumnsRenamed({"phrase": side, "n": name}), ["lang", side])
    score = F.expr("cast(cast(1000000 as decimal(38, 0)) * a * a div (cast(l as decimal(38, 0)) * r) as bigint)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # A language's phrases are ranked in shares first, so that no task gets all of them.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = lowest.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
