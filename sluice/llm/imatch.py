"""I-Match fingerprints over randomised subsets of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: terms in nearly all documents say nothing, terms in hardly any are typing
errors and names. It is cut into random subsets of different sizes. For each
subset a document's distinct terms in it are sorted and hashed. Equal texts agree
in every hash; the more terms two texts share, the more of their hashes agree.
Small subsets tell long texts apart by degree, large ones do so for short texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import text_of

# The band: terms found in at least one of MAX_IDF_SHARE documents and in at most
# one of MIN_IDF_SHARE. A document has a bounded number of terms, so at most
# that number times MAX_IDF_SHARE terms can be in the lexicon, however many
# documents there are.
MAX_IDF_SHARE = 20_000
MIN_IDF_SHARE = 10

TERM_BREAK = r"[\s.,;:!?|\"()]+"

# The lexicon is kept as one bit for each value of a 21-bit term hash; a term
# that shares its value with one of the lexicon counts as in it.
LEXICON_BITS = 1 << 21
WORD_BITS = 64

# Subsets: SIZES sizes, each half of the one before, SAME of every size.
SIZES, SAME = 8, 8
# Stands for terms outside the lexicon.
UNKNOWN = SIZES * SAME
# Bits of a fingerprint's number that hold the hash; the others hold the subset.
HASH_BITS = 57


def term_hashes(text: Column) -> Column:
    """The hash of every term of a text, in text order."""
    return F.transform(F.split(F.lower(text), TERM_BREAK), lambda t: F.xxhash64(t))


def lexicon(docs: DataFrame, text_col: str = "text") -> Column:
    """The lexicon's bits as a constant array of longs, for ``fingerprint``.

    Document frequencies cover every document. A collection too small for the
    band's upper end keeps its terms of one document as well. Only the bits pass
    through the driver; their number is fixed.
    """
    share = docs.count()
    terms = docs.select(F.explode(F.array_distinct(term_hashes(text_of(text_col)))).alias("term"))
    kept = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("found"))
            .where(F.col("found").between(share / MAX_IDF_SHARE, max(1.0, share / MIN_IDF_SHARE))))
    slot = F.col("term").bitwiseAND(F.lit(LEXICON_BITS - 1)).cast("int").alias("slot")
    rows = (kept.select(slot)
            .select(F.shiftright("slot", 6).alias("word"),
                    F.expr(f"shiftleft(1L, slot & {WORD_BITS - 1})").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bit")).collect())
    words = ["0"] * (LEXICON_BITS // WORD_BITS)
    for row in rows:
        words[row["word"]] = str(row["bit"])
    return F.split(F.lit(",".join(words)), ",").cast("array<bigint>")


def fingerprint(text: Column, bits: Column) -> Column:
    """A text's fingerprint: one number for each subset in which the text has terms,
    made of the subset's number and 57 bits of the hash over its sorted terms.

    Only distinct terms count, so repetition and order of words change nothing. A
    text without terms of the lexicon (a null or empty one, too) is hashed over all
    of its terms, so that only equal sets of terms agree.
    """
    def keyed(term: Column) -> Column:
        """The term's subset, followed by 56 bits of its hash."""
        slot = term.bitwiseAND(F.lit(LEXICON_BITS - 1)).cast("int")
        known = F.getbit(F.get(bits, F.shiftright(slot, 6)), slot.bitwiseAND(F.lit(WORD_BITS - 1))) == 1
        # Eight random bits choose the size, so that each size is half as likely as
        # the one before; three more choose among the subsets of that size.
        draw = F.shiftrightunsigned(term, 22).bitwiseAND(F.lit(0xFF))
        size = F.lit(SIZES - 1) - F.floor(F.log2(F.greatest(draw, F.lit(1))))
        subset = size * SAME + F.shiftrightunsigned(term, 30).bitwiseAND(F.lit(SAME - 1))
        return (F.shiftleft(F.when(known, subset).otherwise(UNKNOWN).cast("long"), 56)
                .bitwiseOR(F.shiftrightunsigned(term, 8)))

    def numbers(state: Column) -> Column:
        """The finished numbers and that of the subset being hashed."""
        last = F.shiftleft(state["subset"], HASH_BITS).bitwiseOR(F.shiftrightunsigned(state["hash"], 64 - HASH_BITS))
        return F.when(state["subset"] < 0, state["done"]).otherwise(F.concat(state["done"], F.array(last)))

    def add(state: Column, term: Column) -> Column:
        subset = F.shiftright(term, 56)
        same = subset == state["subset"]
        return F.struct(subset.alias("subset"),
                        F.xxhash64(F.when(same, state["hash"]).otherwise(F.lit(0).cast("long")), term).alias("hash"),
                        F.when(same, state["done"]).otherwise(numbers(state)).alias("done"))

    def known_first(state: Column) -> Column:
        # Subsets ascend, so terms outside the lexicon come last.
        only_unknown = (F.size(state["done"]) == 0) | (state["subset"] < UNKNOWN)
        return F.when(only_unknown, numbers(state)).otherwise(state["done"])

    terms = F.sort_array(F.array_distinct(F.transform(term_hashes(F.coalesce(text, F.lit(""))), keyed)))
    start = F.struct(F.lit(-1).cast("long").alias("subset"), F.lit(0).cast("long").alias("hash"),
                     F.array().cast("array<bigint>").alias("done"))
    return F.aggregate(terms, start, add, known_first)


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets used by either fingerprint in which both agree."""
    def subsets(numbers: Column) -> Column:
        return F.transform(numbers, lambda n: F.shiftrightunsigned(n, HASH_BITS))

    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(subsets(a), subsets(b)))


def as_text(numbers: Column) -> Column:
    """A fingerprint as hexadecimal numbers of 16 digits in a row."""
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.lower(F.hex(n)), 16, "0")), "")
