"""Order-independent document fingerprints that can be added, subtracted and compared.

A document is the multiset of its paragraphs. Each paragraph is hashed to a wide
vector and a document's fingerprint is the sum of these vectors, each lane modulo
a power of two. So the order of paragraphs doesn't matter, and a paragraph can be
added or removed without the rest of the text.

The first lanes take random numbers from the whole paragraph and settle equality.
The others count the hash bits of its clauses; from the differences of these counts
two fingerprints tell how much of their text they share.

A lane has 20 bits, and three lanes lie in one long with a free bit above each, so
that one addition adds three lanes and no carry reaches the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANE = 21
LANES = (1 << 20) - 1 | ((1 << 20) - 1) << LANE | ((1 << 20) - 1) << 2 * LANE
ONES = 1 | 1 << LANE | 1 << 2 * LANE
FREE_BITS = ONES << 20  # a subtraction borrows from the bit above its lane
EXACT = 4       # longs that settle equality
COUNTING = 2    # clause hashes whose bits are counted, 63 each
CLAUSE_END = r"\n|(?<=[.,;:!?|])[ \t\x0B\f\r]+"  # never beyond a paragraph's end


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def summed(hashes: Column, lanes_of) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + lanes_of(h)).bitwiseAND(F.lit(LANES)))


def bit_counts(hashes: Column) -> list[Column]:
    """How many hashes have each bit set: 63 lanes."""
    return [summed(hashes, lambda h, bit=bit: F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(ONES)))
            for bit in range(LANE)]


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of longs. A null text is an empty one, which has one empty
    paragraph; paragraphs end at line feeds."""
    text = F.coalesce(text, F.lit(""))
    seeded = lambda pieces, seed: F.transform(pieces, lambda p: F.xxhash64(F.lit(seed), p))
    exact = bound(F.split(text, "\n"), lambda pieces: F.array(
        *[summed(seeded(pieces, i), lambda h: h.bitwiseAND(F.lit(LANES))) for i in range(EXACT)]))
    size = lambda clauses: F.array(F.size(clauses).cast("long").bitwiseAND(F.lit((1 << 20) - 1)))
    counts = bound(F.split(text, CLAUSE_END), lambda clauses: F.concat(size(clauses), *[
        bound(seeded(clauses, EXACT + i), lambda hashes: F.array(*bit_counts(hashes))) for i in range(COUNTING)]))
    return F.concat(exact, counts)


def added(left: Column, right: Column) -> Column:
    """The fingerprint of both documents' paragraphs together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(LANES)))


def removed(whole: Column, part: Column) -> Column:
    """The fingerprint of what remains of ``whole`` without the paragraphs of ``part``."""
    return F.zip_with(whole, part, lambda a, b: (a.bitwiseOR(F.lit(FREE_BITS)) - b).bitwiseAND(F.lit(LANES)))


def as_text(vector: Column) -> Column:
    """A fingerprint as base64 text, the same for equal fingerprints only."""
    return F.base64(F.unhex(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of clauses two documents have in common, 0 to 1, from their fingerprints.

    A clause's hash bits are random signs. Summed over a text they have an expected
    square of its number of clauses, and the sums' difference that of the clauses
    found in only one text. Equal fingerprints give exactly 1.
    """
    def signs(vector: Column) -> Column:
        low = F.lit((1 << 20) - 1)
        lanes = F.flatten(F.transform(F.slice(vector, EXACT + 2, COUNTING * LANE), lambda x: F.array(
            *[F.shiftrightunsigned(x, LANE * i).bitwiseAND(low) for i in range(3)])))
        return F.transform(lanes, lambda count: (2 * count - vector[EXACT]).cast("double"))

    square = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    def compared(pair: Column) -> Column:
        apart = square(F.zip_with(pair[0], pair[1], lambda x, y: x - y))
        both = square(pair[0]) + square(pair[1])
        return F.when(both > 0, F.greatest(F.lit(0.0), 1 - apart / both)).otherwise(1.0)

    return bound(F.array(signs(left), signs(right)), compared)
