"""Order-independent document fingerprints that can be added and subtracted.

A text is a multiset of passages. Every passage is hashed to a wide vector, and the
fingerprint is the sum of these vectors, each entry modulo a power of two. So two texts
with the same passages in any order have equal fingerprints, and the fingerprint of a
grown or shortened text follows from adding or subtracting the passages that changed,
without reading the rest.

The vector has two parts:

* ``EQUALITY_LANES`` entries of 61 bits, hashed from whole paragraphs (lines with a
  non-separator). They decide equality.
* ``LIKENESS_LANES`` entries, hashed from the short overlapping runs of a text: ``WORDS``
  words of a line, and ``CHARACTERS`` characters of a stretch without separators. Every run
  adds 1 to one entry or takes 1 from it. The products of the entries of two texts estimate
  how many runs they share, so fingerprints alone tell how alike two texts are, in any script.

The hashes are fast, not cryptographic: fingerprints find equal and similar texts, they
do not prove authorship against somebody who constructs collisions.

Defined results: NULL counts as the empty text; texts without a passage share the zero
fingerprint and are fully alike. Everything is a native column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.columns import SEPARATORS, bind, words

EQUALITY_LANES = 4
EQUALITY_BITS = 61
LIKENESS_LANES = 128
LIKENESS_BITS = 16
WORDS = 3
CHARACTERS = 5
#: Stretches that are no single word: long ones, and shorter ones of scripts from Thai onwards.
STRETCH = r"[^\x20\x09-\x0D]{25,}|[\x{0E00}-\x{10FFFF}]{6,}"

VECTOR = "struct<equality: array<bigint>, likeness: array<bigint>>"


def _solid(passages: Column) -> Column:
    return F.filter(passages, lambda p: F.translate(p, SEPARATORS, "") != "")


def _runs(text: Column) -> Column:
    """Hashes of all runs of a text. None reaches over a line break, so those of joined texts add up."""

    def of_words(line: Column) -> Column:
        return bind(
            words(line),
            lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WORDS)))),
        )

    def of_characters(stretch: Column) -> Column:
        runs = F.regexp_extract_all(stretch, F.lit(rf"(?s)(?=(.{{{CHARACTERS}}}))."), F.lit(1))
        return F.transform(runs, lambda run: F.xxhash64(F.lit(CHARACTERS), run))

    stretches = F.regexp_extract_all(text, F.lit(STRETCH), F.lit(0))
    return F.concat(
        F.flatten(F.transform(F.split(text, "\n"), of_words)), F.flatten(F.transform(stretches, of_characters))
    )


def _lane_sums(runs: Column) -> Column:
    """Runs that add to each lane less those that take from it.

    Each run has a code: twice its lane, plus 1 if it takes. Sorted together with one more of
    every code, the codes end at places that tell how many there are of each.
    """
    n = 2 * LIKENESS_LANES
    every = F.sequence(F.lit(0), F.lit(n - 1))
    codes = F.sort_array(F.concat(F.transform(runs, lambda h: h.bitwiseAND(F.lit(n - 1)).cast("int")), every))

    def ends(c: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(c)), lambda i: ~F.get(c, i).eqNullSafe(F.get(c, i - 1)))

    def sums(e: Column) -> Column:
        def lane(k: Column) -> Column:
            return 2 * F.get(e, 2 * k) - F.coalesce(F.get(e, 2 * k - 1), F.lit(0)) - F.get(e, 2 * k + 1)

        lanes = F.transform(F.sequence(F.lit(0), F.lit(LIKENESS_LANES - 1)), lane)
        return F.transform(lanes, lambda x: x.cast("long").bitwiseAND(F.lit((1 << LIKENESS_BITS) - 1)))

    return bind(bind(codes, ends), sums)


def vector(text: Column) -> Column:
    """Sum the hashed vectors of all paragraphs and runs of a text."""
    text = F.coalesce(text, F.lit(""))
    full = (1 << EQUALITY_BITS) - 1

    def equality(paragraphs: Column) -> Column:
        def lane_sum(lane: int) -> Column:
            def add(total: Column, paragraph: Column) -> Column:
                return (total + F.xxhash64(F.lit(lane), paragraph).bitwiseAND(F.lit(full))).bitwiseAND(F.lit(full))

            return F.aggregate(paragraphs, F.lit(0).cast("long"), add)

        return F.array(*map(lane_sum, range(EQUALITY_LANES)))

    return F.struct(
        bind(_solid(F.split(text, "\n")), equality).alias("equality"), _lane_sums(_runs(text)).alias("likeness")
    )


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The vector of two texts together, or with ``sign=-1`` of ``a`` without ``b``.

    Texts are put together as lines of one text, so ``b`` starts a new paragraph.
    """
    def lanes(x: Column, y: Column, bits: int) -> Column:
        mask = F.lit((1 << bits) - 1)
        return F.zip_with(x, y, lambda p, q: (p + sign * q).bitwiseAND(mask))

    return F.struct(
        lanes(a["equality"], b["equality"], EQUALITY_BITS).alias("equality"),
        lanes(a["likeness"], b["likeness"], LIKENESS_BITS).alias("likeness"),
    )


def to_text(v: Column) -> Column:
    """A fingerprint as hexadecimal text, equal for equal vectors."""
    def digits(values: Column, n: int) -> Column:
        return F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), n, "0")), "")

    return F.lower(F.concat(digits(v["equality"], 16), digits(v["likeness"], LIKENESS_BITS // 4)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of runs that two texts have in common, from 0 to 1.

    It is twice the number of shared runs over the runs of both texts. The
    standard error is about 0.1. Equal fingerprints give exactly 1.
    """
    half = 1 << (LIKENESS_BITS - 1)

    def signed(v: Column) -> Column:
        # A sum of +1 and -1, brought back from its remainder.
        return F.transform(v["likeness"], lambda x: (x + half).bitwiseAND(F.lit(2 * half - 1)) - half)

    def share(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: F.struct((p * q).cast("double").alias("xy"), (p * p + q * q).cast("double").alias("xx")))
        sums = F.aggregate(
            products,
            F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("xx")),
            lambda t, p: F.struct((t["xy"] + p["xy"]).alias("xy"), (t["xx"] + p["xx"]).alias("xx")),
        )
        return bind(sums, lambda s: F.when(s["xx"] == 0, 0.0).otherwise(2 * s["xy"] / s["xx"]))

    estimate = bind(signed(a), lambda x: bind(signed(b), lambda y: share(x, y)))
    same = reduce(lambda p, q: p & q, (a[k] == b[k] for k in ("equality", "likeness")))
    return F.when(same, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)))
