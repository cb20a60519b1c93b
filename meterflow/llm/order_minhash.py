"""Document fingerprints that tell how much of a text, in its order, another one shares.

Order MinHash over words: the k-mers of a text, runs of ``KMER`` words, are
numbered by occurrence, so that repeats count, and hashed. Each slot takes the
hashes that fall to it, selects the ``TUPLE`` smallest, puts them back into the
order in which they stand in the text, and hashes that tuple. Two texts agree in
a slot only if they share these k-mers in the same order, so moved passages
lower the likeness as other edits do.

All of it are array expressions, evaluated where the text is read. Hashes carry
the place of their k-mer in their low bits, so that sorting plain numbers does the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER = 2
TUPLE = 2
SLOT_BITS = 6
#: Bits of a hash that hold the place of its k-mer: enough for any text that fits a row.
PLACE_BITS = 28
PLACE = f"{(1 << PLACE_BITS) - 1}L"
#: Words are runs of other characters than blanks; longer ones count as several.
WORD = r"[^\x00-\x20]{1,16}"


def _let(value: str, name: str, then: str) -> str:
    """SQL for ``then``, in which ``name`` stands for ``value``; that is computed once."""
    return f"transform(array({value}), {name} -> {then})[0]"


def _starts(name: str, bits: int) -> str:
    """SQL for the indexes at which the bits above the lowest ``bits`` change in the sorted array ``name``."""
    return f"filter(sequence(0, size({name}) - 1), i -> i = 0 OR shiftright({name}[i], {bits}) != shiftright({name}[i - 1], {bits}))"


def fingerprint(text: str) -> Column:
    """The fingerprint of column ``text``: for each slot that has k-mers a number, with the slot in its high bits.

    Equal texts have equal fingerprints. A text of fewer than ``KMER`` words is one
    k-mer; without words, or null, it has an empty fingerprint.
    """
    following = "".join(f", get(words, i + {n})" for n in range(1, KMER))
    kmers = f"transform(slice(words, 1, greatest(1, size(words) - {KMER - 1})), (w, i) -> xxhash64(w{following}) & ~{PLACE} | i)"
    rank = lambda i, occurrence: f"xxhash64(hashes[{i}] & ~{PLACE}, {occurrence}) & ~{PLACE} | hashes[{i}] & {PLACE}"
    end = "coalesce(get(kinds, n + 1), size(hashes))"
    # Most k-mers occur once, so the others are numbered apart.
    repeated = f"filter(sequence(0, size(kinds) - 1), n -> {end} > kinds[n] + 1)"
    numbered = f"""concat(
        transform(kinds, i -> {rank("i", "0")}),
        flatten(transform({repeated}, n -> transform(sequence(kinds[n] + 1, {end} - 1), i -> {rank("i", "i - kinds[n]")}))))"""
    least = f"sequence(a, least(a + {TUPLE}, coalesce(get(slots, n + 1), size(ranks))) - 1)"
    # The place moves to the high bits, so that sorting restores the order of the text.
    in_order = f"sort_array(transform({least}, i -> shiftleft(ranks[i] & {PLACE}, {63 - PLACE_BITS}) | shiftrightunsigned(ranks[i], {PLACE_BITS + 1})))"
    hashed = f"xxhash64(transform({in_order}, r -> r & {(1 << 63 - PLACE_BITS) - 1}L))"
    signature = f"""transform(slots, (a, n) ->
        shiftleft(shiftrightunsigned(ranks[a], {64 - SLOT_BITS}), {32 - SLOT_BITS}) | shiftrightunsigned({hashed}, {32 + SLOT_BITS}))"""
    by_slot = _let(f"sort_array({numbered})", "ranks", _let(_starts("ranks", 64 - SLOT_BITS), "slots", signature))
    by_kind = _let(f"sort_array({kmers})", "hashes", _let(_starts("hashes", PLACE_BITS), "kinds", by_slot))
    whole = _let(f"regexp_extract_all({text}, r'{WORD}', 0)", "words", f"CASE WHEN size(words) > 0 THEN {by_kind} END")
    return F.coalesce(F.expr(whole), F.expr("cast(array() AS array<bigint>)"))


def likeness(one: str, other: str) -> Column:
    """The share of slots in which two fingerprints agree, of those that either has; 1 if both are empty."""
    slots = [F.transform(c, lambda x: F.shiftrightunsigned(x, 32 - SLOT_BITS)) for c in (one, other)]
    either = F.size(F.array_union(*slots))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / either)


def as_text(column: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each slot."""
    return F.array_join(F.transform(column, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def compare_texts(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """``row``, the whole row of ``pairs``, with the fingerprints of its columns ``one`` and ``other`` and their ``likeness``."""
    row = F.struct(*[F.col(f"`{c}`") for c in pairs.columns]).alias("row")
    found = pairs.select(row).select("row", fingerprint(f"row.`{one}`").alias("fingerprint"), fingerprint(f"row.`{other}`").alias("other_fingerprint"))
    return found.withColumn("likeness", likeness("fingerprint", "other_fingerprint"))
