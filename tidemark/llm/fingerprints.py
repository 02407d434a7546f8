"""Document fingerprints from spot signatures, in SQL expressions only.

Running text is full of very common words ("the", "is"), boilerplate and menus
are not. Each common word is an anchor: the next few other words after it form a
chain, and a document is the set of its chains. Edits change the chains near
them only, so the share of common chains (Jaccard similarity) tells how much two
documents have in common. Two sets of very different length cannot be similar;
their lengths alone rule them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most common words of English, German, French and Spanish.
ANCHORS = (
    "a and are as at be but by for from had has have he his i in is it not of on or that the they this to was were "
    "which with you "
    "als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im ist mit nicht "
    "sich sie sind und von war wie wird zu "
    "au aux avec ce cette dans de du elle en est et il je la le les leur mais ne nous ont ou par pas pour que qui sa "
    "se ses son sont sur un une vous "
    "al como con del el ella era esta este fue ha las lo los más muy no para pero por según ser si sin su sus una y"
).split()

CHAIN_WORDS = 2
# One in so many other words, chosen by its hash, begins a chain too: tables and lists hold few anchors.
PLAIN_SHARE = 8


def with_signatures(
    docs: DataFrame, text_col: str = "text", name: str = "signatures", chain_words: int = CHAIN_WORDS
) -> DataFrame:
    """Add the set of a text's signatures as hashes, in ascending order.

    Words are runs of letters and digits, in lower case. A signature is the
    ``chain_words`` words that follow an anchor or begin the text, other anchors
    left out; the end of the text may cut it short. A few other words begin one
    too, for texts without anchors. A text of anchors only, or without words, has
    one signature for its exact characters, so it only resembles its equals. Null
    counts as an empty text. A column called ``name`` is replaced.
    """
    words = F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    # Anchors become 0, other words a positive hash.
    coded = F.transform(
        words, lambda w: F.when(w.isin(ANCHORS), F.lit(0)).otherwise(F.shiftrightunsigned(F.xxhash64(w), 1) + 1)
    )

    def marked(word: Column, i: Column) -> Column:
        """The word, negative if it begins a chain."""
        begins = (i == 0) | (F.get(F.col(name), i - 1) == 0) | (word % PLAIN_SHARE == 0)
        return F.when(begins, -word).otherwise(word)

    def chain(word: Column, i: Column) -> Column:
        later = [F.abs(F.get(F.col(name), i + k)) for k in range(1, chain_words)]
        return F.when(word < 0, F.xxhash64(word, *later))

    # Each step is a column of its own, so that it is computed once for a text and not once for a word.
    steps = docs.withColumn(name, coded)
    steps = steps.withColumn(name, F.filter(F.transform(F.col(name), marked), lambda w: w != 0))
    steps = steps.withColumn(name, F.array_sort(F.array_distinct(F.array_compact(F.transform(F.col(name), chain)))))
    whole = F.array(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.lit("text")))
    return steps.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: hashes in ascending order, separated by spaces."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where it is below ``at_least``.

    The shorter set's length over the longer one's bounds the similarity, so
    sets of too different length are never compared.
    """
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    exact = both / (F.size(a) + F.size(b) - both)
    return F.when(bound < at_least, 0.0).otherwise(F.when(exact >= at_least, exact).otherwise(0.0))
