"""Document fingerprints that survive edits elsewhere in the text, as sets of spot signatures.

Common words (articles, prepositions, auxiliaries) occur all over running text
and hardly in menus or tables.  After every run of them the next content words
form a chain, and the hashes of all chains are the document's fingerprint
(Theobald et al., "SpotSigs: robust and efficient near duplicate detection in
large web collections", SIGIR 2008).  Long stretches without a common word, as
in lists, code and other languages, give the chain with the least hash of every
few neighbouring ones (Schleimer et al., "Winnowing: local algorithms for
document fingerprinting", SIGMOD 2003).  Two sets are compared by Jaccard
similarity, but only where their sizes allow a similarity that matters: a search
for similar documents cuts the sets into partitions by size, so that each set
has all its partners in its own partition and the two beside it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import written

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they "
    "this to was were which will with you "
    "als am auch auf aus bei das dem den der des die ein eine einem einen einer es für hat ich im ist mit nicht sich "
    "sie sind und von war wie wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous ou par pas plus pour "
    "que qui sa se ses son sont sur un une "
    "al como con del el ella era es esta este la las lo los más no para pero por que se sin su sus una y").split()
CHAIN = 2
STRETCH = 12  # content words in a row that count as a long stretch
WINDOW = 8  # neighbouring chains of a long stretch, of which one is a signature


def stretch_signatures(marked: Column) -> Column:
    """Hashes of chains from all over the long stretches of a text whose common words are marks (^)."""
    stretches = F.regexp_extract_all(marked, F.lit(rf"\^((?: ++[^ ^]++){{{STRETCH},}}+)"), F.lit(1))
    words = F.transform(stretches, lambda stretch: F.split(F.trim(stretch), " +"))
    chains = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - CHAIN + 1), lambda i: F.hash(F.array_join(F.slice(w, i, CHAIN), " "))))
    return F.flatten(F.transform(chains, lambda c: F.transform(
        F.sequence(F.lit(1), F.size(c) - WINDOW + 1), lambda i: F.array_min(F.slice(c, i, WINDOW)))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: Column) -> Column:
    """Sorted array of the distinct 32-bit hashes of a text's spot signatures.

    The start of the text counts as an anchor, so every text with a word has a
    signature.  A text without words is one signature of itself; a null text is
    an empty one.
    """
    anchors = "|".join(sorted(set(ANCHORS)))
    text = F.coalesce(text, F.lit(""))
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.concat(F.lit("^"), F.regexp_replace(plain, rf"(?: (?:{anchors})(?= ))++", " ^"))
    word = r" ++[^ ^]++(?: \^)?+"
    chains = lambda m: F.transform(F.regexp_extract_all(m, F.lit(rf"\^(?=((?:{word}){{1,{CHAIN}}}))"), F.lit(1)),
                                   lambda c: F.hash(F.regexp_replace(c, r"[ ^]+", " ")))
    hashed = bound(marked, lambda m: F.concat(chains(m), stretch_signatures(m)))
    some = bound(hashed, lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(F.hash(text))))
    return F.array_sort(F.array_distinct(some))


def fingerprint(signature_set: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature, in the order of the set."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1.

    The smaller size over the greater bounds it, so sets whose sizes rule out
    ``least`` are not intersected and give 0.
    """
    small, great = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when((small >= least * great) & (small > 0),
                  shared / (F.size(a) + F.size(b) - shared)).otherwise(F.lit(0.0))


def signature_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, set_id, signatures`` of every row, written to the work folder; equal sets have the same ``set_id``.

    A null text counts as an empty one.  Rows with a null or repeated ``doc_id`` are kept.
    """
    rows = documents.select("doc_id", signatures(F.col("text")).alias("signatures"))
    return written(rows.select("doc_id", F.xxhash64("signatures").alias("set_id"), "signatures"), "signature-sets")


def similar_sets(sets: DataFrame, least: float = 0.5) -> DataFrame:
    """``set_id, other_id, likeness``: every two different sets that are at least ``least`` alike (above 0, below 1), once.

    ``sets`` are the rows of ``signature_sets``, which also tell the documents of each set:
    however many have equal fingerprints, they are one set here.

    Sets this much alike share one of their rarest signatures (Chaudhuri et al., "A
    primitive operator for similarity joins in data cleaning", ICDE 2006), so those alone
    are joined, within neighbouring partitions of size.  No pair is lost by this.
    """
    one = written(sets.groupBy("set_id").agg(F.first("signatures").alias("signatures")), "different-sets")
    spots = one.select("set_id", F.explode("signatures").alias("spot"))
    by_rarity = (spots.join(spots.groupBy("spot").agg(F.count(F.lit(1)).alias("n")), "spot")
                 .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n", "spot")))["spot"].alias("spots")))
    size = F.size("spots")
    rarest = size - F.ceil(size * least - 1e-9).cast("int") + 1  # the others are too few to hold all shared signatures
    # sizes of a partition differ by a factor of at most 1 / least; the margin outweighs rounding
    part = F.floor(F.log(size) / (math.log(1 / least) * (1 + 1e-9)))
    keys = written(by_rarity.select("set_id", part.alias("part"), F.explode(F.slice("spots", F.lit(1), rarest)).alias("spot")),
                   "rare-signatures")
    longer = keys.select(F.col("set_id").alias("other_id"), F.col("part").alias("other_part"), "spot",
                         F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    pairs = (keys.join(longer, ["spot", "part"])
             .filter((F.col("other_part") > F.col("part")) | (F.col("set_id") < F.col("other_id")))
             .select("set_id", "other_id").distinct())
    others = one.select(F.col("set_id").alias("other_id"), F.col("signatures").alias("other_signatures"))
    return (pairs.join(one, "set_id").join(others, "other_id")
            .select("set_id", "other_id", likeness(F.col("signatures"), F.col("other_signatures"), least).alias("likeness"))
            .filter(F.col("likeness") >= least))
