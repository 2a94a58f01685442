"""Document fingerprints from the terms that tell documents apart (I-Match).

Terms that nearly every document has say nothing, and rare ones are often slips
and names.  What lies between is the lexicon.  A fingerprint hashes the
document's terms from several random parts of the lexicon; an edit changes only
the hashes of those parts that hold an edited term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the documents that a term of the lexicon occurs in.  The lower bound
#: also bounds the lexicon: with a mean of 300 terms a document, it has 60,000 at most.
BAND = (0.005, 0.2)
#: The random parts of the lexicon hold one in so many of its terms, for short and for long texts.
ONE_IN = (4, 16, 64, 256)
PARTS_EACH = 8


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms: lower-case words without punctuation."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """Hashes of the terms whose share of all documents lies in ``band``."""
    total = docs.count()
    counted = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    rows = counted.where(F.col("count").between(max(2.0, band[0] * total), band[1] * total)).select("term").collect()
    return sorted(row.term for row in rows)


def with_fingerprint(docs: DataFrame, lexicon: list[int], name: str = "fingerprint", text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of one of its text columns: a hash for each part of the lexicon.

    A part of which the text has no term gives an empty hash.  Texts without
    any term of the lexicon are told apart by all their terms; null and empty
    texts are alike.  Equal texts have equal fingerprints.
    """
    kept, found = f"_{name}_kept", f"_{name}_terms"
    known = F.expr(f"filter(`{found}`, t -> t IN ({', '.join(map(str, lexicon)) or 'NULL'}))")
    out = docs.withColumn(found, terms(F.col(text))).withColumn(kept, F.array_sort(known))
    out = out.withColumn(kept, F.when(F.size(kept) > 0, F.col(kept)).otherwise(F.array_sort(found)))

    def part(number: int, one_in: int) -> Column:
        own = F.filter(kept, lambda t: F.pmod(F.xxhash64(t, F.lit(number)), F.lit(one_in)) == 0)
        return own

    parts = F.array(*(part(i * PARTS_EACH + k, one_in) for i, one_in in enumerate(ONE_IN) for k in range(PARTS_EACH)))
    hashes = F.transform(parts, lambda p: F.when(F.size(p) > 0, F.hex(F.xxhash64(p))).otherwise(""))
    return out.withColumn(name, F.array_join(hashes, "-")).drop(kept, found)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the parts of which either text has a term (0 to 1); 1 for equal fingerprints."""
    pairs = F.filter(F.arrays_zip(F.split(one, "-").alias("a"), F.split(other, "-").alias("b")), lambda p: (p["a"] != "") | (p["b"] != ""))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(one == other, 1.0).when(F.size(pairs) > 0, equal / F.size(pairs)).otherwise(0.0)
