"""Order MinHash: document fingerprints that are sensitive to edit distance.

A text is read as its runs of ``WORDS`` consecutive words. The i-th occurrence
of a run counts as an element of its own, so repetition matters. Of all
elements, the ``KEPT`` with the smallest hashes are selected and put back in
text order, and each is hashed together with the one that follows it. These
pair hashes are the fingerprint: replaced passages change the elements, moved
passages change the pairs, so both lower the likeness.

Everything here is built-in column functions. The long arrays of a text are
columns of their own, not nested lambdas, so that Spark compiles the sorting.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound
from tollgate.llm.ordered import with_neighbours

WORDS = 3
KEPT = 64
#: An element is one long: the upper bits of its hash, then its place in the text. A text has
#: up to 2^31 bytes, so it can't have more words than these bits can number.
PLACE_BITS = 30
PLACE = 2**PLACE_BITS - 1


#: Stands in for a repeat that has been given a number; sorts after all elements.
GONE = 2**63 - 1


def _upper(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _certain(x: Column) -> Column:
    """``x``, which is never null, declared as such: only then does Spark sort plain longs."""
    return F.coalesce(x, F.lit(GONE))


def _placed(hashed: Column, place: Column) -> Column:
    element = hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))
    return _certain(element)


def _mixed(hashes: Column, others: Column, turned: Callable[[Column], Column]) -> Column:
    return F.zip_with(hashes, others, lambda a, b: a.bitwiseXOR(turned(b)))


def _runs(words: Column) -> Column:
    """Hashes of the runs of ``WORDS`` words that start at each word."""
    one = F.transform(words, lambda w: F.xxhash64(w))

    def turned(h: Column, k: int) -> Column:
        bits = F.shiftleft(h, k).bitwiseXOR(F.shiftrightunsigned(h, 64 - k))
        return F.coalesce(bits, F.lit(k))  # past the last word

    def joined(h: Column) -> Column:
        out = h
        for later in range(1, WORDS):
            out = _mixed(out, F.slice(h, later + 1, F.greatest(F.size(h), F.lit(1))), partial(turned, k=later))
        return out

    return bound(one, joined)


def _numbered(s: Column) -> Column:
    """Sorted elements, with each repeat after the first hashed anew with its number."""
    before = F.concat(F.array(F.lit(GONE)), F.slice(s, 1, F.size(s) - 1))
    kept = F.zip_with(s, before, lambda x, y: F.when(_upper(x) == _upper(y), F.lit(GONE)).otherwise(_certain(x)))
    repeats = F.array_compact(F.zip_with(s, before, lambda x, y: F.when(_upper(x) == _upper(y), x)))

    def renumbered(r: Column) -> Column:
        earlier = F.concat(F.array(F.lit(GONE)), F.slice(r, 1, F.size(r) - 1))
        starts = F.array_compact(F.transform(
            F.arrays_zip(r.alias("x"), earlier.alias("y")),
            lambda z, i: F.when(_upper(z["x"]) != _upper(z["y"]), i),
        ))
        return bound(starts, lambda b: F.flatten(F.transform(b, lambda a, j: F.transform(
            F.slice(r, a + 1, F.coalesce(F.get(b, j + 1), F.size(r)) - a),
            lambda x, n: _placed(F.xxhash64(_upper(x), n), x),
        ))))

    return F.concat(kept, bound(repeats, renumbered))


def _pairs(smallest: Column) -> Column:
    """Hashes of each selected element together with the one that follows it in the text."""
    # Place first, then the hash: sorting brings the elements back in text order.
    in_text = F.sort_array(F.transform(F.filter(smallest, lambda x: x != GONE), lambda x: F.shiftleft(
        x.bitwiseAND(F.lit(PLACE)), 63 - PLACE_BITS
    ).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS + 1))))
    only_hash = F.transform(in_text, lambda x: x.bitwiseAND(F.lit(2 ** (63 - PLACE_BITS) - 1)))
    return bound(only_hash, lambda e: F.zip_with(e, F.slice(e, 2, KEPT), lambda x, y: F.xxhash64(x, y)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the pair hashes of column ``text`` as the array ``name``.

    Null and empty texts have an empty array; a text of up to ``WORDS`` words
    has few elements, not none."""
    runs, ordered, plain = f"_{name}_runs", f"_{name}_ordered", f"_{name}_plain"
    df = df.withColumn(runs, _runs(F.split(text, r"\s+")))
    df = df.withColumns({
        ordered: F.sort_array(F.transform(runs, _placed)),
        plain: F.size(F.array_distinct(runs)) == F.size(runs),
    })
    elements = F.when(F.col(plain), F.col(ordered)).otherwise(F.sort_array(bound(F.col(ordered), _numbered)))
    found = bound(F.slice(elements, 1, KEPT), _pairs)
    empty = F.array().cast("array<bigint>")
    return df.withColumn(name, F.when(F.length(text) > 0, found).otherwise(empty)).drop(runs, ordered, plain)


def as_text(pairs: Column) -> Column:
    """A fingerprint as text: 16 hex digits per pair, in text order."""
    return F.lower(F.array_join(F.transform(pairs, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of pair hashes that two fingerprints have in common, of all in either:
    1 for equal fingerprints, 0 if only one is of an empty text."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (doc_id, text) and of their edited texts.

    The edited text has its second half replaced by as many characters from the
    start of the next document, in descending order of doc_id; after the last
    comes the first. Rows with the same doc_id follow in order of their texts'
    hashes, and rows without one come last. Null texts count as empty."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_fingerprint(docs, "text", "own")
    # Descending ids as text: flip all bits but the sign's, then read as unsigned.
    flipped = F.bitwise_not("doc_id").bitwiseXOR(F.lit(-(2**63)))
    key = F.coalesce(F.lpad(F.hex(flipped), 16, "0"), F.lit("~"))
    docs = with_neighbours(
        docs, key, F.xxhash64("text"), {"next_text": F.col("text"), "next_own": F.col("own")}, wrap=True
    )
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), chars - half), F.substr("next_text", F.lit(1), half))
    docs = docs.select("doc_id", "own", "next_own", chars.cast("long").alias("n_chars"), edited.alias("edited"))
    docs = with_fingerprint(docs, "edited", "changed")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
