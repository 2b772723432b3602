"""Finds documents that hold benchmark items, with DataFrame operations only.

1. In every document, the places are found where five consecutive words also occur in an item. Around each place the
   window is cut that would be the item, of the item's own length. A matching window always has such a place, since
   it shares most of its five-word shingles with the item. So no match is missed.
2. Equal windows are judged once per passage, however many documents share them, by the exact similarity of their
   shingle multisets. Pairs with too few shingles in common are left out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.skew import broadcast_if_small

SHINGLE = 5
#: Benchmark shingles looked for in one pass over the documents. Larger benchmarks take several passes.
SHINGLES_A_PASS = 20_000


# Arrays are bound to lambda variables, ``transform(array(x), v -> ...)[0]``: a column that lambdas refer to would be
# computed again for every element.


def words(text: str) -> str:
    """Lower-case words of letters and digits; punctuation and spacing do not matter."""
    return f"array_remove(split(lower({text}), '[^\\\\p{{L}}\\\\p{{M}}\\\\p{{N}}]+'), '')"


def shingles(of: str) -> str:
    """Hashes of all runs of five words in array ``of``, in order; empty if there are fewer words."""
    return f"""transform(array({of}), s -> if(size(s) >= {SHINGLE},
        transform(sequence(1, size(s) - {SHINGLE - 1}), i -> xxhash64(slice(s, i, {SHINGLE}))), cast(array() as array<bigint>)))[0]"""


def similarity(a: str, b: str) -> str:
    """Weighted Jaccard similarity of two shingle lists: each shingle weighs as often as it occurs."""
    total = lambda pick: f"""aggregate(array_union(v.a, v.b), 0, (n, x) ->
        n + {pick}(size(filter(v.a, y -> y = x)), size(filter(v.b, y -> y = x))))"""
    return f"transform(array(struct({a} as a, {b} as b)), v -> {total('least')} / {total('greatest')})[0]"


def _windows(docs: DataFrame, passages: DataFrame, hashes: list[int], longest: int) -> DataFrame:
    """(doc_id, passage_id, window): stretches of documents where a passage would be that shares one of ``hashes``."""
    wanted = ",".join(f"{h}L" if h > -(2**63) else "(-9223372036854775807L - 1L)" for h in hashes)
    # Only the words around a place travel on: as many as the longest item has, to either side.
    places = f"""explode(transform(array({words('text')}), w -> if(size(w) >= {SHINGLE},
        transform(
          filter(sequence(1, size(w) - {SHINGLE - 1}), i -> xxhash64(slice(w, i, {SHINGLE})) in ({wanted})),
          i -> struct(xxhash64(slice(w, i, {SHINGLE})) as shingle, least(i, {longest}) as place,
                      slice(w, greatest(i - {longest - 1}, 1), least(i, {longest}) + {longest}) as near)),
        null))[0]) as hit"""
    found = docs.select("doc_id", F.expr(places)).select("doc_id", "hit.*")
    known = passages.select("passage_id", "length", F.posexplode("shingles").alias("offset", "shingle"))
    start = F.col("place") - F.col("offset")
    window = F.slice("near", F.greatest(start, F.lit(1)), F.col("length") + F.least(start - 1, F.lit(0)))
    return found.join(broadcast_if_small(known), "shingle").select("doc_id", "passage_id", F.array_join(window, " ").alias("window")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity) for each document of ``docs`` that holds an item of ``benchmark``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. A document holds an item if
    some window of the item's length has shingle similarity of at least ``threshold`` with it. NULL and empty texts
    hold nothing, and items of fewer than five words are too short to tell from ordinary text. Repeated rows count once.
    """
    items = benchmark.select("item_id", F.expr(f"array_join({words('text')}, ' ')").alias("passage")).distinct()
    items = items.withColumn("passage_id", F.xxhash64("passage"))
    # Items of the same words are looked for once.
    passages = items.select("passage_id", "passage").distinct().select(
        "passage_id", F.size(F.split("passage", " ")).alias("length"), F.expr(shingles("split(passage, ' ')")).alias("shingles")
    ).filter(F.size("shingles") > 0).checkpoint()
    longest = passages.agg(F.max("length")).first()[0] or 0
    hashes = sorted(r[0] for r in passages.select(F.explode("shingles")).distinct().toLocalIterator())
    found = None
    for at in range(0, max(len(hashes), 1), SHINGLES_A_PASS):
        part = _windows(docs, passages, hashes[at : at + SHINGLES_A_PASS] or [0], longest)
        found = part if found is None else found.unionByName(part)
    held = found.distinct().checkpoint()

    pairs = held.select("passage_id", "window").distinct().join(broadcast_if_small(passages), "passage_id")
    # Stored before they are compared, so the shingles of a window are computed once.
    pairs = pairs.select("passage_id", "window", "shingles", F.expr(shingles("split(window, ' ')")).alias("own")).checkpoint()
    common = "size(filter(own, x -> array_contains(shingles, x)))"
    confirmed = pairs.filter(F.expr(common) / F.greatest(F.size("own"), F.size("shingles")) >= threshold).withColumn(
        "similarity", F.expr(similarity("own", "shingles"))
    ).filter(F.col("similarity") >= threshold).select("passage_id", "window", "similarity")
    leaks = held.join(confirmed, ["passage_id", "window"]).groupBy("doc_id", "passage_id").agg(F.max("similarity").alias("similarity"))
    return leaks.join(items.select("item_id", "passage_id"), "passage_id").groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with their columns unchanged.

    Rows are told apart by a hash of their text, so one without doc_id, or with a repeated one, is judged by its own text.
    """
    row = F.xxhash64("text")
    leaks = find_leaks(docs.select(row.alias("doc_id"), "text"), benchmark, threshold).select(F.col("doc_id").alias("__leak"))
    return docs.join(broadcast_if_small(leaks.distinct().checkpoint()), row == F.col("__leak"), "left_anti")
