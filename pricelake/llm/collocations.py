"""Phrases whose words stand together far more often than chance: set-oriented mining over occurrence relations.

1. The relation of all word occurrences is stored, sorted by place, in blocks (see ``word_blocks``).
2. Groups are counted over the whole corpus, and only occurrences of frequent groups are extended.
3. A merge-join of the relation with itself on neighbouring places gives the occurrences of groups that are one word longer:
   two frequent groups of k words that overlap in k - 1 words. They are counted in turn, up to the longest length.

A group is counted over its (block, group) rows: it has one per block, however often it occurs there. The same pass tells each
block which of its groups are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricelake.llm import word_blocks as wb
from pricelake.llm.frames import ROWS_AT_ONCE, WorkingTables, stored

BLANKS, BREAKS = " \t", ".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
_HEAD = [("block", pa.int64()), ("places", pa.binary()), ("items", pa.binary()), ("item", pa.int32()), ("n", pa.int64())]
_WORDS = pa.schema([*_HEAD, ("lang", pa.string()), ("word", pa.string())])
_GROUPS = pa.schema([*_HEAD, ("first", pa.int64()), ("second", pa.int64())])


def _occurrences(docs: DataFrame) -> DataFrame:
    """The occurrence relation of single words; a block lists its distinct words per language with their counts."""
    between, breaks = wb.byte_set(BLANKS + BREAKS), wb.byte_set(BREAKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = wb.first_block(TaskContext.get().partitionId())
        names: dict[str, int] = {}
        block = wb.WordBlock()

        def close() -> Iterator[pa.RecordBatch]:
            places, items, words, groups = block.close()
            langs = pa.array(list(names), pa.string()).take(pa.array(groups))
            return wb.block_rows(_WORDS, number, places, items, [langs, words.cast(pa.string())])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                groups = np.array([names.setdefault(lang, len(names)) for lang in part.column(0).to_pylist()])
                block.add(*wb.text_bytes(part.column(1)), between, breaks, groups)
                if block.size >= wb.BLOCK_WORDS:
                    yield from close()
                    number, block = number + 1, wb.WordBlock()
        if block.size:
            yield from close()

    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(run, from_arrow_schema(_WORDS))


def _extend(key: tuple, relation: pa.Table, frequent: pa.Table) -> pa.Table:
    """A block's occurrences of groups one word longer, made of two overlapping groups that are both frequent."""
    places, items = wb.places_and_items(relation)
    ids = frequent["id"].to_numpy()
    rank = np.full(int(items.max(initial=-1)) + 1, -1)
    rank[frequent["item"].to_numpy()] = np.arange(len(ids))
    groups = rank[items]
    places, groups = places[groups >= 0], groups[groups >= 0]
    follows = np.flatnonzero(np.diff(places) == 1)
    pairs, items = np.unique(groups[follows] * len(ids) + groups[follows + 1], return_inverse=True)
    if not len(pairs):
        return _GROUPS.empty_table()
    about = [pa.array(ids[pairs // len(ids)]), pa.array(ids[pairs % len(ids)])]
    return pa.Table.from_batches(wb.block_rows(_GROUPS, key[0].as_py(), places[follows], items, about))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals) of ``docs`` (text, lang).

    ``phrases`` has lang, phrase, length and n of every phrase of up to ``longest`` words that occurs ``least`` times in its
    language, ``totals`` lang and words, the number of all word occurrences.
    """
    tables = WorkingTables(docs.sparkSession, "occurrences")
    relation, seen = wb.split_rows(tables.store(_occurrences(docs)))
    totals = stored(seen.groupBy("lang").agg(F.sum("n").alias("words")), "word-totals")
    # Nearly all occurrences are of frequent words, so only longer groups are reduced to frequent ones.
    words = wb.with_totals(seen, "lang", "word")
    stands = (F.col("mark") == F.col("id")) & (F.col("total") >= least)
    words = stored(words.select("mark", "id", "total", "lang", F.when(stands, F.col("word")).alias("word")), "words", "zstd")
    known = words.filter("word is not null").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.col("total").alias("n"))
    levels, frequent = [known.withColumn("length", F.lit(1))], words
    for length in range(2, longest + 1):
        grown = relation.groupBy("block").cogroup(wb.marked_places(frequent).groupBy("of")).applyInArrow(_extend, from_arrow_schema(_GROUPS))
        relation, seen = wb.split_rows(tables.store(grown))
        frequent = stored(wb.with_totals(seen, "first", "second").filter(F.col("total") >= least), "frequent-groups")
        begin = known.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"))
        end = known.select(F.col("id").alias("second"), "last")
        known = frequent.filter("mark = id").select("id", "first", "second", F.col("total").alias("n"))
        known = known.join(begin, "first").join(end, "second").withColumn("phrase", F.concat_ws(" ", "begin", "last"))
        known = stored(known.drop("begin", "first", "second"), "phrases")
        levels.append(known.withColumn("length", F.lit(length)))
    phrases = reduce(DataFrame.union, [k.select("lang", "phrase", "length", "n") for k in levels])
    return phrases, totals


def _exact(column: str):
    """Counts as 18-digit decimals, whose products of two, times a thousand, stay exact."""
    return F.col(column).cast("decimal(17,0)")


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """The ``top`` collocations per language in ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    Words are what blanks and tabs separate, with A-Z as a-z; phrases do not cross punctuation marks, line ends or texts. A
    phrase of 2 to ``longest`` words with ``a >= least`` occurrences is cut in two parts that occur l and r times, where
    ``floor(1000 * a * n / (l * r))`` is smallest, at the first such place; n counts all words of the language. Phrases inside
    a longer one that occurs at least ``absorb_percent`` as often are left out. Ties go to the more frequent phrase, then to
    the smaller one in byte order. NULL texts are empty; a NULL lang counts as ``und``. Repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    split = lambda name: F.split(name, " ")
    part = lambda words, start, size: F.array_join(F.slice(words, start, size), " ")

    candidates = phrases.filter("length > 1")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    words = split(F.col("phrase"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", part(words, F.lit(1), F.col("k")).alias("left"), part(words, F.col("k") + 1, F.col("length")).alias("right"))
    side = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals.withColumnRenamed("words", "n"), "lang")
    product = F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n")
    cuts = cuts.withColumn("top", product).withColumn("bottom", _exact("l") * _exact("r")).withColumn("score", F.expr("top div bottom"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(words, F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    absorbed = F.coalesce(100 * F.col("longer") >= absorb_percent * F.col("a"), F.lit(False))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(~absorbed).select("lang", "phrase", "a", "n", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
