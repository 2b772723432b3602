"""Scores texts by a word n-gram model of the corpus: smoothed counts in a trie that all workers of a machine share.

1. Documents are stored in blocks as numbered words, each document closed by an end mark that counts as a word.
2. Words are counted over all training documents, and each block learns how often its own words occur, however rare.
3. Word by word, the trie grows: blocks count the n-grams that extend two overlapping entries of the trie, and those with a
   large enough share of all words are added. So at most ``1 / share`` n-grams of a length exist, which bounds the trie.
4. All rarer n-grams count as well: each block asks for the corpus counts of its own ones, and for what the rare successors
   of its contexts take (``shared_sums``). A block never learns more than it asks for, so this has no bound to keep. Answers
   are stored by themselves, one small number for each distinct n-gram of a block; blocks are never stored again.
5. Blocks are scored with the finished trie and these answers. A longer n-gram's probability is its discounted share of its context, plus what
   the discounts left over, spread like the next shorter n-gram; below all stand the exact counts of single words.

The trie is one file in the shared checkpoint folder, which Spark hands to every executor and workers map into memory.
"""

from __future__ import annotations

import mmap
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricelake.llm import word_blocks as wb
from pricelake.llm.frames import ROWS_AT_ONCE, WorkingTables, shuffles_removed, stored
from pricelake.llm.ngram_trie import DISCOUNT, VALUES, NgramTrie, build
from pricelake.llm.samples import fold
from pricelake.llm.shared_sums import SLICE, Question, add_up, answer_of, slices
from pricelake.llm.shingle_sets import mix
from pricelake.session import run_folder

#: Hash of the mark that ends a document; it also stands before a document's first word.
END = np.uint64(1)
_BLOCK = pa.schema([("block", pa.int64()), ("items", pa.binary()), ("hashes", pa.binary()), ("trained", pa.binary()),
                    ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))])
#: ``ours`` marks words for which the block stands in the whole corpus.
_COUNTED = pa.schema([*[f for f in _BLOCK if f.name != "trained"], ("counts", pa.binary()), ("ours", pa.binary())])

_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _row(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One row at a time, so that only one block is unpacked."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (doc_id, held_out, text): occurrences, hashes of distinct words, and their training counts."""
    blanks = wb.byte_set(" \t\n\x0b\x0c\r")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = wb.first_block(TaskContext.get().partitionId())
        words: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        ids: list[int | None] = []
        held: list[bool] = []

        def close() -> pa.RecordBatch:
            hashes, items = np.unique(np.concatenate(words), return_inverse=True)
            trained = np.bincount(items[~np.repeat(held, np.concatenate(sizes))], minlength=len(hashes))
            return _row(_BLOCK, number, wb.pack(items), wb.pack(hashes, 8), wb.pack(trained), ids, held)

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                data, begins = wb.text_bytes(part.column(2))
                found = list(wb.find_words(data, begins, blanks, np.zeros(256, bool)))
                starts, hashes = (np.concatenate([np.zeros(0, np.int64), *[f[i] for f in found]]) for i in (0, 2))
                upto = np.searchsorted(starts, begins[1:])
                words.append(np.insert(hashes.astype(np.uint64), upto, END))
                sizes.append(np.diff(upto, prepend=0) + 1)
                ids += part.column(0).to_pylist()
                held += part.column(1).to_pylist()
                if 2 * sum(map(len, words)) >= wb.BLOCK_WORDS:  # a word here takes twice the memory it does elsewhere
                    yield close()
                    number, words, sizes, ids, held = number + 1, [], [], [], []
        if ids:
            yield close()

    return docs.mapInArrow(run, from_arrow_schema(_BLOCK))


def _ask_words(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Asks for the corpus counts of the distinct words of blocks (block, hashes, trained)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                yield from slices(row["block"], Question(wb.unpack(row["hashes"], 8), wb.unpack(row["trained"])), bits)

    return run


def _with_counts(least: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Gives a block the corpus counts of its words, and forgets the hashes of those too rare for n-grams."""

    def run(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        row, (counts, ours) = block.to_pylist()[0], answer_of(answers)
        hashes = wb.unpack(row["hashes"], 8)  # rising, as the answers are
        row |= {"hashes": wb.pack(np.where((counts >= least) | (hashes == END), hashes, 0), 8), "counts": wb.pack(counts), "ours": wb.pack(ours)}
        return pa.Table.from_batches([_row(_COUNTED, *[row[f.name] for f in _COUNTED])])

    return run


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tokens, known): occurrences and number of the training words that blocks (counts, ours) stand for."""
    for batch in batches:
        for row in _rows(batch):
            counts = wb.unpack(row["counts"])[wb.unpack(row["ours"]) > 0]
            yield pa.RecordBatch.from_arrays([pa.array([int(n)]) for n in (counts.sum(), np.count_nonzero(counts))], names=["tokens", "known"])


def _frequent_words(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(hash, total) of each word with ``least`` occurrences, once, from blocks (hashes, counts, ours)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                hashes, counts = wb.unpack(row["hashes"], 8).view(np.int64), wb.unpack(row["counts"])
                often = (wb.unpack(row["ours"]) > 0) & (counts >= least)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[often]), pa.array(counts[often])], names=["hash", "total"])

    return run


class _Words:
    """The words of a block as entries of a trie, level by level."""

    def __init__(self, row: dict, trie: NgramTrie):
        items, hashes = wb.unpack(row["items"]), wb.unpack(row["hashes"], 8)
        self.ends = np.flatnonzero(hashes[items] == END)
        self.counts = wb.unpack(row["counts"])[items]
        words = trie.words(hashes).astype(np.int32)
        begins = np.zeros(len(items), bool)
        begins[np.append(0, self.ends[:-1] + 1)] = True
        # entries[k][i]: the n-gram of k words that ends at i. Before a document's first word stands an end mark.
        earlier = lambda entries, first: np.where(begins, first, np.roll(entries, 1)).astype(np.int32)
        self.entries = {1: words[items]}
        self.before = {1: earlier(self.entries[1], words[items[self.ends[0]]])}
        for k in range(2, trie.order + 1):
            self.entries[k] = trie.extend(k, *self.pair(k))
            self.before[k] = earlier(self.entries[k], -1)

    def pair(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(context, successor, last) of the n-gram of ``k`` words that ends at each place."""
        return self.before[k - 1], self.entries[k - 1], self.before[k - 2] if k > 2 else self.before[1]


class _RareNgrams:
    """The n-grams of a block that are not in the trie, as far as its questions about them are answered.

    Question ``k`` asks for the counts of n-grams of ``k`` words, and for what the rare ones of ``k - 1`` words take from their
    contexts. Only n-grams whose two overlapping parts occur ``least`` times can do so themselves.
    """

    def __init__(self, row: dict, trie: NgramTrie, least: int, answers: list[tuple[np.ndarray, np.ndarray]]):
        self.row, self.trie, self.words, self.least = row, trie, _Words(row, trie), least
        hashes = wb.unpack(row["hashes"], 8)[wb.unpack(row["items"])]
        self.begins = np.append(0, self.words.ends[:-1] + 1)
        #: By length: hash and count of the n-gram that ends at each place, and of its context.
        self.hashes, self.counts = {1: hashes}, {1: self.words.counts}
        self.contexts, self.above = {}, {}
        #: By length, for n-grams outside the trie: places that stand for one in the whole corpus; what all take from a context.
        self.first: dict[int, np.ndarray] = {}
        self.taken: dict[int, np.ndarray] = {}
        self._extend(2)
        for k, (sums, ours) in enumerate(answers, 2):
            self._learn(k, sums, ours)
            if k < trie.order:
                self._extend(k + 1)

    def _extend(self, k: int) -> None:
        context, above = np.roll(self.hashes[k - 1], 1), np.roll(self.counts[k - 1], 1)
        context[self.begins] = END if k == 2 else 0
        above[self.begins] = self.counts[1][self.words.ends[0]] if k == 2 else 0
        self.contexts[k], self.above[k] = context, above
        self.hashes[k] = mix(mix(context + np.uint64(k)) ^ self.hashes[1])

    def _places(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places whose n-gram, and places whose context, question ``k`` is about."""
        none = np.zeros(0, np.int64)
        able = lambda: (self.above[k] >= self.least) & (self.counts[k - 1] >= self.least) & (self.words.entries[k] < 0)
        return np.flatnonzero(able()) if k <= self.trie.order else none, np.flatnonzero(self.above[k - 1] >= self.least) if k > 2 else none

    def question(self, k: int) -> Question:
        ngrams, contexts = self._places(k)
        taught = ~np.repeat(self.row["held_out"], np.diff(self.words.ends, prepend=-1))
        keys, values = [], []
        if k <= self.trie.order:
            keys, values = [self.hashes[k][ngrams]], [taught[ngrams]]
        if k > 2:
            # In quarters, as DISCOUNT is three of them, so that sums are exact.
            takes = np.where(self.first[k - 1], 4 * self.counts[k - 1] - int(4 * DISCOUNT), 0)
            keys, values = [*keys, mix(~self.contexts[k - 1][contexts])], [*values, takes[contexts]]
        return Question(np.concatenate(keys), np.concatenate(values))

    def _learn(self, k: int, sums: np.ndarray, ours: np.ndarray) -> None:
        """Takes in the answer to question ``k``: sums by key, and marks on keys for which the block stands in the whole corpus."""
        question, (ngrams, contexts) = self.question(k), self._places(k)
        told = sums[question.inverse]
        if k <= self.trie.order:
            entry, counts = self.words.entries[k], told[: len(ngrams)]
            stands = np.zeros(len(told), bool)
            stands[question.place[ours]] = True
            self.first[k] = np.zeros(len(entry), bool)
            self.first[k][ngrams] = stands[: len(ngrams)] & (counts >= self.least)
            # Nothing extends the longest n-grams, so the trie has no counts of its own ones.
            listed = np.append(self.trie.arrays[f"{k}/count"], 0)[entry] if k < self.trie.order else 0
            self.counts[k] = np.where(entry >= 0, listed, 0).astype(np.int64)
            self.counts[k][ngrams] = np.where(counts >= self.least, counts, 0)
        if k > 2:
            self.taken[k - 1] = np.zeros(len(self.hashes[1]))
            self.taken[k - 1][contexts] = told[len(told) - len(contexts) :] / 4


def _mapped(name: str) -> NgramTrie:
    with open(SparkFiles.get(name), "rb") as file:
        return NgramTrie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def _share(spark: SparkSession, trie: bytes) -> str:
    """Stores a trie in the shared folder and has executors fetch it; returns its file name."""
    name = f"trie-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'tries')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(trie))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _extensions(name: str, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the n-grams of ``k`` words in training documents whose two overlapping parts are in the trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _mapped(name)
        for batch in batches:
            for row in _rows(batch):
                words = _Words(row, trie)
                context, successor = (entries.astype(np.int64) for entries in words.pair(k)[:2])
                taught = ~np.repeat(row["held_out"], np.diff(words.ends, prepend=-1))
                able = taught & (context >= 0) & (successor >= 0)
                pairs, n = np.unique(context[able] << 32 | successor[able], return_counts=True)
                for start in range(0, len(n), wb.LISTED):
                    part = slice(start, start + wb.LISTED)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[part]), pa.array(n[part])], names=["pair", "n"])

    return run


def _each_block(make: Callable[[dict, list], Iterator[pa.RecordBatch]], blocks: DataFrame, answers: list[DataFrame], schema: pa.Schema) -> DataFrame:
    """What ``make`` returns for each block and the answers to its questions so far."""
    if not answers:
        return blocks.mapInArrow(lambda batches: (made for batch in batches for row in _rows(batch) for made in make(row, [])), from_arrow_schema(schema))
    told = reduce(DataFrame.unionAll, [a.withColumn("k", F.lit(k)) for k, a in enumerate(answers)])
    questions = range(len(answers))

    def run(key: tuple, block: pa.Table, told: pa.Table) -> pa.Table:
        by_question = [answer_of(told.filter(pc.equal(told["k"], k))) for k in questions]
        return pa.Table.from_batches(make(block.to_pylist()[0], by_question), schema)

    return blocks.groupBy("block").cogroup(told.groupBy("of")).applyInArrow(run, from_arrow_schema(schema))


def _ask(name: str, k: int, least: int, bits: int) -> Callable[[dict, list], Iterator[pa.RecordBatch]]:
    """Question ``k`` of a block about its rare n-grams."""
    return lambda row, answers: slices(row["block"], _RareNgrams(row, _mapped(name), least, answers).question(k), bits)


def _trained(docs: DataFrame, order: int, share: float, least: int) -> tuple[str, DataFrame, list[DataFrame]]:
    """(file name of the trie, blocks, answers to their questions about rarer n-grams)."""
    spark = docs.sparkSession
    tables = WorkingTables(spark, "text-blocks")
    blocks = tables.store(_blocks(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "held_out", "text")))
    bits = max(5, (blocks.count() // 2).bit_length())
    answers = add_up(blocks.select("block", "hashes", "trained").mapInArrow(_ask_words(bits), from_arrow_schema(SLICE)))
    counted = blocks.drop("trained").groupBy("block").cogroup(answers.groupBy("of"))
    blocks = tables.store(counted.applyInArrow(_with_counts(least), from_arrow_schema(_COUNTED)))
    sizes = blocks.select("counts", "ours").mapInArrow(_sizes, "tokens bigint, known bigint")
    tokens, known = (n or 0 for n in sizes.agg(F.sum("tokens"), F.sum("known")).first())
    frequent = max(least, int(np.ceil(share * tokens)))

    listed = blocks.select("hashes", "counts", "ours").mapInArrow(_frequent_words(frequent), "hash bigint, total bigint").toArrow()
    hashes = listed["hash"].to_numpy().astype(np.int64).view(np.uint64)
    by_hash = np.argsort(hashes)
    levels: list[tuple[np.ndarray, ...]] = []
    first = (hashes[by_hash], listed["total"].to_numpy()[by_hash], tokens, known)
    name = _share(spark, build(*first, levels))
    for k in range(2, order + 1):
        found = blocks.mapInArrow(_extensions(name, k), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        found = found.filter(F.col("n") >= frequent).toArrow().sort_by("pair")  # at most 1 / share rows
        pairs, n = (found[c].to_numpy().astype(np.int64) for c in ("pair", "n"))
        levels.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
        name = _share(spark, build(*first, levels))
    answers: list[DataFrame] = []
    for k in range(2, order + 2) if order > 1 and frequent > least else []:
        answers.append(stored(add_up(_each_block(_ask(name, k, least, bits), blocks, answers, SLICE)), "ngram-answers", "zstd"))
    return name, blocks, answers


def train_and_score(docs: DataFrame, order: int = 3, share: float = 1e-7, least: int = 2) -> DataFrame:
    """Scores of all ``docs`` (doc_id, held_out, text) by a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training knows), train_tokens, base_score (log10 probability by
    single words, counted once more than they occur) and score (log10 probability by the n-gram model). All n-grams with
    ``least`` occurrences count; those that make up ``share`` of all training words are kept in the trie.

    Words are what white space separates, with A-Z as a-z; a NULL or empty text has only its end. Every row is scored by
    itself, also where doc_ids repeat or are NULL.
    """
    with shuffles_removed(docs.sparkSession):
        name, blocks, answers = _trained(docs, order, share, least)
    return _each_block(_scores(name, least), blocks, answers, _SCORED)


def _scores(name: str, least: int) -> Callable[[dict, list], Iterator[pa.RecordBatch]]:
    """Scores every document of a block with a trie and what the block was told of rarer n-grams."""

    def run(row: dict, answers: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        trie = _mapped(name)
        rare = _RareNgrams(row, trie, least, answers) if answers else None
        words = rare.words if rare else _Words(row, trie)
        base = (words.counts + 1) / (trie.tokens + trie.known + 1)
        chance = base
        for k in range(2, trie.order + 1):
            context, entry = words.before[k - 1], words.entries[k]
            rest = np.where(context >= 0, VALUES[np.append(trie.arrays[f"{k - 1}/rest"], 0)[context]], 1.0)
            own = np.where(entry >= 0, VALUES[np.append(trie.arrays[f"{k}/share"], 255)[entry]], 0.0)
            if rare:
                above = np.maximum(rare.above[k], 1)
                own = np.where((entry < 0) & (rare.counts[k] > 0), (rare.counts[k] - DISCOUNT) / above, own)
                taken = rare.taken[k] + np.where(context >= 0, np.append(trie.arrays[f"{k - 1}/taken"], 0)[context], 0) / 4
                rest = np.where(rare.taken[k] > 0, 1 - taken / above, rest)
            chance = own + rest * chance
        begins = np.append(0, words.ends[:-1] + 1)
        total = lambda values: np.add.reduceat(values, begins)
        columns = [row["doc_ids"], row["held_out"], np.diff(words.ends, prepend=-1), total((words.counts > 0).astype(np.int64))]
        columns += [np.full(len(begins), trie.tokens), total(np.log10(base)), total(np.log10(chance))]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCORED, strict=True)], schema=_SCORED)

    return run


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Scores of all documents by a model that never saw fold ``held_out``, which so shows what it knows of new texts."""
    return train_and_score(docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "text"))
