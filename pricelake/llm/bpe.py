"""BPE encoding and decoding that equals the tokenizers library on texts of any length.

Texts are cut where white space follows other characters. No pre-token crosses such a place, so the pieces
encode independently, and a piece seen before need not be encoded again. A piece without white space can be
arbitrarily long (encoded data, scripts written without spaces). Its pre-tokens are cut into leaves, the leaves
are encoded in parallel, and neighbours are joined pairwise up a tree: a window around each join is encoded
anew and grows until its outer tokens equal those of both sides.

Most new pieces are one word with a blank before it. Many of them are joined and given to the bare merge model at
once, which saves the cost of a library call and a pattern match per word. No merge crosses from one to the next.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from pricelake.llm.frames import add_text_columns, kept_between_tasks

#: White space other than blank and line feed; libraries differ on some of these, so such texts are encoded whole.
RARE_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]")
PIECES = re.compile("[ \n]*[^ \n]+|[ \n]+")
#: One blank or line feed, a word of Latin letters, then ASCII punctuation without apostrophes.
PLAIN_WORD = re.compile("[ \n][A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+[!-&(-/:-@\\[-`{-~]*")
#: Plain words given to the merge model as one text.
JOINED = 64
#: Added to the code of a word's last character where the vocabulary tells word ends apart.
WORD_END = 0xE000
#: Characters above which a piece is encoded as a tree, and characters of a leaf.
LONG_PIECE, LEAF = 4096, 1024
#: Tokens that must agree on each side of a re-encoded window.
AGREE = 4
#: Encoded pieces remembered per task before those not met again are forgotten, and characters of the longest remembered.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64


def _byte_characters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else the next from 256 on."""
    visible = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
    return np.where(visible, np.arange(256), 255 + np.cumsum(~visible)).astype("<u4")


BYTE_CHARACTERS = _byte_characters()
#: Per byte of a plain word: 0 for white space, 1 for letters, 2 for punctuation.
BYTE_KINDS = np.array([0 if b in (10, 32) else 1 if b >= 128 or chr(b).isalpha() else 2 for b in range(256)], np.uint8)


class BpeEncoder:
    """Encodes whole texts with the BPE tokenizer in ``path`` (a file of the tokenizers library)."""

    def __init__(self, path: str, long_piece: int = LONG_PIECE, leaf: int = LEAF, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.path, self.long_piece, self.leaf, self.remembered = path, long_piece, leaf, remembered
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.specials = re.compile("(" + "|".join(sorted(added, key=len, reverse=True)) + ")") if added else None
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self._load_merges()
        probe = [" the", "\nThe", " \xc9t\xe9,", " THE##", " zqxj."]
        wanted = [e.ids for e in self.tokenizer.encode_batch(probe, add_special_tokens=False)]
        self.joins_words = [np.frombuffer(i, "<u4").tolist() for i in self._encode_words(probe)] == wanted

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids per text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        cut = [[t] if RARE_SPACE.search(t) else PIECES.findall(t) for t in (t or "" for t in texts)]
        every = set(chain.from_iterable(cut))
        new = list(every.difference(self.seen))
        if len(self.seen) + len(new) > self.remembered:
            self.older, self.seen = self.seen, {}
            new = list(every)
        if self.older:
            self.seen.update((p, self.older[p]) for p in new if p in self.older)
            new = [p for p in new if p not in self.seen]
        passing = [p for p in new if len(p) > LONGEST_REMEMBERED]
        # Spark already keeps every core busy with tasks; more threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if self.joins_words:
            words = [p for p in new if len(p) <= self.long_piece and PLAIN_WORD.fullmatch(p)]
            self.seen.update(zip(words, self._encode_words(words), strict=True))
            new = [p for p in new if p not in self.seen]
        short = [p for p in new if len(p) <= self.long_piece or RARE_SPACE.search(p)]
        for piece, found in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False), strict=True):
            self.seen[piece] = np.array(found.ids, "<u4").tobytes()
        for piece in new:
            if piece not in self.seen:
                self.seen[piece] = np.array(self.encode_unsplit(piece), "<u4").tobytes()
        ids = [np.frombuffer(b"".join(map(self.seen.__getitem__, pieces)), "<u4") for pieces in cut]
        for piece in passing:
            del self.seen[piece]
        return ids

    def encode_unsplit(self, text: str) -> list[int]:
        """Ids of a text without inner white space, by tree concatenation of its long pre-tokens."""
        os.environ["TOKENIZERS_PARALLELISM"] = "true"  # one such text can outweigh all others of a task
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            special = self.tokenizer.token_to_id(part) if self.specials and self.specials.fullmatch(part) else None
            if special is not None:
                ids.append(special)
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part) if part else []:
                ids += [i for i, _, _ in self._tree(word)]
        return ids

    def _load_merges(self) -> None:
        """The bare merge model. The mark of a word's end is folded into its last character, so words can be joined."""
        self.ending = ending = self.tokenizer.model.end_of_word_suffix
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        if not ending:
            self.merger = Tokenizer(self.tokenizer.model)
        else:

            def fold(token: str) -> str:
                marked = token.endswith(ending) and token != ending
                return token[: -len(ending) - 1] + chr(ord(token[-len(ending) - 1]) + WORD_END) if marked else token

            with open(self.path, encoding="utf-8") as file:
                merges = json.load(file)["model"]["merges"]
            vocab = {fold(token): i for token, i in vocab.items()}
            merges = [tuple(map(fold, m.split(" ") if isinstance(m, str) else m)) for m in merges]
            self.merger = Tokenizer(models.BPE(vocab=vocab, merges=merges))
        self.lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        self.lengths[list(vocab.values())] = [len(token) for token in vocab]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``, which all match PLAIN_WORD."""
        if not words:
            return []
        text = "".join(words)
        data = np.frombuffer((text.lower() if self.ending else text).encode(), np.uint8)
        kinds, symbols = BYTE_KINDS[data], BYTE_CHARACTERS[data]
        ends = np.append(np.flatnonzero(kinds == 0)[1:], len(data))
        if self.ending:  # such vocabularies drop white space
            symbols = (symbols + WORD_END * (kinds != np.append(kinds[1:], 0)).astype("<u4"))[kinds != 0]
            ends -= np.arange(1, len(ends) + 1)
        text = symbols.astype("<u4").tobytes().decode("utf-32-le")
        cuts = [0, *ends[JOINED - 1 : -1 : JOINED].tolist(), len(text)]
        found = self.merger.encode_batch_fast([text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), "<u4")
        stops = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 4).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def _spans(self, parts: list[str], starts: list[int]) -> list[list[tuple[int, int, int]]]:
        """(id, start, end) of each part's tokens."""
        found = self.merger.encode_batch(parts, add_special_tokens=False)
        return [[(t, s + a, s + b) for t, (a, b) in zip(e.ids, e.offsets, strict=True)] for e, s in zip(found, starts, strict=True)]

    def _tree(self, word: str) -> list[tuple[int, int, int]]:
        if self.ending:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        starts = list(range(0, len(word), self.leaf))
        level = self._spans([word[s : s + self.leaf] for s in starts], starts)
        while len(level) > 1:
            joined = [self._join(word, a, b) for a, b in zip(level[::2], level[1::2], strict=False)]
            level = joined + level[len(joined) * 2 :]
        return level[0] if level else []

    def _join(self, word: str, left: list, right: list) -> list:
        """Both sides' tokens, with those around the join replaced by a window's that agrees with either side."""
        reach = 2 * AGREE
        while True:
            i, j = max(0, len(left) - reach), min(len(right), reach)
            start, end = left[i][1], right[j - 1][2]
            window = self._spans([word[start:end]], [start])[0]
            fits_left = i == 0 or window[:AGREE] == left[i : i + AGREE]
            fits_right = j == len(right) or window[-AGREE:] == right[j - AGREE : j]
            if fits_left and fits_right:
                return left[:i] + window + right[j:]
            reach *= 2

    def pieces(self) -> list[str]:
        """The token text of every id."""
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]


def shared_encoder(path: str, remembered: int = REMEMBERED) -> BpeEncoder:
    """The worker's encoder for ``path``; loading one takes as long as encoding a megabyte."""
    return kept_between_tasks((path, os.stat(path).st_mtime_ns, remembered), lambda: BpeEncoder(path, remembered=remembered))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None, remembered: int = 100_000
) -> DataFrame:
    """``keep`` columns (doc_id by default) plus ``ids array<int>`` of each whole text.

    NULL and empty texts have no ids. Rows stay apart even if they repeat a doc_id. Each worker remembers the ids of up to
    twice ``remembered`` pieces of text, which take about half a kilobyte each; more save time, ids are the same.
    """

    def make():
        encoder = shared_encoder(tokenizer_path, remembered)
        return lambda texts: [encoder.encode(texts)]

    return add_text_columns(docs, "text", make, "ids array<int>", keep or ["doc_id"])


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and text of each row of ``encoded`` (doc_id, ids), special tokens included; NULL ids give NULL."""

    def make():
        tokenizer = Tokenizer.from_file(tokenizer_path)
        return lambda rows: [[None if ids is None else tokenizer.decode(ids, skip_special_tokens=False) for ids in rows]]

    return add_text_columns(encoded, "ids", make, "text string", ["doc_id"])


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 of the decimal ids and of the decoded text.

    The digests show whether two runs or two tokenizer versions encode a corpus alike, without storing its ids.
    """

    def make():
        encoder = shared_encoder(tokenizer_path)
        pieces = encoder.pieces()
        numbers = [str(i) for i in range(len(pieces))]

        def sha(text: str) -> str:
            return hashlib.sha256(text.encode("utf-8")).hexdigest()

        def compute(texts):
            ids = [i.tolist() for i in encoder.encode(texts)]
            if encoder.tokenizer.decoder is None:  # the library then joins the tokens with blanks
                decoded = (" ".join(map(pieces.__getitem__, i)) for i in ids)
            else:
                decoded = encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)
            return [[len(i) for i in ids], [sha(" ".join(map(numbers.__getitem__, i))) for i in ids], [sha(t) for t in decoded]]

        return compute

    return add_text_columns(docs, "text", make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", ["doc_id"])
