"""Packing of tokenised documents into training sequences of equal length.

Documents are placed by the sum-of-squares rule: of all open sequences with room, a piece
goes to one after which the squared counts of open sequences per free length sum up to the
least. That keeps free lengths diverse, so that later pieces find exact fits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.storage import map_arrow
from roadpulse.llm.words import TextChunk, text_chunks

#: Documents that are packed together. Each group leaves a few sequences partly filled.
GROUP_DOCUMENTS = 4096
#: Words of which a Python worker remembers the tokens; some 30 bytes each.
REMEMBERED_WORDS = 3_000_000
_WORD_TOKENS: dict[str, WordTokens] = {}
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WordTokens:
    """Token ids of texts by a tokenizer that drops white space.

    Such a tokenizer treats every word alike wherever it stands, so each is encoded once.
    Known words are kept as sorted 64-bit hashes beside their tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self._encoded(["a \n b"]) != [b"".join(self._encoded(["a", "b"]))]:
            raise ValueError(f"{path}: a tokenizer that drops white space is needed")
        self.lowers = self._encoded(["Ab"]) == self._encoded(["ab"])
        # Plain words skip the tokenizer's clean-up, and are encoded many at once: where a
        # word ends shows in its last token.
        self.normalizer, self.last = self.tokenizer.normalizer, np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.splits = self._encoded(["ab.", "ab,"]) == [b"".join(self._encoded(["ab", x])) for x in ".,"]
        self._remember(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _remember(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Words by sorted hash, the number of tokens of each, and these one after another."""
        self.hashes, self.counts, self.ids = hashes, counts, ids
        self.starts, self.used = np.cumsum(counts) - counts, np.zeros(len(hashes), bool)

    def _tokens(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word."""
        plain, others, found = [], [], {}
        for word in words:
            text = word.decode()
            text = text.lower() if self.lowers and word.isalpha() else text
            simple = text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)
            (plain if simple else others).append((word, text))
        self.tokenizer.normalizer = None
        for first in range(0, len(plain), 1000):
            some = plain[first : first + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(t for _, t in some), add_special_tokens=False).ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) != len(some):
                others += some
                continue
            data = ids.tobytes()
            found.update((w, data[a:b]) for (w, _), a, b in zip(some, [0, *ends], ends))
        self.tokenizer.normalizer = self.normalizer
        found.update(zip((w for w, _ in others), self._encoded([t for _, t in others]), strict=True))
        return [found[w] for w in words]

    def _words(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of all words; a full stop or comma after a last letter is a word of its own."""
        starts, ends = chunk.words()
        if self.splits and len(starts):
            tail = np.isin(chunk.data[ends - 1], np.frombuffer(b".,", np.uint8)) & (ends - starts > 1)
            tail &= _IS_LETTER[chunk.data[np.maximum(ends - 2, 0)]]
            place = np.arange(len(starts)) + np.cumsum(tail) - tail
            both = np.empty((2, len(starts) + int(tail.sum())), np.int64)
            both[:, place] = starts, ends - tail
            both[:, place[tail] + 1] = ends[tail] - 1, ends[tail]
            starts, ends = both
        hashes = chunk.hashes(starts, ends)
        if self.lowers:
            others = np.concatenate(([0], np.cumsum(~_IS_LETTER[chunk.data])))
            hashes = np.where(others[starts] == others[ends], chunk.hashes(starts, ends, lower=True), hashes)
        return starts, ends, hashes

    def __call__(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts of a chunk, one after another, and where those of each text begin."""
        starts, ends, hashes = self._words(chunk)
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, words)
        new = np.append(self.hashes, 0)[at] != words if len(self.hashes) else np.ones(len(words), bool)
        new |= at == len(self.hashes)
        if new.any():
            if len(self.hashes) > REMEMBERED_WORDS:  # keep the words seen since the last time
                self.used[at[~new]] = True
                kept = np.repeat(self.used, self.counts)
                self._remember(self.hashes[self.used], self.counts[self.used], self.ids[kept])
                at = np.searchsorted(self.hashes, words)
            data, some = chunk.data.tobytes(), first[new]
            tokens = self._tokens([data[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])
            counts = np.array([len(t) // 4 for t in tokens], np.int64)
            used = np.insert(self.used, at[new], True)
            ids = np.insert(self.ids, np.repeat(np.append(self.starts, len(self.ids))[at[new]], counts), np.frombuffer(b"".join(tokens), "<u4"))
            self._remember(np.insert(self.hashes, at[new], words[new]), np.insert(self.counts, at[new], counts), ids)
            self.used = used
            at = np.searchsorted(self.hashes, words)
        self.used[at] = True
        at = at[which]
        counts = self.counts[at]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.starts[at] - bounds[:-1], counts) + np.arange(bounds[-1])]
        return ids, bounds[chunk.per_row(starts)]


def word_tokens(path: str) -> WordTokens:
    """The tokenizer at `path`, with the words that this worker has seen before."""
    if path not in _WORD_TOKENS:
        _WORD_TOKENS[path] = WordTokens(path)
    return _WORD_TOKENS[path]


def _pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        for batch in batches:
            for chunk in text_chunks(batch[2]):
                ids, bounds = tokens(chunk)
                data, rows = ids.astype("<u4").tobytes(), []
                own = (batch[k].slice(chunk.first, chunk.rows).to_pylist() for k in (0, 1))
                for doc_id, group, a, b in zip(*own, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    text = data[4 * a : 4 * b] + end
                    for piece, start in enumerate(range(0, len(text), 4 * capacity)):
                        part = text[start : start + 4 * capacity]
                        rows.append((doc_id, group, piece, start // 4, len(part) // 4, part))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.types, strict=True)], schema=_PIECE)

    return run


_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("pack", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


class OpenSequences:
    """Sequences with free room, and the sum-of-squares choice among them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_room: dict[int, list[int]] = {}
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece of `length` into a sequence; returns the sequence and the place in it."""
        counts, room = self.counts, self.capacity
        had, gets = counts[length:], counts[: room - length + 1]
        change = 2 * (gets - had) + 2
        change[0] = 1 - 2 * had[0]  # a full sequence is no longer open
        change[had == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if had[best]:
            room = best + length
            sequence = self.by_room[room].pop()
            counts[room] -= 1
        else:
            sequence = self.made
            self.made += 1
        left = room - length
        if left:
            counts[left] += 1
            self.by_room.setdefault(left, []).append(sequence)
        return sequence, self.capacity - room


def _placed(capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, sequences = None, OpenSequences(capacity)
        for batch in batches:
            places = []
            for group, length in zip(batch["pack"].to_pylist(), batch["length"].to_pylist(), strict=True):
                if group != pack:
                    pack, sequences = group, OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                places.append(((group << 32) + sequence, offset))
            new = [pa.array(c, pa.int64()) for c in zip(*places, strict=True)] if places else [pa.array([], pa.int64())] * 2
            kept = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "pack"]
            yield pa.RecordBatch.from_arrays([*kept, *new], names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and pack them into few sequences of at most `capacity` tokens.

    `tokenizer` is the path, the same on all executors, of a `tokenizers` file that drops
    white space. Each document gets `end_id` as its last token; a null or blank text has
    that token alone. Only a document longer than `capacity` is cut, into full pieces and a
    rest. Returns a row for each piece: doc_id, piece (from 0), start (the document's tokens
    before it), length, ids (little-endian 32-bit tokens), sequence_id and offset (its place
    there; sequences have no gaps). Repeated rows, and rows without a doc_id, are packed
    like any others. An empty table gives no rows.

    Documents are dealt by hash into groups of about GROUP_DOCUMENTS, and each group is
    packed by itself, longest pieces first. Of a group only its open sequences are kept in
    memory.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    pack = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(groups)).alias("pack")
    texts = docs.select(F.col("doc_id").cast("long"), pack, "text")
    pieces = map_arrow(texts, _pieces(tokenizer, capacity, end_id), "doc_id long, pack long, piece int, start long, length long, ids binary")
    dealt = pieces.repartition("pack").sortWithinPartitions("pack", F.desc("length"), "doc_id", "piece")
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return map_arrow(dealt, _placed(capacity), schema)
