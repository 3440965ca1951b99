"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut where no piece of the vocabulary can reach across, which leaves short
words; each different word is encoded once and remembered.  All new words of a block
lie in one flat symbol array.  A round finds the best-ranked adjacent pair of every
word at once, merges its leftmost occurrence in each, and compacts the arrays; words
without a pair left drop out.  Characters outside the vocabulary become byte pieces.

The result equals the sentencepiece library's for models with BPE pieces, byte
fallback and identity normalisation; other models are refused.  The library itself
only reads the model file here.  NULL texts are encoded as empty ones.  Every input
row gives one row.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from intakeline.llm.textbytes import blocks, mix

SPACE = "▁"
#: Words with more characters than this are merged one by one with a heap: a round passes over a
#: whole word for one merge, so its time grows with the square of the length.
LONG_WORD = 1000
#: Words remembered by a Python worker before it starts afresh (about 60 bytes each).
REMEMBERED = 1_000_000
_NO_RANK = np.iinfo(np.int32).max
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class PieceTable:
    """Strings of all ids laid end to end, so that ids become text with one gather."""

    def __init__(self, strings: list[bytes]):
        self.size = np.array([len(s) for s in strings], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.size)[:-1]])
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_spans(self.start[ids], self.size[ids])]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the given spans, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.encode(" a  b ", out_type=str) != model.encode(" a  b ", out_type=str, add_bos=False) or model.decode(model.encode("ﬁ  x ")) != "ﬁ  x ":
            raise ValueError(f"{model_file}: only identity normalisation is supported")
        self.end = model.eos_id()
        n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)])
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(model.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError(f"{model_file}: only models with byte fallback are supported")
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError(f"{model_file}: pieces that run over a word's end are not supported")
        # Characters get symbol numbers of their own: their piece's id, or one past the pieces.
        longer = [p for p in ids if len(p) > 1]
        inner = set("".join(longer))
        symbols = dict(ids)
        for c in sorted(inner - ids.keys()):
            symbols[c] = n + len(symbols)
        scores = np.array([model.get_score(ids[p]) for p in longer])
        ranks = np.unique(-scores, return_inverse=True)[1]
        left, right, made, rank = [], [], [], []
        for p, r in zip(longer, ranks.tolist()):
            for k in range(1, len(p)):
                if p[:k] in symbols and p[k:] in symbols:
                    left.append(symbols[p[:k]])
                    right.append(symbols[p[k:]])
                    made.append(ids[p])
                    rank.append(r)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        self._bits = max(4, int(len(keys)).bit_length() + 3)
        self._keys, self._made, self._rank, self._probes = self._hash_table(keys, np.array(made, np.int32), np.array(rank, np.int32))
        top = max([ord(c) for c in symbols if len(c) == 1], default=0)
        self._symbol = np.full(top + 2, -1, np.int64)
        for c, i in symbols.items():
            if len(c) == 1:
                self._symbol[ord(c)] = i
        self._joins = np.zeros(top + 2, bool)
        self._joins[[ord(c) for c in inner]] = True
        self._n_pieces = n
        texts = [b"" if model.is_control(i) else model.decode([i]).encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self._texts = PieceTable(texts)
        self._opens_with_space = np.array([not special[i] and p.startswith(SPACE) for i, p in enumerate(pieces)])
        self._decimals = PieceTable([b" %d" % i for i in range(n)])
        self._forget()

    def _hash_table(self, keys: np.ndarray, made: np.ndarray, rank: np.ndarray):
        size = 1 << self._bits
        table, at_made, at_rank = np.full(size, -1, np.int64), np.zeros(size, np.int32), np.full(size, _NO_RANK, np.int32)
        left, probe = np.arange(len(keys)), 0
        while len(left):
            slot = (self._slots(keys[left]) + probe) & (size - 1)
            free = table[slot] == -1
            slots, first = np.unique(slot[free], return_index=True)
            put = left[free][first]
            table[slots], at_made[slots], at_rank[slots] = keys[put], made[put], rank[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            probe += 1
        return table, at_made, at_rank, probe

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of adjacent symbols; pairs that don't merge have the last rank."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slots(keys)
        rank, made = np.full(len(keys), _NO_RANK, np.int32), np.zeros(len(keys), np.int32)
        open_ = np.arange(len(keys))
        for probe in range(self._probes):
            at = (slot[open_] + probe) & (len(self._keys) - 1)
            found = self._keys[at]
            hit = found == keys[open_]
            rank[open_[hit]], made[open_[hit]] = self._rank[at[hit]], self._made[at[hit]]
            open_ = open_[~hit & (found != -1)]
            if not len(open_):
                break
        return rank, made

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._known_start = np.zeros(0, np.int64)
        self._known_size = np.zeros(0, np.int64)
        self._known_ids = np.zeros(0, np.int32)

    def _merge(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair remains; symbols and their words, in order."""
        done_symbols, done_words, done_places = [], [], []
        place = np.arange(len(symbols))
        rank, made = self._rank_all(symbols, word)
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(first, append=len(symbols))
            ended = np.repeat(best == _NO_RANK, sizes)
            if ended.any():
                done_symbols.append(symbols[ended])
                done_words.append(word[ended])
                done_places.append(place[ended])
                keep = ~ended
                symbols, word, place, rank, made = symbols[keep], word[keep], place[keep], rank[keep], made[keep]
                sizes, best = sizes[best != _NO_RANK], best[best != _NO_RANK]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            hits = hits[np.diff(word[hits], prepend=-1) != 0]
            symbols[hits] = made[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))
            symbols, word, place, rank, made = symbols[keep], word[keep], place[keep], rank[keep], made[keep]
            touched = np.concatenate([at, at[at > 0] - 1])
            self._rank_some(symbols, word, rank, made, touched)
        if not done_symbols:
            return symbols, word
        order = np.argsort(np.concatenate(done_places), kind="stable")
        return np.concatenate(done_symbols)[order], np.concatenate(done_words)[order]

    def _rank_all(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, made = np.full(len(symbols), _NO_RANK, np.int32), np.zeros(len(symbols), np.int32)
        self._rank_some(symbols, word, rank, made, np.arange(len(symbols)))
        return rank, made

    def _rank_some(self, symbols, word, rank, made, at) -> None:
        rank[at] = _NO_RANK
        at = at[at < len(symbols) - 1]
        at = at[word[at] == word[at + 1]]
        rank[at], made[at] = self._pairs(symbols[at], symbols[at + 1])

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word: best rank first, then leftmost."""
        n = len(symbols)
        own, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        rank, made = self._pairs(symbols[:-1], symbols[1:])
        heap = [(r, i, own[i], own[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), made.tolist())) if r != _NO_RANK]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}

        def offer(i: int, j: int) -> None:
            pair = own[i], own[j]
            if pair not in known:
                r, m = self._pairs(np.array(pair[:1]), np.array(pair[1:]))
                known[pair] = int(r[0]), int(m[0])
            if known[pair][0] != _NO_RANK:
                heapq.heappush(heap, (known[pair][0], i, *pair, known[pair][1]))

        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if own[i] != a or j >= n or own[j] != b:
                continue
            own[i], own[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return np.array([s for s in own if s != -1], np.int64)

    def _learn(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words given by their characters and remember them."""
        flat = chars[_spans(starts, sizes)]
        word = np.repeat(np.arange(len(starts)), sizes)
        symbols = self._symbol[np.minimum(flat, len(self._symbol) - 1)]
        unknown = symbols < 0
        symbols[unknown] = -2 - flat[unknown].astype(np.int64)
        long_words = np.flatnonzero(sizes > LONG_WORD)
        parts, words = [], []
        if len(long_words):
            ends = np.cumsum(sizes)
            for w in long_words.tolist():
                parts.append(self._merge_long(symbols[ends[w] - sizes[w] : ends[w]]))
                words.append(np.full(len(parts[-1]), w))
            short = (sizes <= LONG_WORD)[word]
            symbols, word = symbols[short], word[short]
        merged, own = self._merge(symbols, word, len(starts))
        if parts:
            merged, own = np.concatenate([merged, *parts]), np.concatenate([own, *words])
            order = np.argsort(own, kind="stable")
            merged, own = merged[order], own[order]
        ids, own = self._spell(merged, own)
        counts = np.bincount(own, minlength=len(starts))
        begin = np.cumsum(counts) - counts + len(self._known_ids)
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known)
        self._known = known[order]
        self._known_start = np.concatenate([self._known_start, begin])[order]
        self._known_size = np.concatenate([self._known_size, counts])[order]
        self._known_ids = np.concatenate([self._known_ids, ids])

    def _spell(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that have no piece by their UTF-8 bytes' pieces."""
        odd = (symbols < 0) | (symbols >= self._n_pieces)
        if not odd.any():
            return symbols.astype(np.int32), word
        names = {int(i): chr(c) for c, i in enumerate(self._symbol) if i >= self._n_pieces}
        at = np.flatnonzero(odd)
        kinds, which = np.unique(symbols[at], return_inverse=True)
        spelled = PieceTable([(names[k] if k >= 0 else chr(-2 - k)).encode("utf-8", "surrogatepass") for k in kinds.tolist()])
        counts = np.ones(len(symbols), np.int64)
        counts[at] = spelled.size[which]
        ids = np.repeat(symbols, counts)
        ids[np.repeat(odd, counts)] = self.byte_ids[spelled.join(which)]
        return ids.astype(np.int32), np.repeat(word, counts)

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block's texts without the end id, and where each text's ids start."""
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        # A space goes before every text that isn't empty.
        full = sizes > 0
        raw = np.full(len(data) + int(full.sum()), 0x20, np.uint8)
        starts = offsets[:-1] + np.cumsum(full) - full
        raw[_spans(starts + full, sizes)] = data
        chars = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
        chars[chars == 0x20] = ord(SPACE)
        lead = (raw & 0xC0) != 0x80
        text_starts = np.concatenate([[0], np.cumsum(lead)])[np.append(starts, len(raw))]
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(n + 1, np.int64)
        joins = self._joins[np.minimum(chars, len(self._joins) - 1)]
        gap = chars == ord(SPACE)
        cut = np.ones(len(chars), bool)
        cut[1:] = ~joins[1:] | ~joins[:-1] | (gap[1:] & ~gap[:-1])
        cut[text_starts[:-1][full]] = True
        word = np.flatnonzero(cut)
        length = np.diff(word, append=len(chars))
        place = np.arange(len(chars)) - np.repeat(word, length)
        codes = mix(chars.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        hashes = mix(np.add.reduceat(codes, word) + length.astype(np.uint64))
        kinds, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self._known, kinds), max(0, len(self._known) - 1))
        new = self._known[at] != kinds if len(self._known) else np.ones(len(kinds), bool)
        if new.any():
            self._learn(chars, word[first[new]], length[first[new]], kinds[new])
            at = np.searchsorted(self._known, kinds)
        starts_at, counts = self._known_start[at][which], self._known_size[at][which]
        ids = self._known_ids[_spans(starts_at, counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(word, text_starts)]

    def encode(self, text: str | None) -> list[int]:
        """Ids of one text, the end id last."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        return [*self.encode_block(data, np.array([0, len(data)]))[0].tolist(), self.end]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of some ids; the space put before the text is taken off again."""
        raw = self._texts.join(np.asarray(ids, np.int64)).tobytes()
        spoken = np.flatnonzero(self._texts.size[ids] > 0)
        if len(spoken) and self._opens_with_space[ids[spoken[0]]]:
            raw = raw[1:]
        try:
            raw.decode()
            return raw
        except UnicodeDecodeError:
            return raw.decode("utf-8", "one_mark_per_byte").encode()

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(np.array(ids, np.int64)).decode()

    def decimals(self, ids: np.ndarray) -> bytes:
        """Decimal ids joined by one space."""
        return self._decimals.join(ids).tobytes()[1:]


@functools.lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _each_text(codec: PieceCodec, column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in blocks(column):
        ids, starts = codec.encode_block(data, offsets)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield np.append(ids[a:b], np.int32(codec.end))


def encode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of ints, the end id last) of every row.

    ``model_file`` must lie at the same path on every worker.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                ids = list(_each_text(codec, part.column(1)))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["key", "ids"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, model_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and the ``text`` that ``ids`` stand for; NULL ids give an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            texts = [codec.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = encoded.select(key).schema[0].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(read, f"key {kind}, text string").withColumnRenamed("key", key)


def fingerprint_round_trip(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every row, keeping the number of ids and the digests of both results.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256`` the
    decoded text; neither the ids nor the text leave the task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            sizes, spelled, decoded = [], [], []
            for ids in _each_text(codec, batch.column(1)):
                sizes.append(len(ids))
                spelled.append(hashlib.sha256(codec.decimals(ids)).hexdigest())
                decoded.append(hashlib.sha256(codec.decode_bytes(ids)).hexdigest())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spelled, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(key, text).mapInArrow(read, schema).withColumnRenamed("key", key)


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize_documents(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode all documents; see ``default_model``."""
    return fingerprint_round_trip(spark.read.parquet(f"{tables}/documents.parquet"), model_file or default_model())
