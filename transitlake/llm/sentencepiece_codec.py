"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

Encoding finds the piece sequence with the highest total log score (Viterbi
over a unigram model).  The pieces are kept in a double-array trie, and all new
words of a batch go through trie and lattice together, one array step per
character position.  A piece never holds a space marker after another
character, so words can be encoded one by one and remembered per worker.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

from .text_features import limit_batches

SPACE = "▁"
#: How far below the rarest piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
CACHE_BYTES = 48 << 20
LONG_WORD = 64
#: Words of more characters are encoded one by one, as too few fit into a lattice to gain from array steps.
LONE_WORD = 1024
#: Bytes of new words encoded together.
LATTICE_BYTES = 1 << 18
#: Characters of text split into words at a time.
TEXT_CHARS = 1 << 19


class DoubleArrayTrie:
    """Byte strings and their numbers in two arrays: a state's child for byte b is at base[state] + b."""

    def __init__(self, keys: list[bytes], values: list[int]):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        keys, values = [keys[i] for i in order], [values[i] for i in order]
        size = 1 << 16
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        used = np.zeros(size, dtype=bool)
        used[0] = True
        free = wide = 1  # where to look for room for one child, and for several
        stack = [(0, 0, len(keys), 0)]
        while stack:
            state, low, high, depth = stack.pop()
            if low < high and len(keys[low]) == depth:
                self.value[state] = values[low]
                low += 1
            if low == high:
                continue
            edges = [(keys[low][depth], low)]
            edges += [(keys[i][depth], i) for i in range(low + 1, high) if keys[i][depth] != keys[i - 1][depth]]
            letters = np.array([e[0] for e in edges])
            while used[free]:
                free += 1
            base, at = max(0, free - int(letters[0])) if len(letters) == 1 else 0, max(free, wide)
            while not base:
                wide = at
                if at + 2048 > len(used):
                    grow = len(used)
                    used = np.append(used, np.zeros(grow, dtype=bool))
                    self.base = np.append(self.base, np.zeros(grow, np.int32))
                    self.check = np.append(self.check, np.full(grow, -1, np.int32))
                    self.value = np.append(self.value, np.full(grow, -1, np.int32))
                tries = at + np.flatnonzero(~used[at:at + 1024]) - letters[0]
                tries = tries[tries > 0]
                fits = tries[~used[tries[:, None] + letters].any(axis=1)]
                base, at = int(fits[0]) if len(fits) else 0, at + 1024
            self.base[state] = base
            used[base + letters] = True
            self.check[base + letters] = state
            for (letter, start), end in zip(edges, [e[1] for e in edges[1:]] + [high]):
                stack.append((base + letter, start, end, depth + 1))

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The next state of each walk, or -1 where no key continues that way."""
        place = self.base[states] + letters
        return np.where(self.check[place] == states, place, -1)


class UnigramCodec:
    """Encoder and decoder for (piece, log score, kind) entries; their positions are the ids.

    ``kind`` is "piece", "byte", "unknown" or "control".  Characters without a
    piece become their UTF-8 bytes if the vocabulary has byte pieces, else the
    unknown piece.  A space marker is put before the text, as in training.
    """

    def __init__(self, entries: list[tuple[str, float, str]]):
        self.pieces = [e[0] for e in entries]
        self.scores = np.array([e[1] for e in entries], dtype=np.float32)
        plain = [i for i, e in enumerate(entries) if e[2] == "piece"]
        self.trie = DoubleArrayTrie([self.pieces[i].encode() for i in plain], plain)
        self.longest = max((len(self.pieces[i].encode()) for i in plain), default=1)
        self.unknown_score = np.float32(min(self.scores[plain], default=0) - UNKNOWN_PENALTY)
        self.unknown = next((i for i, e in enumerate(entries) if e[2] == "unknown"), 0)
        found = {int(self.pieces[i][3:5], 16): i for i, e in enumerate(entries) if e[2] == "byte"}
        self.byte_ids = np.array([found.get(b, self.unknown) for b in range(256)], dtype=np.int32)
        self.has_bytes = len(found) == 256
        self.raw = np.array([e[0].encode() if e[2] == "piece" else b"" for e in entries], dtype=object)
        for byte, i in found.items():
            self.raw[i] = bytes([byte])
        self.raw[self.unknown] = b" \xe2\x81\x87 "
        self.pairs = {a + b for i in plain for a, b in zip(self.pieces[i], self.pieces[i][1:])}
        inner = any(SPACE in p.lstrip(SPACE) for p in (self.pieces[i] for i in plain))
        line = "" if any("\n" in self.pieces[i] for i in plain) else r"\n|"
        self.words = re.compile(r"(?s).+" if inner else rf"{line}{SPACE}*[^{SPACE}{line[:2]}]+|{SPACE}+")
        self.cache: dict[str, bytes] = {}
        self.cached = 0

    def split(self, text: str) -> list[str]:
        """Words with the markers before them; a long one is cut further where no piece spans the cut."""
        words = self.words.findall(text)
        if max(map(len, words), default=0) <= LONG_WORD:
            return words
        out = []
        for word in words:
            if len(word) > LONG_WORD:
                cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.pairs), len(word)]
                out.extend(word[a:b] for a, b in zip(cuts, cuts[1:]))
            else:
                out.append(word)
        return out

    def _lattice(self, words: list[str]) -> list[bytes]:
        """The best ids of each word as int32 bytes, all words advancing together."""
        data = [w.encode("utf-8", "replace") for w in words]
        order = sorted(range(len(data)), key=lambda i: -len(data[i]))
        length = np.array([len(data[i]) for i in order])
        width = int(length[0]) + 1
        text = np.frombuffer(b"".join(data[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
        text = text.astype(np.int32)
        best = np.full(text.shape, -np.inf, dtype=np.float32)
        best[:, 0] = 0
        came, piece = np.zeros(text.shape, np.int32), np.full(text.shape, -1, np.int32)

        def offer(rows, start, end, ids, gain):
            total = best[rows, start] + gain
            better = total > best[rows, end]
            rows, end = rows[better], end[better] if isinstance(end, np.ndarray) else end
            best[rows, end], came[rows, end], piece[rows, end] = total[better], start, ids[better]

        for start in range(width - 1):
            rows = np.arange(np.searchsorted(-length, -start, side="left"))
            rows = rows[(text[rows, start] & 0xC0) != 0x80]
            if not len(rows):
                continue
            lead = text[rows, start]
            size = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(rows), dtype=bool)
            alive, state = np.arange(len(rows)), np.zeros(len(rows), np.int32)
            for depth in range(1, self.longest + 1):
                inside = start + depth <= length[rows[alive]]
                alive, state = alive[inside], state[inside]
                state = self.trie.step(state, text[rows[alive], start + depth - 1])
                alive, state = alive[state >= 0], state[state >= 0]
                if not len(alive):
                    break
                ids = self.trie.value[state]
                hit = ids >= 0
                offer(rows[alive[hit]], start, start + depth, ids[hit], self.scores[ids[hit]])
                single[alive[hit & (size[alive] == depth)]] = True
            lone = ~single
            offer(rows[lone], start, start + size[lone], np.full(lone.sum(), -1, np.int32), self.unknown_score)
        out: list[bytes] = [b""] * len(words)
        came, piece = came.tolist() if width < 64 else came, piece.tolist() if width < 64 else piece
        for row, i in enumerate(order):
            out[i] = self._trace(data[i], came[row], piece[row])
        return out

    def _trace(self, data: bytes, came, piece) -> bytes:
        """The ids along the best path, from where each place was reached and by which piece."""
        end, ids = len(data), []
        while end > 0:
            start, found = came[end], piece[end]
            if found >= 0:
                ids.append(found)
            elif self.has_bytes:
                ids.extend(self.byte_ids[b] for b in reversed(data[start:end]))
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            end = start
        return np.array(ids[::-1], dtype=np.int32).tobytes()

    def _lone_word(self, word: str) -> bytes:
        """The best ids of one long word: the same search, one byte at a time and in 16 bytes of memory for each."""
        data = word.encode("utf-8", "replace")
        base, check, value = map(memoryview, (self.trie.base, self.trie.check, self.trie.value))
        scores, unknown, size = memoryview(self.scores), float(self.unknown_score), len(data)
        best, came = array("d", [-np.inf]) * (size + 1), array("i", [0]) * (size + 1)
        piece, best[0] = array("i", [-1]) * (size + 1), 0.0
        for start in range(size):
            lead = data[start]
            if lead & 0xC0 == 0x80:
                continue
            character = start + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            score, state, single = best[start], 0, False
            for at in range(start, min(size, start + self.longest)):
                place = base[state] + data[at]
                if check[place] != state:
                    break
                state, found = place, value[place]
                if found >= 0:
                    single = single or at + 1 == character
                    if score + scores[found] > best[at + 1]:
                        best[at + 1], came[at + 1], piece[at + 1] = score + scores[found], start, found
            if not single and score + unknown > best[character]:
                best[character], came[character], piece[character] = score + unknown, start, -1
        return self._trace(data, came, piece)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null or empty.

        Texts are taken some at a time, since their words need many times the
        memory of the texts.
        """
        out, at = [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size < TEXT_CHARS):
                size += len(texts[end] or "")
                end += 1
            out += self._encode_some(texts[at:end])
            at = end
        return out

    def _encode_some(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.cached > CACHE_BYTES:
            self.cache.clear()
            self.cached = 0
        new = sorted({w for words in split for w in words if w not in self.cache}, key=len)
        at = 0
        while at < len(new):
            end = at + 1
            while end < len(new) and len(new[end]) <= LONE_WORD and (end - at) * (4 * len(new[end]) + 1) < LATTICE_BYTES:
                end += 1
            lone = len(new[at]) > LONE_WORD
            for word, ids in zip(new[at:end], [self._lone_word(new[at])] if lone else self._lattice(new[at:end])):
                self.cache[word] = ids
                self.cached += 150 + len(word) + len(ids)
            at = end
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: bytes are joined, markers become spaces, the first one goes."""
        text = b"".join(self.raw[ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def load_entries(model: bytes) -> list[tuple[str, float, str]]:
    """The entries of a SentencePiece model file.

    A unigram file states log scores.  In a merge vocabulary the scores are
    ranks; piece frequencies fall about as one over the rank, so minus the
    logarithm of the rank takes their place.
    """
    import sentencepiece
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = source.get_piece_size()
    kinds = ["byte" if source.is_byte(i) else "unknown" if source.is_unknown(i) else
             "control" if source.is_control(i) or source.is_unused(i) else "piece" for i in range(size)]
    scores = [source.get_score(i) for i in range(size)]
    plain = sorted({s for s, k in zip(scores, kinds) if k == "piece"}, reverse=True)
    if all(float(s).is_integer() for s in plain):
        log = {s: -float(np.log(rank + 2)) - 2.0 for rank, s in enumerate(plain)}
        scores = [log.get(s, 0.0) for s in scores]
    return [(source.id_to_piece(i), scores[i], kinds[i]) for i in range(size)]


_codecs: dict[str, UnigramCodec] = {}


def _worker_codec(key: str, shared) -> UnigramCodec:
    """This worker's copy of the broadcast codec; it outlives tasks, and so does its cache."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = shared.value
    return _codecs[key]


def _shared_codec(df: DataFrame, model_path: str):
    """A key for the workers' caches, and the broadcast codec."""
    limit_batches(df.sparkSession)
    with open(model_path, "rb") as file:
        return uuid.uuid4().hex, df.sparkSession.sparkContext.broadcast(UnigramCodec(load_entries(file.read())))


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the column ``ids`` (array of int), replacing any of that name; null text gives null."""
    key, shared = _shared_codec(docs, model_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _worker_codec(key, shared)
        for batch in batches:
            found = codec.encode([t if isinstance(t, str) else None for t in batch])
            yield pd.Series([x if isinstance(t, str) else None for t, x in zip(batch, found)], dtype=object)

    return docs.withColumn(ids, encode(text))


def decode_texts(docs: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text`` made from ``ids``, replacing any of that name; null gives null."""
    key, shared = _shared_codec(docs, model_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _worker_codec(key, shared)
        for batch in batches:
            yield pd.Series([None if x is None else codec.decode(np.asarray(x, np.int32)) for x in batch], dtype=object)

    return docs.withColumn(text, decode(ids))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_checked_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with piece_ids and round_trip, which replace columns of those names.

    round_trip says whether decoding gives the text back.  It does unless the
    text itself holds a space marker or broken characters.  Null texts have
    null in both.
    """
    key, shared = _shared_codec(docs, model_path or vocabulary_path())

    @F.pandas_udf("piece_ids array<int>, round_trip boolean")
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _worker_codec(key, shared)
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch]
            found = codec.encode(texts)
            yield pd.DataFrame({
                "piece_ids": pd.Series([None if t is None else x for t, x in zip(texts, found)], dtype=object),
                "round_trip": pd.Series([None if t is None else codec.decode(x) == t for t, x in zip(texts, found)],
                                        dtype=object)})

    coded = docs.withColumn("piece_ids", check("text"))
    return coded.withColumn("round_trip", F.col("piece_ids.round_trip")).withColumn("piece_ids", F.col("piece_ids.piece_ids"))


def piece_codec_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_pieces, ids_hash (XXH64 of the ids) and round_trip.

    Null texts have null in the last three.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = F.col("piece_ids")
    return (with_checked_pieces(docs, vocabulary_path(tokenizer_dir))
            .select("doc_id", F.when(ids.isNotNull(), F.size(ids)).alias("n_pieces"),
                    F.when(ids.isNotNull(), F.xxhash64(ids)).alias("ids_hash"), "round_trip"))
