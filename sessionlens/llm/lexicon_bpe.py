"""Byte-pair encoding with a lexicon automaton for frequent words and exact merges for the rest.

The corpus' frequent words are compiled into a minimal acyclic transducer: one automaton
in which words share beginnings and endings.  Every transition carries the number of words
that sort before it, so that a path adds up to the word's number, which leads to its ids.
Workers map the file into memory.  Words that it lacks are merged pair by pair, exactly as
the tokenizer's merge list says.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.blobs import new_file
from sessionlens.llm.chunks import ChunkCache, split_words
from sessionlens.llm.words import bounded_batches, texts_in_slices
from sessionlens.session import run_dir

#: A word is frequent if it makes up at least this share of all words, so there are at most 50,000.
FREQUENT_SHARE = 1 / 50_000
LONG_WORD = 48

_NEVER = np.iinfo(np.int32).max


class WordPieceRules:
    """What a word-level BPE tokenizer file says: how to cut texts into words, and the merges."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [x.split(" ") if isinstance(x, str) else x for x in merges]
        self.suffix = spec["model"]["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = {i: x for x, i in vocab.items()} | {i: x for x, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Byte-level BPE writes bytes as printable characters: those that are printable
        # stand for themselves, the others follow from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [x for x in range(256) if x not in plain]
        letter = {x: chr(x) for x in plain} | {x: chr(256 + i) for i, x in enumerate(other)}
        self.inner = np.array([vocab[letter[x]] for x in range(256)], np.int32)
        self.last = np.array([vocab[letter[x] + self.suffix] for x in range(256)], np.int32)
        pairs = np.array([vocab[a] << 20 | vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int32)
        order = np.argsort(pairs)
        self.pairs, self.rank, self.made = pairs[order], order.astype(np.int32), made[order]

    def normalized_words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter: whole-word lower-casing treats a final sigma differently.
        text = text.lower() if "Σ" not in text else "".join([x.lower() for x in text])
        return self.words.findall(text)

    def segments(self, text: str) -> list[str]:
        """Words of ``text``, with special tokens kept whole."""
        parts = self.cut.split(text) if self.cut and "<" in text else [text]
        return [w for i, x in enumerate(parts) for w in ([x] if i % 2 else self.normalized_words(x))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank (or a value above all ranks) and product of pairs; negative ids never merge."""
        key = left.astype(np.int64) << 20 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank[at], _NEVER), self.made[at]

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Merge words into ids: the best-ranked pair first, the leftmost of equal ones."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        size = np.array([len(x) for x in words])
        for width in (4, 8, 12, 16, 24, LONG_WORD):
            rows = np.flatnonzero((size <= width) & (size > 0))
            size[rows] = 0
            if len(rows):
                for i, ids in zip(rows, self._merge_matrix([words[i] for i in rows], width)):
                    out[i] = ids
        for i in np.flatnonzero(size):
            out[i] = self._merge_long(words[i])
        return out

    def _merge_matrix(self, words: list[bytes], width: int) -> list[np.ndarray]:
        size = np.array([len(x) for x in words])
        data = np.frombuffer(b"".join([x.ljust(width + 1, b"\0") for x in words]), np.uint8).reshape(-1, width + 1)
        column = np.arange(width + 1)
        ids = np.where(column < size[:, None], self.inner[data], -1)
        ids[np.arange(len(words)), size - 1] = self.last[data[np.arange(len(words)), size - 1]]
        rank, made = self.ranks(ids[:, :-1], ids[:, 1:])
        active = np.arange(len(words))
        while len(active):
            held = rank[active]
            best = held.argmin(axis=1)
            going = held[np.arange(len(active)), best] < _NEVER
            active, best = active[going], best[going]
            if not len(active):
                break
            new = made[active, best]
            shift = np.minimum(column + (column > best[:, None]), width)
            ids[active] = np.take_along_axis(ids[active], shift, 1)
            ids[active, width] = -1
            ids[active, best] = new
            shift = np.minimum(column[:-1] + (column[:-1] > best[:, None]), width - 1)
            for table, end in ((rank, _NEVER), (made, 0)):
                table[active] = np.take_along_axis(table[active], shift, 1)
                table[active, width - 1] = end
            for at in (np.maximum(best - 1, 0), best):
                at = np.minimum(at, width - 1)
                rank[active, at], made[active, at] = self.ranks(ids[active, at], ids[active, at + 1])
        return np.split(ids[ids >= 0], np.cumsum((ids >= 0).sum(1))[:-1])

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges with a queue, for words too long for a matrix."""
        ids = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        known = self.merge_table

        queue = [(r[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := known.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = known[left, right][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := known.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (r[0], a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], np.int32)

    @functools.cached_property
    def merge_table(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {(int(p) >> 20, int(p) & (1 << 20) - 1): (int(r), int(m))
                for p, r, m in zip(self.pairs, self.rank, self.made)}


def compile_lexicon(words: Iterable[tuple[bytes, np.ndarray]]) -> bytes:
    """The minimal acyclic transducer of ``words`` with their ids, as one flat run of int32.

    States with equal transitions and endings are merged as soon as no later word in
    byte order can change them, so memory holds the minimal automaton and one word.
    """
    words = sorted(dict(words).items())
    register: dict[tuple, int] = {}
    finished: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    stack: list[list] = [[False, []]]  # of the latest word's states: whether it ends there, transitions

    def close(depth: int, word: bytes) -> None:
        while len(stack) > depth + 1:
            ends, edges = stack.pop()
            state = (ends, tuple(edges))
            if state not in register:
                register[state] = len(finished)
                finished.append(state)
            stack[-1][1].append((word[len(stack) - 1], register[state]))

    latest = b""
    for word, _ in words:
        same = len(os.path.commonprefix([latest, word]))
        close(same, latest)
        stack.extend([False, []] for _ in range(len(word) - same))
        stack[-1][0] = True
        latest = word
    close(0, latest)
    finished.append((stack[0][0], tuple(stack[0][1])))
    size: list[int] = []
    for ends, edges in finished:  # children come before their parents
        size.append(ends + sum(size[to] for _, to in edges))
    keys, targets, skipped = [], [], []
    for state, (ends, edges) in enumerate(finished):
        before = int(ends)
        for byte, to in edges:
            keys.append(state << 8 | byte)
            targets.append(to)
            skipped.append(before)
            before += size[to]
    ends = [int(x) for x, _ in finished]
    ids = [x for _, x in words]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, skipped, ends, starts, np.concatenate([*ids, []])]
    return np.concatenate([[len(x) for x in parts], *parts]).astype(np.int32).tobytes()


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.int32, "r"))
        ends = 6 + np.cumsum(data[:6])
        self.keys, self.targets, self.skipped, self.final, self.starts, self.ids = (
            data[b - n:b] for n, b in zip(data[:6], ends))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number in the lexicon, or -1; all words step through the automaton together."""
        state = np.full(len(words), len(self.final) - 1, np.int64)
        number = np.zeros(len(words), np.int64)
        size = np.array([len(x) for x in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        at, going = np.cumsum(size) - size, np.flatnonzero(size)
        if not len(self.keys):
            return np.full(len(words), -1)
        for step in range(int(size.max(initial=0))):
            going = going[(size[going] > step) & (state[going] >= 0)]
            if not len(going):
                break
            key = state[going] << 8 | data[at[going] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            number[going] += self.skipped[edge]
            state[going] = np.where(found, self.targets[edge], -1)
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)


class LexiconEncoder:
    """Ids and decoded text of whole texts."""

    def __init__(self, tokenizer_file: str, lexicon_file: str):
        self.rules, self.lexicon = WordPieceRules(tokenizer_file), Lexicon(lexicon_file)
        self.cache = ChunkCache(self._encode)

    def _encode(self, words: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids and token names of words and special tokens."""
        names, special = self.rules.names, self.rules.special
        for at in range(0, len(words), 20_000):
            part = words[at:at + 20_000]
            raw = [x.encode() for x in part]
            ids = [self.lexicon.ids[self.lexicon.starts[n]:self.lexicon.starts[n + 1]] if n >= 0 else None
                   for n in self.lexicon.numbers(raw)]
            rest = [i for i, x in enumerate(ids) if x is None]
            for i, merged in zip(rest, self.rules.merge([raw[i] for i in rest])):
                ids[i] = merged
            for word, found in zip(part, ids):
                found = np.array([special[word]]) if word in special else found
                yield found.astype("<u4").tobytes(), " ".join([names[i] for i in found.tolist()])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        for found in self.cache.look_up([self.rules.segments(x) if x else [] for x in texts]):
            yield b"".join([a for a, _ in found]), " ".join([b for _, b in found])


@functools.lru_cache(maxsize=2)
def lexicon_encoder(tokenizer_file: str, lexicon_file: str) -> LexiconEncoder:
    """One encoder per worker process and lexicon, kept between tasks."""
    return LexiconEncoder(tokenizer_file, lexicon_file)


def frequent_words(documents: DataFrame, tokenizer_file: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Words that make up at least ``share`` of a corpus, counted over all of its texts: (word, n).

    A partition sends only words with half that share of its own words, as a frequent
    word must have it in some partition; n may miss occurrences elsewhere.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: Counter[str] = Counter()
        least = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                chunks.update(split_words(text or ""))
            if len(chunks) > 2_000_000:  # what stays rare so far is forgotten; the total is kept
                least = max(least + 1, int(chunks.total() * share / 4))
                chunks = Counter({x: n for x, n in chunks.items() if n > least})
        rules, words = WordPieceRules(tokenizer_file), Counter()
        for chunk, n in chunks.items():
            if n > 1:
                for word in rules.normalized_words(chunk):
                    words[word] += n
        enough = chunks.total() * share / 2
        found = {w: n for w, n in words.items() if n >= enough}
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                         names=["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(int(2 / share))


def encode_with_lexicon(documents: DataFrame, tokenizer_file: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Encode whole texts and decode the ids again: (doc_id, ids, decoded).

    ``ids`` are little-endian unsigned 32-bit integers, the same as the tokenizers library
    gives without added special tokens; ``decoded`` joins the tokens' names with spaces, as
    its decode does for tokenizers without a decoder.  A null or empty text gives no ids and
    an empty string; repeated rows are all kept; an empty table gives no rows; other
    columns are ignored.
    """
    rules, documents = WordPieceRules(tokenizer_file), bounded_batches(documents)
    words = [x.word for x in frequent_words(documents, tokenizer_file, share).collect()]
    raw = [x.encode() for x in words]
    with new_file(run_dir(documents.sparkSession, "lexicon"), ".lexicon") as (path, out):
        out.write(compile_lexicon(zip(raw, rules.merge(raw))))
    documents.sparkSession.sparkContext.addFile(path)  # every executor fetches its own copy
    name = os.path.basename(path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lexicon_encoder(tokenizer_file, SparkFiles.get(name))
        for batch in texts_in_slices(batches):
            ids, decoded = zip(*encoder.encode(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded string")
