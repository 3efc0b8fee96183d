"""Token ids of whole texts, put together from the ids of their words.

Running text repeats its words, so a worker encodes each word once and keeps the ids.  Texts
are cut by the tokenizer's own rule, many at once, so the ids are those of the whole text.  Texts with
characters on which versions of that rule might disagree are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

KEPT_CHUNKS = 400_000
JOINED_WORDS = 2048

#: How byte-level tokenizers that use a pattern cut texts into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BESIDE_SPACED_LETTERS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|[\t\n\r]"
# White space of which that rule keeps several characters together.
_WIDE_GAP = re.compile(r"\s\s(?:\s|\Z)")

#: How tokenizers for lower-case words cut texts, and what that pattern finds besides runs of letters.
LOWER_CASE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BESIDE_LETTERS = r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+"

# Anything but printable ASCII, tabs, line ends, and Latin, Greek and Cyrillic letters and signs.  A capital
# sigma is left out too, as its lower-case form depends on the letters around it.
_UNCOMMON = re.compile("[^\t\n\r -~¡-ɏ΄-\u03a2Τ-҂Ҋ-ԯ‐-‧‰-⁞€]")


def _common_letters(pattern: str) -> re.Pattern:
    r"""A tokenizer's pattern for texts without uncommon characters, with \p{L} and \p{N} spelled out.

    Python's own engine, which knows no such classes, takes less than half the time.
    """
    common = [x for x in map(chr, range(0x2100)) if not _UNCOMMON.match(x)]
    for name, kind in ((r"\p{L}", "L"), (r"\p{N}", "N")):
        held = "".join([re.escape(x) for x in common if unicodedata.category(x)[0] == kind])
        pattern = pattern.replace(f"[{name}]", name)
        inside = [part.replace(name, held) if i % 2 else part.replace(name, f"[{held}]")
                  for i, part in enumerate(re.split(r"(\[\^[^\]]*\])", pattern))]
        pattern = "".join(inside)
    return re.compile(pattern)


def _cut_lower_case(texts: list[str]) -> pa.ListArray:
    """The lower-case words of each text, with empty ones between."""
    lower = pa.array([unicodedata.normalize("NFC", x).lower() for x in texts], pa.large_string())
    # Setting all else apart with spaces leaves the letters, in less time than finding each run of them.
    return pc.ascii_split_whitespace(pc.replace_substring_regex(lower, _BESIDE_LETTERS, r" \0 "))


def _cut_byte_level(texts: list[str]) -> pa.ListArray:
    """The words of texts without wide gaps, each with the space before it, and empty ones between."""
    marked = pc.replace_substring_regex(pa.array(texts, pa.large_string()), _BESIDE_SPACED_LETTERS, "\0\\0\0")
    return pc.split_pattern(pc.replace_substring(marked, " ", "\0 "), "\0")


def split_words(text: str) -> list[str]:
    """Chunks for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class ChunkCache:
    """Remembers what ``encode`` returns for each chunk.

    When ``limit`` chunks are held, they become the older generation; of that, those needed
    again move on and the others are forgotten with the next change.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = KEPT_CHUNKS):
        self.encode, self.limit, self.kept, self.older = encode, limit, {}, {}

    def look_up(self, texts: list[list[str]]) -> list[list]:
        """What belongs to every chunk of several texts, whose unknown chunks are encoded together."""
        needed = set().union(*texts)
        missing = needed.difference(self.kept)
        if missing:
            if len(self.kept) + len(missing) > self.limit:
                self.older, self.kept, missing = self.kept, {}, needed
            self.kept.update({x: self.older[x] for x in missing if x in self.older})
            missing = list(missing.difference(self.kept))
            self.kept.update(zip(missing, self.encode(missing)))
        return [list(map(self.kept.__getitem__, x)) for x in texts]

    def look_up_distinct(self, chunks: list[str]) -> list:
        """What belongs to chunks that all differ, so that only unknown ones are looked up twice."""
        found = list(map(self.kept.get, chunks))
        new = iter(self.look_up([[x for x, y in zip(chunks, found) if y is None]])[0])
        return [next(new) if x is None else x for x in found]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizer file."""

    def __init__(self, tokenizer_file: str, kept_words: int = KEPT_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_limit = self.tokenizer.get_vocab_size(with_added_tokens=True)
        spec = json.loads(self.tokenizer.to_str())
        self.added = [x["content"] for x in spec["added_tokens"]]
        names = {i: x for x, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        suffix = spec["model"].get("end_of_word_suffix")
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        cut = spec["pre_tokenizer"] or {}
        first = cut.get("pretokenizers", [cut])[0]
        self.split, self.cut, self.joining = None, None, self.tokenizer
        if (suffix and [x["type"] for x in steps] == ["NFC", "Replace", "Lowercase"] and first.get("invert")
                and first["pattern"].get("Regex") == LOWER_CASE_WORDS):
            self.cut = _cut_lower_case
            self.split = lambda text: [x for x in self.cut([text]).flatten().to_pylist() if x]
            # These words are normalized and cut already.
            self.joining = Tokenizer(self.tokenizer.model)
            self.joining.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), *list(self.tokenizer.pre_tokenizer)[1:]])
            # How many words end with a token.
            self.weight = np.array([names.get(i, "").endswith(suffix) for i in range(self.id_limit)], np.int64)
            self.weigh, self.glue = (lambda words: np.ones(len(words), np.int64)), " "
        elif cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"] and not spec["normalizer"]:
            self.cut, self.split = _cut_byte_level, _common_letters(BYTE_LEVEL_WORDS).findall
            # Byte-level tokens have a character for each byte.
            self.weight = np.array([len(names.get(i, "")) for i in range(self.id_limit)], np.int64)
            self.weigh, self.glue = (lambda words: np.array([len(x.encode()) for x in words], np.int64)), ""
        self.cache = ChunkCache(self._encode, kept_words)

    def _whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text by itself."""
        return [np.array(x.ids, "<u4").tobytes() for at in range(0, len(texts), 4096)
                for x in self.tokenizer.encode_batch_fast(texts[at:at + 4096], add_special_tokens=False)]

    def _encode(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each word; words that a space keeps apart are encoded in one go, which costs less."""
        apart = [x != "" and (bool(self.glue) or (x[0] == " " and not x.isspace())) for x in words]
        found = dict(zip(alone := [x for x, y in zip(words, apart) if not y], self._whole(alone)))
        joined = [x for x, y in zip(words, apart) if y]
        for at in range(0, len(joined), JOINED_WORDS):
            part = joined[at:at + JOINED_WORDS]
            ids = np.array(self.joining.encode_batch_fast([self.glue.join(part)], add_special_tokens=False)[0].ids, "<u4")
            reached, ends = np.cumsum(self.weight[ids]), np.cumsum(self.weigh(part))
            stop = np.searchsorted(reached, ends)
            if len(ids) and reached[-1] == ends[-1] and (reached[stop] == ends).all():
                data, bounds = ids.tobytes(), [0, *(4 * stop + 4).tolist()]
                found.update((x, data[a:b]) for x, a, b in zip(part, bounds, bounds[1:]))
            else:
                found.update(zip(part, self._whole(part)))
        return [found[x] for x in words]

    def _word_by_word(self, texts: list[str]) -> list[bytes]:
        """The ids of each text from those of its words."""
        return [b"".join(x) for x in self.cache.look_up([self.split(x) for x in texts])]

    def _together(self, texts: list[str]) -> list[bytes]:
        """The same for texts cut at once, of which each distinct word is looked up once."""
        words = self.cut(texts)
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.cache.look_up_distinct(distinct), pa.large_binary()).take(numbered.indices)
        _, ends, data = ids.buffers()
        bounds, data = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist(), memoryview(data or b"")
        return [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def _way(self, text: str) -> Callable[[list[str]], list[bytes]]:
        if self.split is None or _UNCOMMON.search(text) or any(x in text for x in self.added):
            return self._whole
        return self._word_by_word if self.cut is _cut_byte_level and _WIDE_GAP.search(text) else self._together

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null one has none."""
        texts = [x or "" for x in texts]
        ways = [self._way(x) for x in texts]
        found = {way: iter(way([x for x, y in zip(texts, ways) if y == way])) for way in set(ways)}
        return [next(found[way]) for way in ways]


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str, kept_words: int = KEPT_CHUNKS) -> TextEncoder:
    """One encoder per worker process and file, kept between tasks."""
    return TextEncoder(tokenizer_file, kept_words)
