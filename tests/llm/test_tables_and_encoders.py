"""Clashing column names, large tables, long texts, whole-text encoding and packing.  All texts are made up for the tests."""

import functools
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionlens.llm import queries, small_tables
from sessionlens.llm.chunks import LOWER_CASE_WORDS, ChunkCache, TextEncoder
from sessionlens.llm.jaccard_join import near_duplicate_groups
from sessionlens.llm.line_dedup import drop_shared_lines
from sessionlens.llm.packing import pack_lengths
from sessionlens.llm.quality_rules import judge
from sessionlens.llm.url_filter import judge_urls
from sessionlens.llm.window_dedup import remove_repeated_passages


def made_up_text(seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") + str(pick.randrange(1000)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    shared = made_up_text(0, 50)
    texts = [f"{made_up_text(i)}\n{shared}" for i in range(1, 9)] + [made_up_text(1) + "\n" + shared + " x"]
    return spark.createDataFrame([(i, x, "en") for i, x in enumerate(texts)], "doc_id long, text string, lang string")


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_columns_named_like_helpers_come_through(spark, documents):
    names = ["_doc", "_row", "_stratum", "_p", "_grams", "_bounds", "others"]
    odd = documents.select("*", *[F.lit(i).alias(x) for i, x in enumerate(names)], F.lit("http://a.b/c").alias("url"))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for operator, added in ((drop_shared_lines, "lines"), (remove_repeated_passages, "passages"),
                            (lambda x: judge(x, labels), "quality"), (lambda x: judge_urls(x, [("b/", "block")]), "url_check")):
        found = operator(odd)
        assert found.columns == [*odd.columns, added]
        assert found.select(names).distinct().collect() == [tuple(range(len(names)))]


def test_pipeline_stages_keep_columns_named_like_their_own(spark, documents, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    odd = documents.select("*", F.lit("a").alias("quality"), F.lit(2).alias("lines"), F.lit("c").alias("passages"), F.lit(4).alias("row"))
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == odd.schema.simpleString()
        assert docs.select("quality", "lines", "passages", "row").distinct().collect() == [("a", 2, "c", 4)]


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_shared_lines, remove_repeated_passages])
def test_tables_too_large_to_broadcast_give_the_same(documents, operator, monkeypatch):
    small = rows(operator(documents))
    monkeypatch.setattr(small_tables, "MAX_VALUES", -1)
    assert rows(operator(documents)) == small


def test_lines_of_a_very_long_document(spark):
    lines = [f"line number {i} of a long text" for i in range(60_000)]
    docs = [(1, "\n".join(lines)), (2, "\n".join(lines[::2])), (3, "\n".join(lines[::2]))]
    found = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1].text == "\n".join(lines[1::2]) and found[1].lines.dropped == 30_000
    assert found[3].text == docs[2][1]


PARTS = ["'s", "'", "S", "’", "a", "Zé", " ", "  ", "\n", "\t", "\r\n", "1", "22", "É", "ß", "İ", "Σ", "ς", "J", "̌", ".", "...",
         "<|endoftext|>", "<|", "|>", "\x1c", "\x00", "　", "中", "🙂", "_", "-", " 'll", "½", "ª", "\xa0", "word", " word"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_put_together_are_the_ids_of_whole_texts(name):
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(40))) for _ in range(4000)] + [made_up_text(1, 3000), None]
    encoder = TextEncoder(path)
    encoder.cache.limit = 300  # forgets words again and again
    found = [x for at in range(0, len(texts), 50) for x in encoder.ids(texts[at:at + 50])]
    whole = Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)
    assert found == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_cut_words_are_neither_normalized_nor_matched_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    text = "It's 12 o'clock, 'Tis «Été»... 'really'RE'd '' 'l x1y2's"
    words = encoder.split(text)
    assert words == regex.findall(LOWER_CASE_WORDS, text.lower())
    assert encoder.joining.normalizer is None and "Regex" not in repr(encoder.joining.pre_tokenizer)
    assert encoder.joining.encode(" ".join(words)).ids == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_that_texts_share_are_looked_up_once(name, monkeypatch):
    path, asked = os.path.join(os.environ["TOKENIZER_DIR"], name), []
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    look_up = encoder.cache.look_up
    monkeypatch.setattr(encoder.cache, "look_up", lambda texts: asked.extend(x for y in texts for x in y) or look_up(texts))
    texts = ["one two, one two.", "", "two one two\n\none, it's 22"] * 20
    assert encoder.ids(texts) == [np.array(whole.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    assert len(asked) == len(set(asked))


def test_an_encoder_remembers_no_more_words_than_told():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    few, many = TextEncoder(path, 10), TextEncoder(path)
    texts = [" ".join(f"word{chr(97 + i)}{chr(97 + j)}" for i in range(5)) for j in range(20)]
    assert [few.ids([x]) for x in texts] == [many.ids([x]) for x in texts]
    assert len(few.cache.kept) <= 10 and len(few.cache.older) <= 10 < len(many.cache.kept)


def test_cache_keeps_what_is_used_again():
    asked = []
    cache = ChunkCache(lambda x: asked.extend(x) or [y.upper() for y in x], limit=3)
    for chunks in (["a", "b"], ["a", "c"], ["a", "d"], ["a", "e"], ["a", "f"], ["b"]):
        assert cache.look_up([chunks]) == [[x.upper() for x in chunks]]
    assert sorted(asked) == ["a", "b", "b", "c", "d", "e", "f"]


@functools.cache
def fewest(pieces, rooms, capacity):
    """The least number of sequences for pieces in falling order, given the rooms of those begun."""
    if not pieces:
        return 0
    first, rest = pieces[0], pieces[1:]
    best = 1 + fewest(rest, tuple(sorted((*rooms, capacity - first))), capacity)
    for room in set(rooms):
        if room >= first:
            left = list(rooms)
            left.remove(room)
            best = min(best, fewest(rest, tuple(sorted((*left, room - first))), capacity))
    return best


def test_packing_is_as_small_as_an_exact_solver_finds():
    pick, above = random.Random(6), []
    for _ in range(250):
        pieces = tuple(sorted((pick.randrange(1, 21) for _ in range(pick.randrange(1, 10))), reverse=True))
        packed = pack_lengths(np.bincount(pieces, minlength=21), 20)
        assert sorted((n for held, times in packed for n in held * times), reverse=True) == list(pieces)
        assert all(sum(held) <= 20 for held, _ in packed)
        above.append(sum(times for _, times in packed) - fewest(pieces, (), 20))
    assert set(above) <= {0, 1} and sum(above) <= 5


def test_digests_are_those_of_the_tokenizers_library(spark, scratch):
    docs = [(3, "Hello again, hello!"), (1, None), (2, "é <|endoftext|> 12")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    records = {r.doc_id: r for r in queries.token_records(spark, scratch).collect()}
    encoded = {r.doc_id: r for r in queries.lexicon_tokens(spark, scratch).collect()}
    start = 0
    for doc_id, text in sorted(docs):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        data = np.array([*ids, 1], "<u4").tobytes()
        assert tuple(records[doc_id]) == (doc_id, start, len(ids) + 1, zlib.crc32(data))
        assert tuple(encoded[doc_id]) == (doc_id, len(ids), hashlib.sha256(data[:-4]).hexdigest(), hashlib.sha256(
            tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest())
        start += len(ids) + 1


def test_digests_of_kept_text(spark, scratch):
    shared = "A line that three documents share"
    docs = [(i, f"{shared}\nown {i}") for i in range(3)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    lines = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.shared_lines_removed(spark, scratch).collect()}
    assert lines == {i: (2, int(i < 2), hashlib.sha256((f"own {i}" if i < 2 else docs[2][1]).encode()).hexdigest()) for i in range(3)}
    windows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_windows_removed(spark, scratch).collect()}
    assert windows == {i: (8, 0, hashlib.sha256(x.replace("\n", " ").encode()).hexdigest()) for i, x in docs}
