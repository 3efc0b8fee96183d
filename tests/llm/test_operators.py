"""Each operator on small tables with odd rows, against plain Python.  All texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm import (jaccard_join, lexicon_bpe, line_dedup, packing, quality_rules, token_records, url_filter,
                             vector_dedup, web_archive, window_dedup)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "Ti") for b in ("ra", "ve", "ns", "do,", "pe.", "é")]
DOCUMENTS = "doc_id long, text string, lang string, lines int, quality string, passages int"


def made_up_text(seed, n):
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice((" ", " ", " ", "  ", "\n")) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    passage, base = made_up_text(1, 60), made_up_text(2, 200).split(" ")
    near = [" ".join(x if (i * 7 + k * 31) % 150 else "other" for i, x in enumerate(base)) for k in range(6)]
    shared = "A line that several documents share"
    return dict(enumerate([
        None, "", " \n\t ", "one", "three short words", passage, passage, made_up_text(3, 40) + passage,
        passage + made_up_text(4, 90) + passage, "ab " * 120, made_up_text(5, 9000), *near, "\n".join(near),
        f"{shared}\nx", f"\t{shared.upper()} \r\ny", f"{shared}\n{shared}\nz", "x" * 3000 + " <|endoftext|> don't ΣΑΣ 漢字",
        "a # b\n\na # b\n%% é ü é"]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, ("en", None)[k % 2], 1, "q", 2) for k, t in texts.items()], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizers():
    return {x: os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("word_bpe_49k.json", "byte_bpe_50k.json")}


def encoded(path, texts, end=()):
    tokenizer = Tokenizer.from_file(path)
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [*end] for k, t in texts.items()}


def test_checksums_follow_the_published_value():
    crc = int(token_records.masked_crcs([b"12345678"])[0])
    unmasked = ((crc - 0xA282EAD8) & 0xFFFFFFFF)
    assert ((unmasked >> 17) | (unmasked << 15)) & 0xFFFFFFFF == 0x6087809A


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_records_round_trip(spark, documents, texts, tokenizers, scratch, name):
    token_records.write_token_records(documents, tokenizers[name], f"{scratch}/r", end_id=1)
    got = {r.doc_id: r for r in token_records.read_token_records(spark, f"{scratch}/r").collect()}
    at = 0
    for k, ids in encoded(tokenizers[name], texts, end=[1]).items():
        assert (got[k].start, bytes(got[k].ids)) == (at, plain.id_bytes(ids))
        at += len(ids)


def test_token_records_of_repeated_rows_and_of_nothing(spark, documents, tokenizers, scratch):
    twice = documents.where("doc_id = 5").union(documents.where("doc_id = 5"))
    for name, table in (("twice", twice), ("none", documents.limit(0))):
        token_records.write_token_records(table, tokenizers["word_bpe_49k.json"], f"{scratch}/{name}")
        assert token_records.read_token_records(spark, f"{scratch}/{name}").count() == table.count()


def test_lexicon_gives_the_library_s_ids(documents, texts, tokenizers):
    path = tokenizers["word_bpe_49k.json"]
    library, expected = Tokenizer.from_file(path), encoded(path, texts)
    rows = lexicon_bpe.encode_with_lexicon(documents, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert bytes(r.ids) == plain.id_bytes(expected[r.doc_id])
        assert r.decoded == library.decode(expected[r.doc_id], skip_special_tokens=False)


def test_lexicon_finds_its_words_only(tmp_path):
    words = {w.encode(): np.arange(i % 4 + 1, dtype=np.int32) + i for i, w in enumerate(sorted(set(WORDS)))}
    (tmp_path / "lexicon").write_bytes(lexicon_bpe.compile_lexicon(words.items()))
    lexicon = lexicon_bpe.Lexicon(str(tmp_path / "lexicon"))
    for word, n in zip(words, lexicon.numbers(list(words))):
        assert lexicon.ids[lexicon.starts[n]:lexicon.starts[n + 1]].tolist() == words[word].tolist()
    assert (lexicon.numbers([b"", b"k", b"kara ", b"zz"]) == -1).all()


def test_packing_places_every_token_once(documents, texts, tokenizers):
    path = tokenizers["byte_bpe_50k.json"]
    rows = packing.pack_documents(documents, path, capacity=64, keep_ids=True).orderBy("doc_id", "piece").collect()
    for k, ids in encoded(path, texts, end=[2]).items():
        own = [r for r in rows if r.doc_id == k]
        assert b"".join(bytes(r.ids) for r in own) == plain.id_bytes(ids)
        assert all(r.length == 64 for r in own[1:]) and all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert packing.pack_documents(documents.limit(0), path).count() == 0


def test_packing_keeps_ids_short_and_in_place(spark, documents, tokenizers):
    packed = packing.pack_documents(documents, tokenizers["byte_bpe_50k.json"], capacity=64, keep_ids=True)
    assert "hashpartitioning" not in packed._jdf.queryExecution().executedPlan().toString()
    pieces = spark.read.parquet(*[x for x in packed.inputFiles() if "/pieces-" in x])
    assert [tuple(x) for x in pieces.selectExpr("octet_length(ids) / length").distinct().collect()] == [(2,)]


@pytest.mark.parametrize("seed", range(30))
def test_packing_of_lengths_is_complete_and_near_the_bound(seed):
    pick = np.random.default_rng(seed)
    lengths = pick.integers(1 + seed % 5 * 8, 41, 60)
    packed = packing.pack_lengths(np.bincount(lengths, minlength=41), 40)
    placed = [n for filled, times in packed for n in filled * times]
    assert sorted(placed) == sorted(lengths.tolist()) and all(sum(x) <= 40 for x, _ in packed)
    large = int((lengths > 20).sum())
    assert sum(n for _, n in packed) <= max(large, -(-int(lengths.sum()) // 40)) * 1.25 + 1


def test_archives_keep_one_response_of_equal_payloads(spark, scratch):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/x y\r\n", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (None, "u", long), (3, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archives(table, f"{scratch}/w")
    rows = web_archive.read_archives(spark, f"{scratch}/w", payloads=True).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = {p: h or "" for p, _, h in pages}[r.page_id].encode()
        revisit = html == long.encode() and r.page_id != 3
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else html)
    web_archive.write_archives(table.limit(0), f"{scratch}/none")
    assert web_archive.read_archives(spark, f"{scratch}/none").count() == 0


def test_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(40, 16))
    rows = [*base, *(base[0] + pick.normal(size=(30, 16)) * 0.08), *[base[1]] * 3, base[2] * 5]
    rows = [x.tolist() for x in rows] + [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    sound = [i for i, x in enumerate(rows) if x and len(x) == 16 and None not in x and np.isfinite(x).all() and any(x)]
    unit = np.array([rows[i] for i in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = [(sound[a], sound[b]) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95)) if a < b]
    group = plain.components(links, range(len(rows)))
    got = vector_dedup.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(i in x for x in links), group[i], group[i] == i) for i in range(len(rows))}
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_similar_documents_equal_brute_force(documents, texts):
    got = jaccard_join.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain.near_duplicates(texts)
    assert jaccard_join.near_duplicate_groups(documents.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_regions_link_like_brute_force(seed):
    pick = np.random.default_rng(seed)
    sets = [np.unique(pick.choice(40 + seed, 30)).astype(np.uint64) for _ in range(60)]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))]
    root = jaccard_join._link_region(sets, 60)
    assert root.tolist() == list(plain.components(links, range(60)).values())


def test_quality_counts_and_verdicts(spark, documents, texts):
    labels = spark.createDataFrame([(5, 1), (6, 0), (7, None)], "doc_id long, quality int")
    for r in quality_rules.judge(documents, labels).collect():
        counts = plain.quality_counts(texts[r.doc_id])
        assert tuple(r.quality)[:5] == counts
        assert r.quality.kept == (counts[0] >= 50 and 2 * counts[4] <= counts[0])
    assert quality_rules.judge(documents.limit(0), labels).count() == 0


def test_very_long_words_can_be_labelled(spark):
    made_up = spark.createDataFrame([(i, " ".join(chr(0x4E00 + i + j) * (25 + 20 * i) for j in range(60)), "zh")
                                     for i in range(3)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0)], "doc_id long, quality int")
    assert [r.quality.kept for r in quality_rules.judge(made_up, labels).collect()] == [True] * 3


def test_ninety_good_labels_certify_a_cutoff(spark):
    # Made-up documents of four languages, one with very long words; every eleventh one is full of symbols.
    rows = [(1000 * k + i, made_up_text(1000 * k + i, 60).replace("a", "a" * (1 + 30 * (k == 3))) + " #" * (10 * (i % 11 == 0)),
             lang) for k, lang in enumerate(("de", "en", None, "th")) for i in range(99)]
    labels = spark.createDataFrame([(d, int(d % 1000 % 11 > 0)) for d, _, _ in rows], "doc_id long, quality int")
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert {r.doc_id for r in found if not r.quality.kept} == {d for d, _, _ in rows if d % 1000 % 11 == 0}
    assert {tuple(r.quality.broken) for r in found} == {(), ("symbols",)}


def test_certified_cutoffs_keep_their_promise():
    assert quality_rules.binomial_tail(0, 100, 0.05) == pytest.approx(0.95 ** 100)
    assert quality_rules.binomial_tail(100, 100, 0.05) == pytest.approx(1)
    rejected, pick = 0, np.random.default_rng(5)
    for _ in range(200):
        good = np.bincount(pick.integers(0, 100, 2000), minlength=100)
        cutoff = quality_rules.certified_cutoff(good, np.full(100, 10_000), 0.05, 0.05)
        rejected += (100 - cutoff) / 100 > 0.05
    assert rejected <= 20
    assert quality_rules.certified_cutoff(np.array([20, 0]), np.array([0, 20]), 0.05, 0.05) == 2


def test_repeated_passages_go(spark, documents, texts):
    words = F.filter(F.split("text", "[ \t\n\x0b\x0c\r]+"), lambda x: x != "")
    got = window_dedup.remove_repeated_passages(documents).select("doc_id", "passages.*", F.array_join(words, " ").alias("t"))
    assert {r.doc_id: (r.words, r.removed, r.t) for r in got.collect()} == plain.repeated_windows(texts)
    assert window_dedup.remove_repeated_passages(documents.limit(0)).count() == 0


def test_shared_lines_stay_in_one_document(documents, texts):
    got = line_dedup.drop_shared_lines(documents).collect()
    assert {r.doc_id: (r.lines.total, r.lines.dropped, r.text) for r in got} == plain.shared_lines(texts)
    assert line_dedup.drop_shared_lines(documents.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_many_rows_may_share_an_id(spark, doc_id):
    # Made-up rows: the shared text comes first in every other one, and must go without the row's own.
    shared, own = "these words stand in very many rows", [" ".join(f"own{i}word{j}" for j in range(8)) for i in range(3000)]
    rows = [(doc_id, "\n".join((shared, x) if i % 2 else (x, shared))) for i, x in enumerate(own)]
    table = spark.createDataFrame([*rows, *((i, shared) for i in (97, 98, 99))], "doc_id long, text string")
    for found in (line_dedup.drop_shared_lines(table), window_dedup.remove_repeated_passages(table, size=5)):
        assert sorted(r.text.strip() for r in found.collect() if "own" in r.text) == sorted(own)


def test_url_rules_and_model(spark):
    rules = [("org/", "allow"), ("bad.org/es/", "block")]
    pages = spark.createDataFrame([(1, "http://WWW.bad.org/es/1?q"), (2, "https://a.org/x#y"), (3, "http://notorg/x"),
                                   (4, None), (5, "no scheme"), (6, "http://bad.org")], "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{h}{i}.net/{p}/{i}", h == "casino") for i in range(60)
                                      for h, p in (("casino", "win"), ("library", "books"))], "url string, blocked boolean")
    got = {r.page_id: r.url_check for r in url_filter.judge_urls(pages, rules, labelled).collect()}
    assert tuple(got[1]) == ("www.bad.org", "/es/1", "bad.org/es/", "block")
    assert tuple(got[2]) == ("a.org", "/x", "org/", "allow")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (3, 4, 5, 6)] == [
        ("notorg", "/x", None), ("", "", None), ("", "", None), ("bad.org", "", None)]
    held_out = spark.createDataFrame([(i, f"http://{h}{i + 500}.net/{p}/{i}") for i in range(40)
                                      for h, p in (("casino", "win"), ("library", "books"))], "page_id long, url string")
    right = [(r.url_check.verdict == "block") == ("casino" in r.url)
             for r in url_filter.judge_urls(held_out, rules, labelled).collect()]
    assert sum(right) / len(right) > 0.95
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
