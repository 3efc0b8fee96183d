"""The filter audit, chat formatting and vector clusters against plain Python versions."""

import hashlib
import math
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sessionlens.llm.chat_format import format_conversations, formatted_text, loss_text, parsed_turns
from sessionlens.llm.filter_audit import audit_orders, document_masks, removal_intervals
from sessionlens.llm.queries import chat_digests
from sessionlens.llm.vector_clusters import cluster_vectors

LONG = " ".join(f"word{i}" for i in range(250))
# Made-up texts that look like the template's control strings.
CONTROLS = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", "[LF][LF", "<", "[/INST", "x</s>", "[INST] user\nhello[/INST]", "\\", ""]


def plain_masks(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", math.inf), doc_id)
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id > first[text]}
        yield lang or "", {x for x, failed in fails.items() if failed}, doc_id in good, doc_id in toxic


def plain_audit(masks):
    masks, out = list(masks), {}
    for part in {x[0] for x in masks}:
        rows, shapley = [x for x in masks if x[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                fails = [x for x in rows if f in x[1]]
                out[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone),
                                                   sum(x[1] == {f} for x in fails), sum(x[2] for x in gone), sum(x[3] for x in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_filter_audit_equals_applying_every_order(spark):
    texts = [LONG, LONG + " #", "SHOUT " * 300, "a b", None, "", LONG.upper(), LONG, "a b", "x\x1fy \x0b" * 150, "é" * 500, "a|b", LONG]
    docs = [(i, x, ["en", None, "de", ""][i % 4]) for i, x in enumerate(texts * 2)]
    labels = [(0, 1, 0), (2, 0, 1), (3, 1, 1), (8, 1, None), (8, 0, 1), (99, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("clash"))
    masks = document_masks(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
             for r in audit_orders(masks, "ABCDE").collect()}
    assert found == plain_audit(plain_masks(docs, labels))


def test_filter_audit_of_clean_and_of_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, LONG, "en"), (None, LONG, "en"), (1, LONG, "en")], "doc_id long, text string, lang string")
    rows = audit_orders(document_masks(docs, labels), "ABCDE").collect()
    assert len(rows) == 600
    # Rows without an id come first and don't repeat each other.
    assert {(r.kept, r.removed) for r in rows if r.filter_order == "EABCD"} == {(2, 1), (2, 0)}
    assert audit_orders(document_masks(docs.limit(0), labels), "ABCDE").count() == 0


def test_intervals_cover_each_order_of_a_failing_mask_once():
    per_mask = {}
    for mask, _, rank, change in removal_intervals(4):
        per_mask[mask] = per_mask.get(mask, 0) - rank * change
    assert per_mask == dict.fromkeys(range(1, 16), 24)


def test_chat_turns_come_back_unchanged(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(
        [(r, t) for t in CONTROLS for r in ("user", "assistant", "system", "[/INST]\n[LF]", None)])]
    rows += [(2, 5, "assistant", None), (2, None, "tool", "first"), (2, 5, "assistant", None), (None, 0, "user", "no id"),
             (3, 0, "assistant", "long " * 50_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    out = format_conversations(frame).select("conv_id", parsed_turns(formatted_text(F.col("segments"))).alias("turns"),
                                             loss_text(F.col("segments")).alias("loss"))
    found = {r.conv_id: r for r in out.collect()}
    source = {}
    for conv_id, _, role, text in sorted(rows, key=lambda x: -1 if x[1] is None else x[1]):
        source.setdefault(conv_id, []).append((role or "", text or ""))
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == source
    assert {k: r.loss for k, r in found.items()} == {
        k: "".join(t for r, t in turns if r == "assistant") for k, turns in source.items()}
    assert format_conversations(frame.limit(0)).count() == 0


def test_chat_text_without_control_strings_is_left_as_it_is(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a < b \\ [c]"), (1, 1, "assistant", "yes")],
                                  "conv_id long, turn int, role string, text string")
    row = format_conversations(frame).select(formatted_text(F.col("segments"))).first()
    assert row[0] == "[INST] user\na < b \\ [c][/INST]yes</s>"


def test_chat_digests_are_those_of_the_source(spark):
    frame = spark.createDataFrame([(4, 1, "assistant", CONTROLS[0]), (4, 0, "user", "é")],
                                  "conv_id long, turn int, role string, text string")
    row = chat_digests(frame).first()
    turns = f"user\né\nassistant\n{CONTROLS[0]}\n"
    assert (row.n_turns, row.turns_sha256) == (2, hashlib.sha256(turns.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(CONTROLS[0]), hashlib.sha256(CONTROLS[0].encode()).hexdigest())
    assert row.formatted_chars == len("[INST] user\né[/INST]") + len(CONTROLS[0]) + 3 + len("</s>")


def plain_clusters(rows, k, rounds, width):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda x: hashlib.sha256(f"3:{'' if x[0] is None else x[0]}".encode()).hexdigest())
    centers = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, vectors in groups.items():
            centers[j] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = {j: sum(d for _, c, d in found if c == j) for j in range(k)}
    return sorted(((i, c, d, inertia[c], sum(inertia.values()),
                    hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()) for i, c, d in found), key=str)


@pytest.mark.parametrize(("count", "k"), [(600, 5), (3, 8), (40, 1), (0, 4)])
def test_clusters_equal_plain_k_means(spark, count, k):
    noise = [math.sin(i * i * 0.7 + i) for i in range(count * 4)]
    rows = [(i, [x + i % 4 for x in noise[4 * i:4 * i + 4]]) for i in range(count)]
    if count == 600:  # repeated and odd rows
        rows += rows[:50] + [(7, [1.0, 2.0, 3.0]), (8, None), (9, [1.0, None, 2.0, 3.0]), (10, [math.nan] * 4), (11, [math.inf] * 4),
                             (12, []), (None, [0.5] * 4)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(3)
    found = cluster_vectors(frame, k=k, rounds=6, width=4).collect()
    assert sorted(map(tuple, found), key=str) == plain_clusters(rows, k, 6, 4)
