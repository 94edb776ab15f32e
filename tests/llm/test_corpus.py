"""Corpus operators against plain versions, on small rows built here.

All names, numbers, keys and chat turns are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagpulse.llm import chat, decontamination, neighbours, packing, personal_data, secret_scan, set_join, tokens, toxicity, warc
from tagpulse.llm.spans import Covered

WORDS = "the of and river stone cloud green letter paper winter summer garden window table silver copper mountain valley bridge forest".split()
ODD = [None, "", "  \n ", "a", "é İ ΣΑΣ don't", "<|endoftext|> x", "中文 字符", "x" * 5000, "same text here again and again", "same text here again and again"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD + [prose(i, 60 + 40 * i) for i in range(12)] + [prose(99, 9000)]
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, n_tokens INT")


def empty(df):
    return df.where("false")


def test_token_counts_equal_the_library(documents):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(documents, tokenizer("byte_bpe_50k.json")).collect()}
    for row in documents.collect():
        text = row["text"] or ""
        assert got[row["doc_id"]] == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert tokens.count_tokens(empty(documents), tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_holds_every_token_once_in_few_sequences(documents):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack_documents(documents, tokenizer("word_bpe_49k.json")).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    total = 0
    for row in documents.collect():
        ids = np.array(library.encode(row["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(ids)
        for n, start in enumerate(range(0, len(ids), 2048)):
            piece = pieces.pop((row["doc_id"], n))
            part = ids[start : start + 2048]
            assert (piece["start"], piece["length"], piece["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 2048 and len(sequences) <= -(-total // 2048) + 1


def test_chat_round_trip_with_markers_nulls_and_repeats(spark):
    tricky = r"\### user: </turn>" + "\n#### \\h \\\\l <</turn>"
    rows = [(1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "assistant", "b"), (1, 4, "user", "c"), (2, None, None, None), (None, 1, "a:b", "x"), (None, 1, "a:b", "x")]
    examples = chat.expand_replies(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in examples.where("complete").select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [("user", tricky), ("assistant", tricky), ("assistant", "b"), ("user", "c")], 2: [("", "")], None: [("a:b", "x")] * 2}
    assert examples.where("conv_id = 1 and loss_length > 0").count() == 2
    assert chat.conversation_digests(examples).where("conv_id = 1").first()["loss_chars"] == len(tricky) + 1


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(300, 8)).round(1)
    points[50:80] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = {}
    for r in neighbours.find_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = points.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        assert got[q] == [int(i) for i in np.lexsort((np.arange(300), far)) if i != q][:10]
    assert neighbours.find_neighbours(empty(vectors), F.lit(True)).count() == 0


def test_neighbours_are_found_where_only_some_lists_are_searched(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 8)  # as many lists as a large table asks for
    points = np.random.default_rng(2).normal(size=(12_000, 64)).astype(np.float32)
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = neighbours.find_neighbours(vectors, F.col("vec_id") % 100 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for q in range(0, len(points), 100):
        far = ((points - points[q]) ** 2).sum(axis=1)
        hits += len(found[q] & set(np.argsort(far)[1:11].tolist()))
    assert hits >= 0.9 * 10 * 120


def test_a_small_tight_group_has_neighbours_beyond_itself(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 20)
    points = np.random.default_rng(3).normal(size=(204, 8))
    points[:4] = 100 + points[:4] / 1000
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = [r["vec_id"] for r in neighbours.find_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert len(found) == 10 and set(found[:3]) == {1, 2, 3}


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_equal_brute_force(spark):
    texts = list(ODD)
    for seed in range(40):
        words = prose(seed, random.Random(seed).choice([5, 7, 9, 12, 16, 40, 150])).split()
        for change in range(5):
            texts.append(" ".join(words + ["more"] * change))
            texts.append(" ".join([*words[:change], f"new{change}", *words[change:]]))
    passage = prose(77, 60)  # shared by many texts, of which few are alike enough
    texts += [f"{passage} {prose(1000 + i // 4, 6 + 3 * (i % 7))}" for i in range(60)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: (r["n_shingles"], r["component"]) for r in set_join.group_similar(frame).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_all_texts_of_a_repeated_id_link(spark):
    one, other, long = prose(60, 40), prose(61, 40), prose(62, 3000)
    rows = [(1, one), (1, other), (1, long), (2, one), (3, other), (4, long), (5, prose(63, 40)), (None, one), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumn("size", F.lit("extra")).withColumn("key", F.lit(0))
    groups = {(r["doc_id"], r["component"]) for r in set_join.group_similar(docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (None, None), (6, 6)}
    assert set_join.group_similar(empty(docs)).collect() == []


def test_benchmark_passages(spark):
    item = prose(5, 30)
    inside = " ".join(["Before", *item.upper().split()[3:17], "after"])
    docs = spark.createDataFrame([(1, inside), (2, prose(6, 50)), (3, None), (4, "Tiny-item!"), (4, "other"), (None, inside)], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "...")], "item_id BIGINT, text STRING")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in decontamination.contamination(docs, items).collect())
    assert got == [(0, 16, 14), (1, 16, 14), (2, 50, 0), (3, 0, 0), (4, 1, 0), (4, 2, 2)]
    assert decontamination.contamination(docs, empty(items)).where("n_hit > 0").count() == 0


def test_large_benchmarks_move_only_the_words_around_each_word(spark, monkeypatch):
    item = prose(5, 30)
    docs = spark.createDataFrame([(i, f"{prose(i + 50, 40)} {' '.join(item.split()[i : i + 12])} {prose(i + 90, 30)}") for i in range(8)], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, item), (2, prose(50, 40))], "item_id BIGINT, text STRING")
    rows = lambda: sorted(map(str, decontamination.find_benchmark_passages(docs, items).collect()))
    broadcast = rows()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows() == broadcast and len(broadcast) >= 24
        plan = decontamination.find_benchmark_passages(docs, items)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\b.*\nInput.*: \[(.*)\]", plan)
    assert any("around#" in columns for columns in moved) and not any("words#" in columns for columns in moved)


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "u", "é\r\n\r\n"), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    manifest = warc.write_archive(pages, f"{scratch}/warc", roll_bytes=100)
    got = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archive(spark, f"{scratch}/warc").collect())
    assert got == [(1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None), (5, 6, "response", None)]
    assert manifest.count() > 1
    warc.write_archive(empty(pages), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def test_personal_data_patterns_and_distant_repeats(spark):
    known = "Call +1 (255) 555-8013 or write to ann.lee7@mail.example.com from 10.0.0.255, not 10.0.0.256. "
    rows = [(i, known + prose(i, 40)) for i in range(60)] + [(60, known + prose(1, 200) + " and 255 555-8013 again"), (61, None), (62, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, personal_data.train_field(docs)).collect()}
    assert [(s["kind"], rows[0][1][s["start"] : s["end"]]) for s in found[0] if s["base"]] == [("phone", "+1 (255) 555-8013"), ("email", "ann.lee7@mail.example.com"), ("ip", "10.0.0.255")]
    assert [rows[60][1][s["start"] : s["end"]] for s in found[60] if not s["base"] and s["kind"] == "phone"] == ["255 555-8013"]
    assert found[61] == found[62] == []


def test_secret_patterns_and_redaction(spark):
    pick = random.Random(3)
    key = lambda n: "".join(pick.choice("abcdef0123456789") for _ in range(n))
    rows = [(i, f"{prose(i, 20)} password={key(20)} {prose(i + 500, 20)}") for i in range(60)] + [(60, "AKIA" + "A1" * 10), (61, None), (62, 'Api_Key: "short"')]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    tagger = secret_scan.train_tagger(docs)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["base"]] for r in secret_scan.scan_secrets(docs, tagger).collect()}
    assert [s[0] for s in found[0]] == ["assign"] and found[60] == [("access", 0, 24)] and found[61] == found[62] == []
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, tagger).collect()}
    assert clean[0] == f"{prose(0, 20)} [secret] {prose(500, 20)}" and clean[61] is None and clean[62] == rows[62][1]


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, prose(i, 50) + (f" {random.Random(i).choice(['grobnik', 'snarvel', 'idiot'])}{random.Random(i).choice(['', 's', 'en'])}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 250").drop("text"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table, model).collect()}
    assert sum((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[250:]) >= 0.95 * 150
    alone = toxicity.train_toxicity(table.drop("toxic"), empty(table.drop("text")))
    odd = spark.createDataFrame(list(enumerate([None, "", "you idiot"])), "doc_id BIGINT, text STRING")
    assert [r["score"] > 0.5 for r in toxicity.score_documents(odd, alone).orderBy("doc_id").collect()] == [False, False, True]


def test_composed_letters_before_punctuation_give_the_librarys_ids():
    definition = open(tokenizer("word_bpe_49k.json"), encoding="utf-8").read()
    words, library = packing.WordIds(definition), Tokenizer.from_str(definition)
    letters = [chr(c) for c in range(0x20, 0x30000) if chr(c).isalpha()]
    texts = [f"x{c}, a {c}. b{c}" for c in letters]
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [c for c, a, b in zip(letters, words.ids(texts), want) if a != b] == []


def test_pieces_go_where_the_sum_of_squares_becomes_smallest():
    def squares(gaps, limit):
        return sum(gaps.count(g) ** 2 for g in set(gaps) if g)

    for seed in range(300):
        pick, limit = random.Random(seed), 12
        lengths = [pick.randint(1, limit) for _ in range(pick.randint(1, 40))]
        sequences, offsets = packing.sum_of_squares_places(np.array(lengths), limit)
        gaps: dict[int, int] = {}
        for size, sequence, offset in zip(lengths, sequences.tolist(), offsets.tolist()):
            moved = {s: squares([*(g for t, g in gaps.items() if t != s), gaps[s] - size], limit) for s in gaps if gaps[s] >= size}
            assert offset == limit - gaps.get(sequence, limit)
            assert moved[sequence] == min(moved.values()) if moved else sequence not in gaps
            gaps[sequence] = gaps.get(sequence, limit) - size


def test_an_empty_table_packs_into_nothing(documents):
    assert packing.pack_documents(empty(documents), tokenizer("word_bpe_49k.json")).count() == 0


def test_very_long_runs_take_linear_time():
    """Backtracking over runs of this length would take hours."""
    for text in ("a" * 10**6, "aB3" * 10**5, "@" * 10**6, "+1(" * 10**5, "1." * 10**5, "a%" * 10**5, "ab@c.de " * 10**4):
        personal_data.nodes(text, personal_data.pattern_spans(text))
        secret_scan.pattern_spans(text)


def test_overlaps_equal_comparing_all(spark):
    for seed in range(200):
        pick = random.Random(seed)
        spans = [(a, a + pick.randint(1, 9)) for a in (pick.randint(0, 40) for _ in range(pick.randint(0, 8)))]
        covered = Covered(spans)
        for a in range(45):
            assert covered(a, a + 3) == any(a < y and x < a + 3 for x, y in spans)


def test_archives_of_the_same_pages_are_equal_byte_for_byte(spark, scratch):
    rows = [(i * 7 % 1000, f"http://x/{i}", prose(i % 50, 30)) for i in range(600)] + [(3, None, None), (3, None, None), (None, "u", "h")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").withColumn("shard", F.lit("clash"))
    found = []
    for n, some in enumerate((pages, pages.repartition(5))):
        folder = f"{scratch}/{n}"
        warc.write_archive(some, folder, roll_bytes=4000)
        found.append({name: open(f"{folder}/data/{name}", "rb").read() for name in os.listdir(f"{folder}/data")})
    assert found[0] == found[1] and len(found[0]) > 8
    back = warc.read_archive(spark, f"{scratch}/0")
    assert back.count() == 602
    assert back.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("offset", [0.0, 3000.0])
def test_most_neighbours_are_found_where_only_some_lists_are_searched(spark, monkeypatch, offset):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 40)
    points = np.random.default_rng(3).normal(size=(6000, 6)) + offset
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id BIGINT, embedding ARRAY<DOUBLE>").withColumn("list", F.lit("clash"))
    got: dict[int, set[int]] = {}
    for r in neighbours.find_neighbours(vectors, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = [len(got[q] & set(((points - points[q]) ** 2).sum(1).argsort()[1:11].tolist())) for q in range(0, 6000, 100)]
    assert np.mean(hits) >= 9


def test_every_token_is_tagged():
    """Also short words far from anything that looks like a key."""
    tagger = secret_scan.SecretTagger()
    tagger.table.scores[:, secret_scan.BEGIN] = 1.0
    found = secret_scan.scan_texts(["é ab", "", "\u00a0x;"], tagger)
    assert [[span[1:3] for span in spans] for spans in found] == [[(0, 1), (2, 4)], [], [(1, 2), (2, 3)]]


def test_features_to_learn_from_are_made_in_blocks(monkeypatch):
    """The same chains as from all texts at once, with a fraction of the memory."""
    texts = [prose(i, 300) + f" password={i:012x}" for i in range(400)] + [""]  # made-up passwords
    peaks, found = [], []
    for make in (secret_scan.labelled_chains, secret_scan.chains_in_blocks):
        monkeypatch.setattr(secret_scan, "BLOCK_CHARACTERS", 20_000)
        tracemalloc.start()
        found.append(make(texts))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    (features, labels, marked), (by_block, *others) = found
    there = labels >= 0
    assert np.array_equal(features[there], by_block[there]) and np.array_equal(labels, others[0]) and np.array_equal(marked, others[1])
    assert peaks[1] < peaks[0] / 3
    assert [len(part) for part in secret_scan.chains_in_blocks([])] == [0, 0, 0]
