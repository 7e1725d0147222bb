"""Corpus operators on small tables with odd rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nodewatch.llm import bpe, chat, fingerprints, jaccard, licenses, packing, passages, rules, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, row string, node string"  # row and node clash with working columns
WORDS = [a + b + c for a in ("ba", "ko", "li", "mu") for b in ("na", "re", "so", "ti", "") for c in ("x", "ner", "s", "dal", "")]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(n)]


def table(spark, texts):
    """Documents with ids from 0; the other columns hold made-up values."""
    return spark.createDataFrame([(i, t, "en", "r", "n") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in (10, 100, 200)]
    far = [" ".join(w if i % 9 else "other" for i, w in enumerate(base))]
    return [" ".join(base), *near, *far, " ".join(base).upper(), None, "", " \n\t ", "one", "one", "two words", "ONE",
            " ".join(prose(2, 3000)), "same " * 400, *(" ".join(prose(i, 40)) for i in range(5, 20))]


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k, percent, block", [(3, 90, 1024), (5, 80, 2), (1, 50, 1024)])
def test_similar_documents_equal_brute_force(spark, texts, k, percent, block):
    sets = [shingles(t, k) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = jaccard.similar_documents(table(spark, texts), k, percent, block).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_one_document_of_each_group_stays(spark, texts):
    docs = table(spark, texts)
    kept = jaccard.without_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and not {1, 2, 3, 5, 10} & set(ids) and {4, 6, 7, 8, 13} <= set(ids)


def test_small_sets_and_poor_segments_keep_every_link():
    draw = random.Random(5)
    for size in (10, 12, 19, 40, 90):
        for percent in (80, 90):
            a = draw.sample(range(1 << 52), size)
            b = a[: -(-size * percent // 100)]  # the largest difference that links
            entries = []
            for values in (a, b):
                values = np.sort(np.array(values, np.uint64))
                entries.append(set(jaccard.index_entries(values, np.array([0, len(values)]), percent)[0].tolist()))
            assert entries[0] & entries[1]


def test_repeated_passages_are_cut_once(spark):
    passage = " ".join(prose(77, 80))
    rows = [f"{' '.join(prose(s, 60))} {passage} {' '.join(prose(s + 50, 60))}" for s in (101, 102, 103)]
    clean = [" ".join(prose(200 + i, 90)) for i in range(4)] + [None, "", "word"]
    got = {r.doc_id: r for r in passages.without_repeated_passages(table(spark, rows + clean)).collect()}
    assert len(got) == len(rows + clean)
    assert sum(len(got[i].removed_spans) == 0 for i in range(3)) == 1
    for i, text in enumerate(rows + clean):
        spans = got[i].removed_spans
        left, at = b"", 0
        for span in spans:
            left, at = left + text.encode()[at : span.start], span.stop
        assert got[i].text == (text if not spans else (left + text.encode()[at:]).decode())
        assert i < 3 or not spans
        assert sum(len(text.encode()[s.start : s.stop].split()) for s in spans) <= 85


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


@needs_tokenizer
def test_encoding_and_decoding_equal_the_library(spark, texts):
    whole = Tokenizer.from_file(TOKENIZER)
    draw = random.Random(9)
    unsplit = ["".join(draw.choice(a) for _ in range(n)) for a in ("ab", "aab'", "é1x!", "日本") for n in (63, 64, 65, 130, 2000)]
    odd = ["İstanbul ΣΑΣ", "a<|endoftext|>b" * 20, "\x1c\u0085 x", "don't we'll", *unsplit]
    given = [*texts, *odd]
    got = {r.doc_id: r for r in bpe.round_trip_digests(table(spark, given), TOKENIZER).collect()}
    ids = {r.doc_id: r.ids for r in bpe.encode_documents(table(spark, given), TOKENIZER).collect()}
    for i, text in enumerate(given):
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want and got[i].n_tokens == len(want)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        decoded = whole.decode(want, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@needs_tokenizer
def test_packed_pieces_fill_sequences_without_gaps(spark, texts):
    whole = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(table(spark, texts), TOKENIZER, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in by_doc[i]] == list(range(0, len(ids), 64))
        assert [r.ids_crc32 for r in by_doc[i]] == [zlib.crc32(np.array(ids[s : s + 64], "<u4").tobytes()) for s in range(0, len(ids), 64)]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack_documents(table(spark, texts).where("false"), TOKENIZER).count() == 0


def test_packing_plan_is_close_to_the_lower_bound():
    lengths = np.clip(np.random.default_rng(0).lognormal(6.6, 1.2, 50_000).astype(int), 1, 4096)
    places = packing.plan(np.bincount(lengths, minlength=4097))
    assert places[:, 3].max() + 1 <= 1.01 * lengths.sum() / 4096


def test_shards_are_gapless_and_grow_without_moves(spark):
    docs = spark.range(4000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("äb").alias("text"))
    rows = sharding.shard_ledger(docs, [1.0, 1.0, 2.0]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 3) and r.size == 19 and r.text_crc32 == zlib.crc32("äb".encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = Counter(r.shard for r in rows if r.doc_id is not None)
    assert abs(counts[2] / sum(counts.values()) - 0.5) < 0.05


def test_quality_measures_equal_brute_force(spark, texts):
    given = [*texts, "a b c a b c a b", "x\nx\n \n\nx\ny", "# | # |\x0b<z>", "a b c d a b c e c d a"]
    rows = {r.doc_id: r for r in rules.ledger(table(spark, given)).select("doc_id", "ledger.*", rules.passes().alias("kept")).collect()}
    for i, text in enumerate(given):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {j + d for j, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.kept == (r.failures == 0) and (r.n_words >= 50 or not r.kept)
    report = {r.rule: r for r in rules.ablation(rules.ledger(table(spark, given))).collect()}
    assert report["few_words"].fails == sum(r.n_words < 50 for r in rows.values())


def test_fingerprints_follow_the_edited_text(spark, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(table(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    assert len(rows) == len(plain)
    for i, text in enumerate(plain):
        part, following = len(text) // 4, plain[(i + 1) % len(plain)]
        edited = text[: len(text) - part] + following[:part]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        for j in range(i):
            assert text != plain[j] or rows[i].fingerprint == rows[j].fingerprint
    parts = [{t.encode()[j : j + 24] for j in range(len(t.encode()) - 23)} for t in (plain[13], plain[13][: len(plain[13]) - len(plain[13]) // 4] + plain[14])]
    assert abs(rows[13].near_edited - len(parts[0] & parts[1]) / len(parts[0] | parts[1])) < 0.06
    assert rows[13].near_next < 0.1 and rows[0].near_next > 0.6
    a, b = (np.frombuffer(base64.b64decode(rows[i].fingerprint), "<u4") for i in (0, 13))
    assert fingerprints.containment(a, fingerprints.merged(a, b)) == 1


def test_toxic_words_are_learned_and_held_out_rows_agree(spark):
    draw = random.Random(4)
    given, labels = [], []
    for i in range(600):
        words = prose(1000 + i, 60)
        labels.append(int(i % 4 == 0))
        if labels[-1]:
            words[draw.randrange(60)] = draw.choice(["vilewort", "vileling", "grobian"])  # made-up insults
        given.append(" ".join(words))
    docs = table(spark, given)
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 5] + [(None, 1), (1, None)], "doc_id long, label int")
    scored = {r.doc_id: r.score for r in toxicity.with_scores(docs, toxicity.train(docs, known), "score").collect()}
    assert all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == labels[i] for i in range(0, 600, 5)]) > 0.95
    nothing = toxicity.train(docs.where("false"), known)
    assert toxicity.with_scores(table(spark, [None, "", "word"]), nothing).count() == 3


def test_roles_are_repaired_at_least_cost_in_any_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 4)
    draw = random.Random(2)
    # Made-up turns with roles in any order.
    turns = [(c, i, draw.choice(["user", "assistant", "system", "User ", None, "tool"]), None if i == 3 else f"t{i}") for c in (1, 2, None) for i in range(21)]
    rows = chat.repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == len(turns)
    for conv in (1, 2, None):
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.position)
        given = [chat.known_role(r.given_role) for r in own]
        cost = sum(chat.INSERT * len(r.inserted) + chat.MERGE * (r.action == "merge")
                   + (0 if chat.known_role(r.role) == g else chat.GUESS if g is None else chat.RELABEL) for r, g in zip(own, given))
        assert cost == min(chat.block_costs(given, chat.START))
        said = re.findall(r"<\|(\w+)\|>", "".join(r.rendered for r in own))
        said = said[1:] if said[0] == "system" else said
        assert said == ["user", "assistant"] * (len(said) // 2) + ["user"] * (len(said) % 2)


def test_license_notices_are_found_and_ordinary_text_is_not(spark):
    ordinary = ["\n".join(" ".join(prose(s * 9 + i, 25)) for i in range(6)) for s in range(40)]
    docs = table(spark, [*ordinary, f"{ordinary[0]}\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.",
                         "All rights reserved.", None, ""])
    found = {(r.doc_id, r.place): r.family for r in licenses.find_licenses(docs, licenses.train(docs)).collect()}
    assert found == {(40, 6): "mit", (41, 0): "apache", (42, 0): "unknown"}


def test_notices_wrapped_over_lines_keep_their_family(spark):
    ordinary = ["\n".join(" ".join(prose(s * 9 + i, 25)) for i in range(6)) for s in range(40)]
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    lesser = ["This library is free software; you can redistribute it and/or", "modify it under the terms of the GNU Lesser General Public",
              "License as published by the Free Software Foundation."]
    mit = ["Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation files"]
    docs = table(spark, [*ordinary, "\n".join([ordinary[0], *gpl, "", "Released under the MIT License."]), "/*\n" + "\n".join(f" * {x}  " for x in gpl),
                         "\n".join(f"# {x}" for x in lesser), "\r\n".join(mit), "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."])
    rows = licenses.find_licenses(docs, licenses.train(docs)).collect()
    known = {(r.doc_id, r.place): r.family for r in rows if r.family != "unknown"}
    assert known == {(40, 6): "gpl", (40, 11): "mit", (41, 1): "gpl", (42, 0): "lgpl", (43, 0): "mit", (44, 0): "mit", (44, 1): "apache"}
    assert next(r.paragraph for r in rows if (r.doc_id, r.place) == (40, 6)).startswith("\n".join(gpl[:2]))
