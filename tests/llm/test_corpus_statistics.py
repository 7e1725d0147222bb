"""Operators that need counts of the whole corpus, against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from nodewatch.llm import alignment, audit, lines

SPACES = " \t\n\x0b\x0c\r"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_shared_lines_stay_in_the_last_document_only(spark):
    draw = random.Random(3)
    common = ["A line that several documents have", "Été: une ligne assez longue pour compter", "short one", "\tA LINE that several documents have  "]
    texts = ["\n".join(draw.choice([*common, f"line number {draw.randrange(60)} of some length", ""]) for _ in range(draw.randrange(12))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", "\n", common[1].upper()])] + [(5, texts[5], "x"), (None, common[0], "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")  # n_lines is replaced
    key = lambda line: line.strip(SPACES).translate(LOWER)
    number = lambda i: -1 if i is None else i
    holders = {}
    for i, text, _ in rows:
        for line in set(map(key, (text or "").split("\n"))):
            holders.setdefault(line, []).append(number(i))
    want = []
    for i, text, _ in rows:
        given = (text or "").split("\n")
        kept = [x for x in given if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == number(i)]
        want.append((number(i), "\n".join(kept), len(given), len(given) - len(kept)))
    for batches in (1, 6):  # six batches are compacted on the way
        found = lines.without_shared_lines(docs, batches=batches)
        assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert sorted((number(r[0]), *r[1:]) for r in found.collect()) == sorted(want)
    assert lines.without_shared_lines(docs.where("false")).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def failed_filters(rows):
    """The filters that each row (doc_id, text, lang) fails, by plain Python."""
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(i, least.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": least[text] < i}.items() if fails)


def test_filters_are_audited_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(audit, "BUCKET_ROWS", 10)
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["Word", "word", "é", f"w{draw.randrange(400)}", "C#", "|"][: draw.randrange(3, 7)]) for _ in range(draw.choice([5, 250]))) for _ in range(25)]
    texts += [" ".join(f"w{i}" for i in range(300)), *texts[:6], None, "", " \n"]
    rows = [(i, t, draw.choice(["en", "de", None])) for i, t in enumerate(texts)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 40, 2)}
    fails = dict(zip(range(len(rows)), failed_filters(rows)))
    found = audit.filter_audit(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                               spark.createDataFrame([(i, *y) for i, y in labels.items()], "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert len(got) == 3 * 600
    for part in ("en", "de", ""):
        ids = [i for i, _, lang in rows if (lang or "") == part]
        totals = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                totals[name] += len(removed)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1))
                assert got[part, order, step][:6] == (len(left), len(removed), sum(name in fails[i] for i in ids) - len(removed),
                                                      sum(fails[i] == name for i in ids), good, toxic)
        assert all(got[part, o, s][6] == totals[o[s - 1]] for o in map("".join, permutations("ABCDE")) for s in range(1, 6))


def test_documents_that_fail_the_same_filters_are_counted_together(spark):
    rows = [(1, "some short text", "en"), (2, "some short text", "en"), (3, "some short text", "en"), (4, "other short text", "en"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int")
    groups = audit.failure_groups(audit.judged(docs, labels)).collect()
    assert sorted((r.part, "".join(r.failures), r.rows, r.good, r.toxic) for r in groups) == [
        ("", "A", 1, 0, 1), ("en", "A", 2, 0, 1), ("en", "AE", 2, 1, 0)]


@pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="TOKENIZER_DIR names no tokenizers")
def test_links_equal_brute_force_with_few_or_many_common_pairs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SEGMENT_CHARS", 50)
    files = alignment.tokenizer_files(FOLDER)
    pair = alignment.TokenizerPair(*files)
    draw = random.Random(6)
    words = ["straße", "the", "engine's", "日本語", "unbelievable", "12345", "x\n", " ", "<|endoftext|>", "</s>", "𝄞", "été"]
    texts = [" ".join(draw.choice(words) for _ in range(40)) for _ in range(30)] + ["a▁b", None, "", " ", "one", "one", "ab" * 500]
    want, links, found = [], Counter(), []
    for i, text in enumerate(texts):
        a = pair.a.encode_ordinary(f" {text}") if text else []
        b = pair.b.encode(text) if text else []
        sides = [np.cumsum([len(tokens[t]) for t in ids]).tolist() for tokens, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        if not text or "▁" in text:
            found.append(None)
            continue
        ends = sorted(set(sides[0]) & set(sides[1]))
        cuts = [[side.index(e) + 1 for e in ends] for side in sides]
        groups = [(a[p:q], b[r:s]) for p, q, r, s in zip([0, *cuts[0]], cuts[0], [0, *cuts[1]], cuts[1])]
        found.append((len(a), len(b), groups))
        links.update((x[-1], y[-1]) for x, y in groups)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    for i, row in enumerate(found):
        if row is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        own = [(x[-1], y[-1]) for x, y in row[2]]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in row[2])
        want.append((i, row[0], row[1], len(own), len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = alignment.written(alignment.aligned_tokens(docs, files), "aligned")
    for common in (1 << 18, 5, 0):
        assert sorted(map(tuple, alignment.with_link_counts(aligned, files, common).collect())) == want
    assert alignment.with_link_counts(aligned.where("false"), files).count() == 0
