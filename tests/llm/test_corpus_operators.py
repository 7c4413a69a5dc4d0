"""Near duplicates, decontamination, mixing, archives, chat format and the pipeline on small made-up rows."""

import base64
import glob
import gzip
import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from shelfwatch.llm import chat, decontamination, mixing, warc
from shelfwatch.session import scratch_path
from tests.llm.helpers import ODD, documents, prose, word


def distance(a, b):
    row = list(range(len(a) + 1))
    for j, y in enumerate(b, 1):
        before, row = row, [j]
        for i in range(1, len(a) + 1):
            row.append(min(before[i] + 1, row[-1] + 1, before[i - 1] + (a[i - 1] != y)))
    return row[-1]


def edited(text, share, seed):
    rnd = random.Random(seed)
    return " ".join(word(rnd) if rnd.random() < share else w for w in text.split())


def test_decontamination_finds_passages_and_slightly_changed_ones(spark):
    items = [(i, prose(1000 + i, 15 + 2 * i)) for i in range(20)] + [(50, "too short"), (51, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, f"{prose(i, 60)} {items[i][1].upper()}, {prose(500 + i, 40)}", None, None) for i in range(20)]
    changed = items[19][1].split()
    changed[10] = "other"
    rows += [(30, f"{prose(30, 60)} {' '.join(changed)} {prose(31, 10)}", None, None)] + [(100 + i, prose(100 + i, 200), None, None) for i in range(30)]
    found = decontamination.with_leaks(documents(spark, rows + ODD), benchmark)
    leaks = {(r.doc_id, leak.item_id): leak for r in found.collect() for leak in r.leaks}
    assert set(leaks) == {(i, i) for i in range(20)} | {(30, 19)}
    assert all(leak.first_word == 60 for leak in leaks.values())
    assert leaks[3, 3].similarity == 1 and decontamination.MIN_SIMILARITY <= leaks[30, 19].similarity < 1
    assert decontamination.with_leaks(documents(spark, rows), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_changed_copies_of_items_with_a_common_passage_are_found(spark, monkeypatch):
    passages = [prose(2000 + i, 30) for i in range(12)]
    benchmark = spark.createDataFrame([(10 * i + k, p) for i, p in enumerate(passages) for k in range(4)], "item_id long, text string")
    rows = []
    for i, passage in enumerate(passages):
        changed = passage.split()
        changed[8 + i] = "other"
        rows.append((i, f"{prose(i, 40)} {' '.join(changed)} {prose(300 + i, 40)}", None, None))

    def leaks():
        found = decontamination.with_leaks(documents(spark, rows), benchmark).collect()
        return {(r.doc_id, leak.item_id, leak.first_word, leak.similarity) for r in found for leak in r.leaks}

    whole = leaks()
    assert {x[:2] for x in whole} == {(i, 10 * i + k) for i in range(12) for k in range(4)}
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 8000)
    assert leaks() == whole, "weights don't depend on how the benchmark is cut"


def test_targets_fill_up_by_weight_and_copies_follow(spark):
    rows = [(i, prose(i, 30), None, source) for i, source in enumerate(["a"] * 200 + ["b"] * 5 + ["c"] * 100 + [None] * 3)] + ODD[:3]
    docs = documents(spark, rows)
    plan = mixing.plan_mix(docs).collect()
    sizes = {r.source: r.source_size for r in plan}
    # Code-point order, null last: a weighs 1, b 2, c 3, null 1. The small sources stop at three times their size.
    rest = sum(sizes.values()) - 3 * sizes["b"] - 3 * sizes[None]
    expected = {"a": rest / 4, "b": 3 * sizes["b"], "c": 3 * rest / 4, None: 3 * sizes[None]}
    assert {r.source: r.target for r in plan} == pytest.approx(expected)
    for source, target in expected.items():
        taken = sum(r.size * r.copies for r in plan if r.source == source)
        longest = max(r.size for r in plan if r.source == source)
        assert abs(taken - target) <= longest and all(r.copies <= 3 for r in plan)
    assert mixing.mix(docs).count() == sum(r.copies for r in plan) == mixing.mix(docs.repartition(7)).count()


def test_sources_of_very_uneven_documents_come_within_one_document_of_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_BITS", 2)
    rnd = random.Random(8)
    rows = [(i, "w " * int(rnd.paretovariate(0.8) * 5), None, rnd.choice("aaabbcdefg")) for i in range(900)]
    rows += [(2000 + i, "same size", None, "a") for i in range(300)]
    plan = mixing.plan_mix(documents(spark, rows)).collect()
    for source in "abcdefg":
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1}


def test_mixing_keeps_the_documents_own_columns(spark):
    docs = documents(spark, [(i, prose(i, 9), "en", "a") for i in range(5)])
    own = docs.selectExpr("*", "'mine' as size", "'mine' as target", "'mine' as copies")
    mixed = mixing.mix(own)
    assert mixed.columns == [*own.columns, "copy"]
    assert {(r.size, r.target, r.copies) for r in mixed.collect()} == {("mine", "mine", "mine")}
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("range_bytes", [500, 1 << 20])
def test_archives_round_trip_in_ranges_of_any_size(spark, range_bytes):
    html = [(1, "u1", "<p>été</p>"), (2, "u\n2", None), (3, None, "<p>été</p>"), (4, "u4", ""), (5, "u5", "x" * 100_000)]
    html += [(10 + i, f"u{i}", prose(i, 300)) for i in range(40)]
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(html, "page_id long, url string, html string"), path)
    read = {r.page_id: r for r in warc.read_archives(spark, path, range_bytes).collect()}
    assert len(read) == len(html)
    chosen = {h or "": p for p, _, h in html}
    for page, _, text in html:
        payload, row, first = (text or "").encode(), read[page], chosen[text or ""]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert row.payload == (payload if page == first else None)
    files = glob.glob(path.removeprefix("file:") + "/part-*")
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in files) == len(html), "other gzip readers see the same records"


def test_chat_format_reads_back_and_masks_loss(spark):
    # Invented turns, some with control strings inside.
    tricky = "\\ <turn> </turn>\n <says> <\\ \\< $1 "
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 0, "assistant", "first"), (3, 5, None, None), (3, 1, "user", "a"), (4, 0, "us<says>er", "b\\")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = rows.select("conv_id", "valid", chat.loss_text(rows["segments"]).alias("loss"), chat.read_turns(chat.formatted_text(rows["segments"])).alias("turns"))
    got = {r.conv_id: r for r in read.collect()}
    for conv in got:
        assert [tuple(t) for t in got[conv].turns] == [(r or "", t or "") for c, _, r, t in sorted(turns, key=lambda x: x[:2]) if c == conv]
    assert got[1].loss == tricky and got[2].loss == "first" and got[3].loss == ""
    assert [got[c].valid for c in (1, 2, 3, 4)] == [True, False, False, False]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.dtypes == docs.dtypes, name
        assert 0 < out.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert corpus_pipeline.run(spark, sf0001).count() > 0
