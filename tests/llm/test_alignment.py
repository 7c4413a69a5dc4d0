"""Token alignment against both tokenizers run on whole texts and plain loops."""

import os
import random
import subprocess
import sys
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwatch.llm import alignment
from shelfwatch.llm import words as W
from shelfwatch.llm.packing import TOKENIZER
from shelfwatch.llm.tokens import WordEncoder, per_text, word_end_encode
from tests.llm.helpers import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up to meet every rule by which the tokenizers split, join or change text.
PARTS = [" ", "  ", "\n", "\t", " ", "　", " ", "\u0085", "\x1c", "\x00", "a", "It", "'s", "'RE", "don", "été", "日本", "12", "½", "²", "̈", "Σ", "ΑΣ", "İ", "ﬁ", "é", "🙂", "​", "_", "!?", "<|endoftext|>", "<|", "<s>", "<0x41>", "ß", "▁", " ", " "]


def whole_text_tokens():
    """Function from a text to the (id, length in bytes) of its tokens under both tokenizers."""
    a = Tokenizer.from_file(f"{FOLDER}/{alignment.TOKENIZER_A}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{FOLDER}/{alignment.TOKENIZER_B}")

    def tokens(text):
        if not text:
            return [], []
        found = a.encode(" " + text, add_special_tokens=False)
        pieces = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b.encode(text), b.encode(text, out_type=str), strict=True)]
        if b"".join(p for _, p in pieces) != b" " + text.encode():
            return [], []
        return [(i, len(t)) for i, t in zip(found.ids, found.tokens, strict=True)], [(i, len(p)) for i, p in pieces]

    return tokens


def random_texts(n):
    rnd = random.Random(11)
    return ["".join(rnd.choices(PARTS, k=rnd.randint(0, 12))) for _ in range(n)]


def test_words_looked_up_one_by_one_give_the_ids_of_the_whole_text():
    texts = random_texts(4000)
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{TOKENIZER}")
    encoder = WordEncoder(word_end_encode(f"{FOLDER}/{TOKENIZER}"), max_words=300)
    for at, part in W.slices(pa.array(texts), 5000):
        starts, ends, first = part.spans(W.NON_SPACE[part.data])
        ids, sizes = encoder(part, starts, ends)
        edges = per_text(sizes, first)
        for i in range(len(part)):
            assert ids[edges[i] : edges[i + 1]].tolist() == tokenizer.encode(texts[at + i], add_special_tokens=False).ids, repr(texts[at + i])


def test_alignment_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 50)
    tokens = whole_text_tokens()
    rows = [(i, text, None, None) for i, text in enumerate(random_texts(600))] + [(1000 + i, prose(i % 20, 60), "en", "a") for i in range(30)] + ODD
    docs = documents(spark, rows)
    expected, linked, counts = [], [], Counter()
    for doc_id, text, *_ in rows:
        sides = tokens(text)
        ends = [list(accumulate(n for _, n in side)) for side in sides]
        common = set(ends[0]) & set(ends[1])
        groups, links = [], []
        runs = []
        for k, side in enumerate(sides):
            run, own = [], []
            for (i, _), end in zip(side, ends[k], strict=True):
                run.append(i)
                if end in common:
                    own.append(run)
                    run = []
            runs.append(own)
        for a, b in zip(*runs, strict=True):
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links.append((a[-1], b[-1]))
        counts.update(links)
        linked.append(links)
        expected.append((doc_id, len(sides[0]), len(sides[1]), ";".join(groups)))
    aligned = alignment.with_alignment(docs).checkpoint()
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.groups) for r in aligned.collect()), key=repr) == sorted(expected, key=repr)

    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    figures = [(d, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for (d, *_), links in zip(rows, linked, strict=True)]
    found = alignment.with_link_figures(aligned, alignment.link_counts(aligned)).collect()
    assert sorted(((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in found), key=repr) == sorted(figures, key=repr)


def test_an_empty_table_has_no_alignment(spark):
    aligned = alignment.with_alignment(documents(spark, [(1, "text", None, None)]).limit(0))
    assert alignment.with_link_figures(aligned, alignment.link_counts(aligned)).count() == 0


ALIGN_MANY = """
import resource, numpy as np, pyarrow as pa
from shelfwatch.llm.alignment import align

n = 1_000_000
tokens = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.array(np.ones(n, np.int32)))
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
columns = align(tokens, tokens, np.ones(2, np.int64), np.ones(2, np.int64))
assert len(columns[3][0]) == n
print(1024 * (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // n)
"""


def test_alignment_takes_little_memory_per_token():
    """Measured in a process of its own, whose peak no other test has raised."""
    done = subprocess.run([sys.executable, "-c", ALIGN_MANY], capture_output=True, text=True, check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(done.stdout) < 120, "bytes per token"
