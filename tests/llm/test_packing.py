"""Packing into sequences: every id once, sequences without gaps, balanced cost."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shelfwatch.llm import packing
from tests.llm.helpers import ODD, documents, prose


def test_sequences_fill_up_and_cost_about_the_same():
    rnd = random.Random(3)
    sizes = [int(rnd.paretovariate(1.1) * 90) + 1 for _ in range(1500)] + [30_000, 4096, 4097, 1]
    pieces = packing.assign(sizes)
    held = defaultdict(list)
    for doc, start, n, sequence, offset in pieces:
        held[sequence].append((offset, n))
        assert 0 <= start < start + n <= sizes[doc]
    lengths, costs = [], []
    for parts in held.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        lengths.append(end)
        costs.append(sum(packing.cost(n) for _, n in parts if end == packing.CAPACITY))
    assert sum(lengths) == sum(sizes)
    assert all(n == packing.CAPACITY or n & (n - 1) == 0 for n in lengths)
    whole = [c for c, parts in zip(costs, held.values(), strict=True) if c and max(n for _, n in parts) < 1000]
    assert max(whole) < 1.15 * min(whole), "sequences of short documents cost about the same"
    assert len(pieces) <= len(sizes) + len(held), "a cut fills a sequence"


def test_pieces_put_together_are_the_documents_tokens(spark):
    special = "<|endoftext|> it's  Ünïcode　日本 ΑΣ é ½"
    rows = [(i, prose(i, 5 * i), "en", "a") for i in range(150)] + [(500, special, "en", "a"), (501, special, None, None)]
    docs = documents(spark, rows + ODD)
    found = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    expected = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END] for r in docs.collect())
    by_doc = defaultdict(list)
    for r in found:
        assert r.length == len(r.tokens) // 4
        by_doc[r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
    rebuilt = []
    for (_, n), parts in by_doc.items():
        copies = [[] for _ in range(sum(len(p) for _, p in parts) // n)]
        for start, ids in sorted(parts, key=lambda x: x[0]):
            next(c for c in copies if len(c) == start).extend(ids)
        rebuilt += copies
    assert sorted(rebuilt) == expected
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)
    assert packing.pack(docs.limit(0)).count() == 0
