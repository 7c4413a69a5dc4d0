"""Score texts for toxicity with a small recurrent network.

The network reads a word as two learned vectors: one of the word itself and
the mean of those of its characters, each taken with the two before it. Both
are trained together with the layers above them, so a new or misspelled word is
judged by its characters. A word's vector starts from how much more often it
stands in toxic than in other labelled texts. A bidirectional gated recurrent network reads
overlapping windows of words, attention pools its states into one vector per
window, and a text's score is that of its most toxic window. Nothing but the
text is an input.

The network is trained in numpy on the driver, on at most ``SAMPLE`` labelled
documents drawn by hash. A label says that a text is toxic, not where: the
windows to train on are those whose words stand in other toxic texts more often
than elsewhere. Every text is then scored whole, in tasks.

Null and empty texts have no window and score 0. Without toxic and other
examples to learn from, every score is 0. Null labels are ignored; repeated
rows get equal scores. Columns of ``docs`` named ``score`` or ``predicted`` are
replaced; all others stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as W

SAMPLE = 6000
WINDOW = 32
STRIDE = 16
HIDDEN = 8
EPOCHS = 15
#: Windows of each document that are trained on: the most suspicious ones.
TRAINED_WINDOWS = 3
#: Numbers in the vector of a word, and in that of a character with the two before it.
VECTOR = 8
FEATURES = 2 * VECTOR
#: Vectors of characters are found by this many bits of a hash.
CHARACTER_BITS = 14
#: Words in fewer texts of the sample have no vector of their own: it would only learn those texts by heart.
LEAST_TEXTS = 2
#: Share of word vectors left out in each step of training, so that characters are learnt from too.
LEFT_OUT = 0.2
#: A word's vector starts from this much of its log-odds of standing in toxic texts, and shrinks by ``DECAY`` of a step.
START, DECAY = 0.5, 0.1
#: Words in so many texts start from half of that, rarer ones from less.
FEW = 5
#: Step size of the training.
RATE = 0.01


def held_out(part: int = 5, rest: int = 0) -> Column:
    """Documents whose labels are not learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % part == rest


def _ranges(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of ranges, one range after the other, and how far each lies from its range's begin."""
    offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(begin, length) + offset, offset


class Spelling:
    """Hashed characters of words: ``length[i]`` of them for word i, one word after the other."""

    def __init__(self, characters: np.ndarray, length: np.ndarray):
        self.characters, self.length = characters, length
        self.begin = np.cumsum(length) - length

    def only(self, chosen: np.ndarray) -> Spelling:
        """That of the ``chosen`` words."""
        return Spelling(self.characters[_ranges(self.begin[chosen], self.length[chosen])[0]], self.length[chosen])


class Words:
    """The words of a slice of texts: ``word`` tells which of the distinct ones each is, ``first`` where each text begins.

    ``hashes`` and ``spelling`` are those of the distinct words.
    """

    def __init__(self, texts: W.Texts):
        self.starts, self.ends, self.first = texts.spans(W.ALPHANUMERIC[texts.data])
        self.hashes, at, self.word = np.unique(texts.hashes(self.starts, self.ends, lower=True), return_index=True, return_inverse=True)
        length = (self.ends - self.starts)[at]
        position, place = _ranges(self.starts[at], length)
        lowered = W.LOWER[texts.data].astype(np.uint32)
        code = lowered[position]
        for back in (1, 2):
            code |= np.where(place >= back, lowered[position - np.minimum(place, back)], 0).astype(np.uint32) << np.uint32(8 * back)
        self.spelling = Spelling(((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHARACTER_BITS)).astype(np.int32), length)


def _summed(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that belong to each of ``n`` places."""
    return np.column_stack([np.bincount(at, column, n) for column in values.T]).astype(np.float32)


class Vectors:
    """Learned vectors of the words in ``known`` (sorted hashes) and of characters; other words have a zero vector."""

    def __init__(self, known: np.ndarray):
        self.known = known
        self.tables = {"words": np.zeros((len(known) + 1, VECTOR), np.float32), "characters": np.zeros((1 << CHARACTER_BITS, VECTOR), np.float32)}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word in its table; the last one is for unknown words."""
        at = np.searchsorted(self.known, hashes)
        return np.where(np.append(self.known, np.uint64(0))[at] == hashes, at, len(self.known))

    def of(self, rows: np.ndarray, spelling: Spelling) -> np.ndarray:
        """Input of the network for each word."""
        if not len(rows):
            return np.zeros((0, FEATURES), np.float32)
        spelled = np.add.reduceat(self.tables["characters"][spelling.characters], spelling.begin) / spelling.length[:, None]
        return np.concatenate([self.tables["words"][rows], spelled], axis=1).astype(np.float32)

    def gradients(self, rows: np.ndarray, spelling: Spelling, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of both tables, from those of each word's input."""
        own = _summed(slope[:, :VECTOR], rows, len(self.known) + 1)
        own[-1] = 0
        spelled = np.repeat(slope[:, VECTOR:] / spelling.length[:, None], spelling.length, axis=0)
        return {"words": own, "characters": _summed(spelled, spelling.characters, 1 << CHARACTER_BITS)}


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of all overlapping windows; each word is in at least one."""
    n_words = np.diff(first)
    n = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n_words)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    begin = first[text] + place * STRIDE
    return begin, np.minimum(first[text + 1] - begin, WINDOW), text


def _places(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each word (word in window, window) and the mask of those that lie within their window."""
    steps = np.arange(WINDOW)[:, None]
    mask = steps < size
    return np.where(mask, begin + steps, 0), mask


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers (one per direction), attention and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        self.weights = {}
        for way in ("f", "b"):
            self.weights |= {way + "x": draw(FEATURES, 3 * HIDDEN), way + "h": draw(HIDDEN, 3 * HIDDEN), way + "c": np.zeros(3 * HIDDEN, np.float32)}
        self.weights |= {"a": draw(2 * HIDDEN), "o": draw(2 * HIDDEN), "c": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """States after each word in one direction."""
        w, u, c = (self.weights[way + k] for k in "xhc")
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trace = np.empty((len(x), x.shape[1], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            given, own = x[t] @ w + c, h @ u
            gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if keep:
                trace.append((t, h, z, r, new, own[:, 2 * HIDDEN :]))
            h = new + z * (h - new)
            states[t] = h
        return states, trace

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Probability of each window; with ``keep`` also what ``gradients`` needs."""
        ahead, trace_f = self._read(x, "f", keep)
        back, trace_b = self._read(x, "b", keep)
        states = np.concatenate([ahead, back], axis=2)
        energy = np.where(mask, states @ self.weights["a"], -1e9)
        attention = np.exp(energy - energy.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        p = _sigmoid(pooled @ self.weights["o"] + self.weights["c"])
        return (p, (states, attention, pooled, trace_f, trace_b)) if keep else p

    def gradients(self, x: np.ndarray, slope: np.ndarray, kept) -> dict[str, np.ndarray]:
        """Gradients of a loss whose derivative by each window's output before the logistic is ``slope``; ``input`` is that of ``x``."""
        states, attention, pooled, trace_f, trace_b = kept
        out = {"o": pooled.T @ slope, "c": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * self.weights["o"]
        d_attention = np.einsum("tbh,bh->tb", states, d_pooled)
        d_energy = attention * (d_attention - (attention * d_attention).sum(axis=0))
        out["a"] = np.einsum("tb,tbh->h", d_energy, states)
        d_states = attention[:, :, None] * d_pooled + d_energy[:, :, None] * self.weights["a"]
        out["input"] = np.zeros_like(x)
        for way, trace, part in (("f", trace_f, slice(0, HIDDEN)), ("b", trace_b, slice(HIDDEN, None))):
            u = self.weights[way + "h"]
            dw, du, dc, dh = np.zeros_like(self.weights[way + "x"]), np.zeros_like(u), np.zeros(3 * HIDDEN, np.float32), 0.0
            for t, h, z, r, new, own in reversed(trace):
                dh = dh + d_states[t, :, part]
                d_new = dh * (1 - z) * (1 - new * new)
                given = np.concatenate([dh * (h - new) * z * (1 - z), d_new * own * r * (1 - r), d_new], axis=1)
                recurrent = np.concatenate([given[:, : 2 * HIDDEN], d_new * r], axis=1)
                dw += x[t].T @ given
                out["input"][t] += given @ self.weights[way + "x"].T
                du += h.T @ recurrent
                dc += given.sum(axis=0)
                dh = dh * z + recurrent @ u.T
            out |= {way + "x": dw, way + "h": du, way + "c": dc}
        return out


class Adam:
    """Steps of gradient descent scaled by each weight's own past gradients."""

    def __init__(self, weights: dict[str, np.ndarray], decay: float = 0.0):
        self.weights, self.decay, self.step = weights, decay, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, w in self.weights.items():
            g = gradients[k]
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            scale = np.sqrt(self.square[k] / (1 - 0.99**self.step)) + 1e-6
            w -= (RATE * (self.mean[k] / (1 - 0.9**self.step) / scale + self.decay * w)).astype(np.float32)


def _odds(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Smoothed log ratio of the shares of toxic and other texts that hold a word; 0 for one never seen."""
    share = n_toxic / (n_toxic + n_other)
    return np.log((toxic + share) / n_toxic) - np.log((other + 1 - share) / n_other)


def _counts(column: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that stand in ``LEAST_TEXTS`` texts or more, sorted, and how many other and toxic texts hold each."""
    hashes, counts = np.zeros(0, np.uint64), np.zeros((2, 0))
    for at, part in W.slices(column):
        words = Words(part)
        text, word = np.divmod(np.unique(np.repeat(np.arange(len(part)), np.diff(words.first)) * len(words.hashes) + words.word), max(1, len(words.hashes)))
        own = np.stack([np.bincount(word, toxic[at + text] == kind, len(words.hashes)) for kind in (False, True)])
        hashes, place = np.unique(np.concatenate([hashes, words.hashes]), return_inverse=True)
        counts = np.stack([np.bincount(place, np.concatenate(both), len(hashes)) for both in zip(counts, own, strict=True)])
    shared = counts.sum(axis=0) >= LEAST_TEXTS
    return hashes[shared], counts[:, shared]


def _suspicious(words: Words, odds: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, size and text of the windows of each text that hold the most suspicious words.

    A toxic text needs only one toxic window; all windows of another are harmless.
    """
    begin, size, text_of = _windows(words.first)
    total = np.concatenate([[0.0], np.cumsum(np.maximum(odds, 0))])
    order = np.lexsort((total[begin] - total[begin + size], text_of))
    rank = np.arange(len(order)) - np.searchsorted(text_of, text_of[order])
    chosen = order[rank < np.where(toxic[text_of[order]], 1, TRAINED_WINDOWS)]
    return begin[chosen], size[chosen], text_of[chosen]


class Classifier:
    """The trained network with its vectors."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.network = None
        n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
        if not n_toxic or not n_other:
            return
        # The sample is read in slices, once to count words and once to choose windows.
        column = pa.array(texts, pa.large_string())
        known, (other_texts, toxic_texts) = _counts(column, toxic)
        self.vectors = Vectors(known)
        held = toxic_texts + other_texts
        self.vectors.tables["words"][:-1, 0] = START * _odds(toxic_texts, other_texts, n_toxic, n_other) * held / (held + FEW)
        counts = np.append(other_texts, 1), np.append(toxic_texts, 1)
        windows, target = [], []
        for at, part in W.slices(column):
            words = Words(part)
            rows, own = self.vectors.rows(words.hashes)[words.word], toxic[at : at + len(part)]
            held = np.repeat(own, np.diff(words.first))
            # A text's own words don't count as evidence against it.
            odds = np.where(rows < len(known), _odds(counts[1][rows] - held, counts[0][rows] - ~held, n_toxic, n_other), 0)
            begin, size, text_of = _suspicious(words, odds, own)
            windows += [part.data[words.starts[b] : words.ends[b + n - 1]] for b, n in zip(begin, size, strict=True)]
            target.append(own[text_of])
        if windows:
            self._train(W.Texts(np.concatenate(windows), np.cumsum([0, *map(len, windows)])), np.concatenate(target).astype(np.float32))

    def _train(self, windows: W.Texts, target: np.ndarray, batch: int = 256) -> None:
        """Fit vectors and network to the weighted cross-entropy of windows."""
        rng = np.random.default_rng(5)
        self.network = Network()
        words = Words(windows)
        rows = self.vectors.rows(words.hashes)
        places, mask = _places(words.first[:-1], np.diff(words.first))
        places = words.word[places]
        weight = np.where(target > 0, max(1.0, 0.5 * (1 - target).sum() / max(1.0, target.sum())), 1.0)
        layers, tables = Adam(self.network.weights), Adam(self.vectors.tables, DECAY)
        for _ in range(max(4, min(200, EPOCHS * 4000 // len(target)))):
            order = rng.permutation(len(target))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                kept = np.repeat(mask[:, own, None], FEATURES, axis=2)
                kept[:, :, :VECTOR] &= rng.random((WINDOW, len(own), 1)) >= LEFT_OUT
                used, place = np.unique(places[:, own], return_inverse=True)
                spelling = words.spelling.only(used)
                x = self.vectors.of(rows[used], spelling)[place] * kept
                p, trace = self.network.forward(x, mask[:, own], keep=True)
                slope = ((p - target[own]) * weight[own] / len(own)).astype(np.float32)
                gradients = self.network.gradients(x, slope, trace)
                by_word = _summed((gradients["input"] * kept).reshape(-1, FEATURES), place.ravel(), len(used))
                tables.apply(self.vectors.gradients(rows[used], spelling, by_word))
                layers.apply(gradients)

    def score(self, texts: W.Texts) -> np.ndarray:
        """Score of each text: that of its most toxic window."""
        out = np.zeros(len(texts))
        if self.network is None:
            return out
        words = Words(texts)
        inputs = self.vectors.of(self.vectors.rows(words.hashes), words.spelling)
        begin, size, text_of = _windows(words.first)
        for at in range(0, len(begin), 2048):
            part = slice(at, at + 2048)
            places, mask = _places(begin[part], size[part])
            np.maximum.at(out, text_of[part], self.network.forward(inputs[words.word[places]] * mask[:, :, None], mask))
        return np.clip(out, 0.0, 1.0)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Train on at most ``sample`` labelled documents that are not held out."""
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).select(F.col("doc_id").alias("_labelled"), "toxic")
    drawn = usable.orderBy(F.xxhash64("_labelled"), "toxic").limit(sample)
    rows = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["_labelled"]).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    return Classifier([r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every document."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    scored = W.with_text_columns(docs, [T.StructField("score", T.DoubleType())], lambda texts: [shared.value.score(texts)])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``, with those whose labels were not learnt from marked."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs.select("doc_id", "text"), labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")
