"""Toxicity of texts by a small recurrent network, trained and run with numpy.

Words are read in both directions by gated recurrent units; attention weighs
the states of a window into one vector, and a logistic unit scores it. A word
enters as its own vector and the mean vector of its three-byte runs, so
misspelt and unseen words have a meaning too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.words import ALPHANUMERIC, Text, mix, slices, span_hash, words

WINDOW, STEP = 64, 48  # words; neighbouring windows overlap by a quarter
WORD_ROWS, CHAR_ROWS, WIDTH, HIDDEN = 1 << 13, 1 << 12, 8, 8
# Words and byte runs in fewer training texts teach nothing; their vectors stay 0.
LEAST_TEXTS = 5

Model = dict[str, np.ndarray]


def new_model(seed: int = 1) -> Model:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = {"word": draw(WORD_ROWS, WIDTH), "char": draw(CHAR_ROWS, WIDTH)}
    for way in ("ahead", "back"):
        model |= {f"{way}_in": draw(2 * WIDTH, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN), f"{way}_bias": draw(3 * HIDDEN)}
    return model | {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}


def word_inputs(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's distinct words: each word's index, word rows, and character rows with their first places."""
    w = words(text, ALPHANUMERIC, lower=True)
    _, first, index = np.unique(w.hash, return_index=True, return_inverse=True)
    start, end = w.start[first], w.end[first]
    runs = np.maximum(end - start - 2, 1)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(start, runs)
    grams = span_hash(text.data, at, np.minimum(at + 3, np.repeat(end, runs)), lower=True)
    return index, (w.hash[first] % np.uint64(WORD_ROWS)).astype(np.int64), (grams % np.uint64(CHAR_ROWS)).astype(np.int64), np.cumsum(runs) - runs


def windows(text: Text, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and first words of all overlapping windows; ``first`` has each document's first word."""
    size = np.diff(first)
    count = np.where(size > 0, 1 + np.maximum(size - WINDOW + STEP - 1, 0) // STEP, 0)
    doc = np.repeat(np.arange(len(size)), count)
    return doc, first[doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(model: Model, way: str, inputs: np.ndarray, there: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States after every word. ``inputs`` is (words, windows, 3 x hidden); ``there`` marks real words."""
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, steps = np.zeros((*inputs.shape[:2], HIDDEN), np.float32), []
    order = range(len(inputs)) if way == "ahead" else range(len(inputs) - 1, -1, -1)
    for t in order:
        past = state @ model[f"{way}_state"]
        gates = _sigmoid(inputs[t, :, :2 * HIDDEN] + past[:, :2 * HIDDEN])
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
        if keep:
            steps.append((t, state, past, hold, reset, fresh))
        state = np.where(there[t, :, None], fresh + hold * (state - fresh), state)
        states[t] = state
    return states, steps


def _pool(model: Model, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores, attention weights and pooled states of all windows."""
    weight = np.exp(np.where(there, np.clip(states @ model["attend"], -30, 30), -np.inf))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return _sigmoid(pooled @ model["out"] + model["out_bias"]), weight, pooled


def _gather(index: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = start + np.arange(WINDOW)[:, None]
    there = at < stop
    return index[np.minimum(at, len(index) - 1)], there


def score_windows(model: Model, text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, end of the document's words, and score of every window."""
    first = words(text, ALPHANUMERIC).first
    doc, start = windows(text, first)
    if not len(doc):
        return doc, start, start, np.zeros(0, np.float32)
    index, word, char, begins = word_inputs(text)
    each = np.concatenate([model["word"][word], np.add.reduceat(model["char"][char], begins) / np.diff(np.append(begins, len(char)))[:, None]], axis=1)
    read = {way: (each @ model[f"{way}_in"] + model[f"{way}_bias"]).astype(np.float32) for way in ("ahead", "back")}
    scores = []
    for lo in range(0, len(doc), 2048):
        some = slice(lo, lo + 2048)
        at, there = _gather(index, start[some], first[doc[some] + 1])
        states = np.concatenate([_read(model, way, read[way][at], there, False)[0] for way in ("ahead", "back")], axis=2)
        scores.append(_pool(model, states, there)[0])
    return doc, start, first[doc + 1], np.concatenate(scores)


def gradients(model: Model, inputs: tuple, start: np.ndarray, stop: np.ndarray, label: np.ndarray) -> Model:
    """Gradients of the mean cross-entropy over the given windows."""
    index, word, char, begins = inputs
    at, there = _gather(index, start, stop)
    used, at = np.unique(at, return_inverse=True)  # only the words of these windows take part
    at = at.reshape(there.shape)
    length = np.diff(np.append(begins, len(char)))[used]
    ends = np.cumsum(length)
    char = char[np.repeat(begins[used] - ends + length, length) + np.arange(ends[-1])]
    word, begins, length = word[used], ends - length, length[:, None]
    each = np.concatenate([model["word"][word], np.add.reduceat(model["char"][char], begins) / length], axis=1)
    x = each[at]
    kept = {way: _read(model, way, x @ model[f"{way}_in"] + model[f"{way}_bias"], there, True) for way in ("ahead", "back")}
    states = np.concatenate([kept["ahead"][0], kept["back"][0]], axis=2)
    score, weight, pooled = _pool(model, states, there)
    wrong = ((score - label) / len(label)).astype(np.float32)
    grad = {"out": wrong @ pooled, "out_bias": wrong.sum(keepdims=True)}
    to_pooled = wrong[:, None] * model["out"]
    to_weight = weight * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
    grad["attend"] = np.einsum("tb,tbh->h", to_weight, states)
    to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * model["attend"]
    to_x = np.zeros_like(x)
    for side, way in enumerate(("ahead", "back")):
        own = to_states[:, :, side * HIDDEN:(side + 1) * HIDDEN]
        to_in = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
        grad[f"{way}_state"] = np.zeros_like(model[f"{way}_state"])
        later = np.zeros((len(label), HIDDEN), np.float32)
        for t, state, past, hold, reset, fresh in reversed(kept[way][1]):
            to_state = later + own[t]
            here = there[t, :, None]
            to_fresh = to_state * (1 - hold) * (1 - fresh * fresh)
            to_hold = to_state * (state - fresh) * hold * (1 - hold)
            to_reset = to_fresh * past[:, 2 * HIDDEN:] * reset * (1 - reset)
            to_past = np.where(here, np.concatenate([to_hold, to_reset, to_fresh * reset], axis=1), 0)
            to_in[t] = np.where(here, np.concatenate([to_hold, to_reset, to_fresh], axis=1), 0)
            grad[f"{way}_state"] += state.T @ to_past
            later = np.where(here, to_state * hold, to_state) + to_past @ model[f"{way}_state"].T
        grad[f"{way}_in"] = np.einsum("tbi,tbo->io", x, to_in, optimize=True)
        grad[f"{way}_bias"] = to_in.sum(axis=(0, 1))
        to_x += to_in @ model[f"{way}_in"].T
    to_each = np.zeros_like(each)
    np.add.at(to_each, at.ravel(), to_x.reshape(-1, 2 * WIDTH))
    grad["word"], grad["char"] = np.zeros_like(model["word"]), np.zeros_like(model["char"])
    np.add.at(grad["word"], word, to_each[:, :WIDTH])
    np.add.at(grad["char"], char, np.repeat(to_each[:, WIDTH:] / length, length[:, 0], axis=0))
    return grad


def train(texts: list[str | None], labels: list[int], updates: int = 200, batch: int = 128, rate: float = 0.01, seed: int = 1) -> Model:
    """Fit the network to whole texts with labels 0 and 1.

    A text counts as toxic if any part of it is. So each epoch learns from
    every text's highest-scoring window, and of clean texts from a random one
    as well; toxic windows repeat until both classes are of one size. Epochs
    go on until there were ``updates`` steps of Adam.

    The word and byte-run vectors are set beforehand and stay: their first
    number is how much more often toxic texts hold them, as a smoothed log
    ratio. The network's few other weights then cannot learn texts by heart.
    """
    rng, model = np.random.default_rng(seed), new_model(seed)
    text = next(slices(pa.array(texts, pa.string()), 1 << 62), None)
    if text is None or not len(words(text, ALPHANUMERIC).hash):
        return model
    inputs, label = word_inputs(text), np.array(labels, np.float32)
    index, word, char, begins = inputs
    w = words(text, ALPHANUMERIC)
    pairs = np.unique(w.doc * len(word) + index) % len(word)  # each text's distinct words
    owner = np.unique(w.doc * len(word) + index) // len(word)
    rows = {"word": (word, np.ones(len(word), np.int64)), "char": (char, np.diff(np.append(begins, len(char))))}
    for k, (row, times) in rows.items():
        toxic, clean = (np.bincount(row, np.repeat(np.bincount(pairs[label[owner] == value], minlength=len(word)), times),
                                    len(model[k])) for value in (1, 0))
        total = [np.sum(label == value) + 4 for value in (1, 0)]
        model[k] *= 0.1
        model[k][:, 0] = np.log((toxic + 2) / total[0]) - np.log((clean + 2) / total[1])
        model[k][toxic + clean < LEAST_TEXTS] = 0
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    while step < updates:
        doc, start, stop, score = score_windows(model, text)
        chosen = []
        for rank in (score if step else rng.random(len(score)), rng.random(len(score))):
            order = np.lexsort((rank, doc))
            chosen.append(order[np.append(np.diff(doc[order]) != 0, True)])
        toxic, clean = (np.concatenate([c[label[doc[c]] == value] for c in chosen[:2 - value]]) for value in (1, 0))
        if len(toxic) and len(clean):
            toxic = np.resize(toxic, max(len(toxic), len(clean)))  # both classes weigh the same
        chosen = np.concatenate([toxic, clean])
        rng.shuffle(chosen)
        for lo in range(0, len(chosen), batch):
            some, step = chosen[lo:lo + batch], step + 1
            for k, g in gradients(model, inputs, start[some], stop[some], label[doc[some]]).items():
                if k in rows:
                    continue
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
    return model


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: each text's highest window score, from 0 to 1.

    All overlapping windows of the whole text are scored. A null text, or one
    without letters and digits, gets 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, about 400 kB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = np.zeros(batch.num_rows)
            for text in slices(batch.column(1)):
                doc, _, _, scores = score_windows(shipped.value, text)
                np.maximum.at(most, text.first + doc, scores)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(most)], ["doc_id", "score"])

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return picked.mapInArrow(score, "doc_id long, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most ``per_class`` documents of each class, picked by a hash of their ids."""
    picked = [
        labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("label")).distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(picked[0].unionAll(picked[1]), "doc_id").orderBy("doc_id", "label").collect()
    return [r.text for r in rows], [r.label for r in rows]
