"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads spans of a text forwards and backwards, gives every byte a
probability for each language, and a document's probabilities are the means
over all its bytes. It is trained in numpy by backpropagation through time.
Gate and candidate use piecewise linear functions, which cost a fraction of
the usual ones, so whole texts are read at tens of nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from docket.llm.bpe import ragged
from docket.llm.words import text_bytes, text_slices

UNDETERMINED = "und"
SPAN_BYTES = 64
HIDDEN = 8
#: Training texts per language at most, and the characters read from each, at a random place.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 600
STEPS = 300
_BATCH = 512


class LanguageNet:
    """Weights of both directions and of the labelling layer; a few kilobytes."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng, k = np.random.default_rng(seed), len(languages)
        self.languages = languages
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[f"{way}_bytes"] = normal(2 * HIDDEN, 256, scale=0.3)
            self.weights[f"{way}_state"] = normal(2 * HIDDEN, HIDDEN, scale=0.3)
        self.weights |= {"label": normal(k, 2 * HIDDEN, scale=0.3), "bias": np.zeros((k, 1), np.float32)}

    def _read(self, way: str, spans: np.ndarray) -> np.ndarray:
        """States after each byte of time-major spans: (time, hidden, span)."""
        by_byte, by_state = self.weights[f"{way}_bytes"], self.weights[f"{way}_state"]
        states = np.zeros((len(spans) + 1, HIDDEN, spans.shape[1]), np.float32)
        steps = range(len(spans)) if way == "ahead" else range(len(spans) - 1, -1, -1)
        state = states[-1]
        for t in steps:
            x = by_state @ state
            x += by_byte.take(spans[t], axis=1)
            gate, new = x[:HIDDEN], x[HIDDEN:]
            gate *= 0.25
            gate += 0.5
            np.clip(gate, 0, 1, out=gate)
            np.clip(new, -1, 1, out=new)
            new -= state
            new *= gate
            state = np.add(state, new, out=states[t])
        return states[:-1]

    def _labels(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities of each language at each byte: (time, language, span)."""
        label = self.weights["label"]
        out = label[:, :HIDDEN] @ ahead + label[:, HIDDEN:] @ back + self.weights["bias"]
        out -= out.max(axis=1, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def _backward(self, way: str, spans: np.ndarray, states: np.ndarray, grad: np.ndarray, out: dict) -> None:
        """Backpropagation through time of one direction; ``grad`` is that of its states."""
        by_byte, by_state = self.weights[f"{way}_bytes"], self.weights[f"{way}_state"]
        order = [*range(len(spans))] if way == "ahead" else [*range(len(spans) - 1, -1, -1)]
        inputs = np.empty((len(spans), 2 * HIDDEN, spans.shape[1]), np.float32)
        carried, on_state = np.zeros_like(states[0]), np.zeros_like(by_state)
        for k in range(len(order) - 1, -1, -1):
            t = order[k]
            before = states[order[k - 1]] if k else np.zeros_like(states[0])
            x = by_state @ before + by_byte[:, spans[t]]
            gate, new = np.clip(0.25 * x[:HIDDEN] + 0.5, 0, 1), np.clip(x[HIDDEN:], -1, 1)
            now = grad[t] + carried
            inputs[t, :HIDDEN] = 0.25 * now * (new - before) * ((gate > 0) & (gate < 1))
            inputs[t, HIDDEN:] = now * gate * (np.abs(new) < 1)
            on_state += inputs[t] @ before.T
            carried = now * (1 - gate) + by_state.T @ inputs[t]
        flat = spans.ravel()
        out[f"{way}_state"] = on_state
        out[f"{way}_bytes"] = np.stack([np.bincount(flat, inputs[:, i].ravel(), 256) for i in range(2 * HIDDEN)])

    def train(self, spans: np.ndarray, target: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 3) -> None:
        """Fit to spans (one per row) and the language number of each, with Adam."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(spans), _BATCH)
            part = np.ascontiguousarray(spans[rows].T)
            ahead, back = self._read("ahead", part), self._read("back", part)
            error = self._labels(ahead, back)
            error[:, target[rows], np.arange(len(rows))] -= 1
            error *= (part > 0)[:, None, :] / np.float32(part.size)
            label = self.weights["label"]
            grads = {"bias": error.sum(axis=(0, 2))[:, None],
                     "label": np.concatenate([np.einsum("tks,ths->kh", error, s, optimize=True) for s in (ahead, back)], axis=1)}
            self._backward("ahead", part, ahead, label[:, :HIDDEN].T @ error, grads)
            self._backward("back", part, back, label[:, HIDDEN:].T @ error, grads)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (pace * mean[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over all bytes of each text: (text, language); zeros for an empty text."""
        spans, owner = text_spans(texts)
        sums = np.zeros((len(self.languages), len(texts)))
        for start in range(0, len(spans), 4096):
            part = np.ascontiguousarray(spans[start:start + 4096].T)
            labels = self._labels(self._read("ahead", part), self._read("back", part))
            labels *= (part > 0)[:, None, :]
            for k, row in enumerate(labels.sum(axis=0)):
                sums[k] += np.bincount(owner[start:start + 4096], row, len(texts))
        return (sums / np.maximum(sums.sum(axis=0), 1e-9)).T


def text_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in spans filled up with zeros, and the text of each span."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // SPAN_BYTES)
    spans = np.zeros(int(counts.sum()) * SPAN_BYTES, np.uint8)
    spans[ragged((np.cumsum(counts) - counts) * SPAN_BYTES, sizes)] = data
    return spans.reshape(-1, SPAN_BYTES), np.repeat(np.arange(len(sizes)), counts)


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  sample_texts: int = SAMPLE_TEXTS) -> LanguageNet:
    """Train a network on at most ``sample_texts`` labelled texts per language.

    The sample is drawn by a hash of the text, so a rerun draws the same one.
    Rows whose text or language is null or empty are left out.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    rows = rows.where("text != '' and language != ''")
    counts = {r.language: r.n for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageNet([UNDETERMINED])
    languages = sorted(counts)
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, 0.9 * sample_texts / counts[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    place = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)).cast("int")
    sample = (rows.where(draw < shares[F.col("language")])
              .select("language", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
              .limit(sample_texts * len(languages)).toArrow())
    net = LanguageNet(languages)
    spans, owner = text_spans(sample.column("text").combine_chunks())
    if len(spans):
        number = {name: i for i, name in enumerate(languages)}
        target = np.array([number[x] for x in sample.column("language").to_pylist()])[owner]
        # Rare languages count as much as frequent ones.
        rng = np.random.default_rng(5)
        groups = [np.flatnonzero(target == i) for i in np.unique(target)]
        rows = np.concatenate([rng.choice(g, max(map(len, groups))) for g in groups])
        net.train(spans[rows], target[rows])
    return net


def label_languages(docs: DataFrame, net: LanguageNet, text: str = "text", label: str = "lang_pred",
                    score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its probability.

    Texts that are null or hold no letter get ``und`` and 0. Columns of these
    two names are replaced; all others and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    value = F.when(F.col(text).cast("string").rlike(r"\p{L}"), F.col(text).cast("string"))
    rows = docs.drop(label, score).withColumn(label, value)
    schema = StructType([*rows.schema.fields[:-1], StructField(label, StringType(), True), StructField(score, DoubleType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in text_slices(batches, label):
            texts = batch.column(label)
            shares = net.predict(texts)
            best = shares.argmax(axis=1)
            known = np.asarray(texts.is_valid())
            names = [net.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(np.where(known, shares.max(axis=1), 0.0))],
                [*batch.schema.names, score])
    return rows.mapInArrow(run, schema)
