"""Text quality learnt from labelled documents, by attention over their passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import labelled_sample

# Bytes of a passage at most, and passages encoded at once.
PASSAGE, AT_ONCE = 512, 2048
# A passage is encoded by how often runs of three bytes occur: half of the entries
# count the bytes themselves (hashed), the other half only their kinds. One more entry
# counts words that repeat the word before.
HALF = 512
WIDTH = 2 * HALF + 1
HIDDEN, ATTENTION = 24, 12
# Documents in one step of learning.
TOGETHER = 256
LONGEST_SAMPLE = 20_000


def byte_kinds() -> np.ndarray:
    """One of eight kinds for each byte of UTF-8."""
    kinds = np.zeros(256, np.int64)  # control characters
    kinds[list(b" \t")], kinds[list(b"\n\r")] = 1, 2
    kinds[97:123], kinds[65:91], kinds[48:58] = 3, 4, 5
    kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = 6
    kinds[128:] = 7
    return kinds


KINDS = byte_kinds()


def passages(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into equal passages: first passage of each text, and the start and end of every passage."""
    sizes = ends - starts
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) - first[text]
    return first, starts[text] + sizes[text] * at // counts[text], starts[text] + sizes[text] * (at + 1) // counts[text]


def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Neighbouring passages of ``data`` as rows of square roots of shares; only their own bytes count."""
    own = np.concatenate([data[starts[0] : ends[-1]], np.zeros(2, np.uint8)])
    kind, byte = KINDS[own], own.astype(np.uint32)
    shape = (kind[:-2] * 8 + kind[1:-1]) * 8 + kind[2:]
    mixed = (byte[:-2] * np.uint32(0x9E3779B1)) ^ (byte[1:-1] * np.uint32(0x85EBCA77)) ^ (byte[2:] * np.uint32(0xC2B2AE3D))
    letters = HALF + ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(23)).astype(np.int64)
    cuts = ends - starts[0]
    for back in (1, 2):  # runs that reach into the next passage
        over = cuts[cuts >= back] - back
        shape[over], letters[over] = 0, HALF
    row = np.repeat(np.arange(len(starts)), ends - starts)
    counts = sum(np.bincount(row * WIDTH + entry, minlength=len(starts) * WIDTH) for entry in (shape, letters))
    counts = counts.reshape(len(starts), WIDTH) / np.maximum(ends - starts, 1)[:, None]
    counts[:, -1] = repeated_words(kind[:-2], mixed, row, len(starts))
    return np.sqrt(counts).astype(np.float32)


def repeated_words(kind: np.ndarray, mixed: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """The share of words of each of ``n`` passages that equal the word before, by a hash of their letters."""
    inside = (kind != 1) & (kind != 2)
    begins = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1] | (row[1:] != row[:-1])]))
    if not len(begins):
        return np.zeros(n)
    # Runs that reach past a word's end depend on what follows it.
    whole = inside & np.append(inside[1:], False) & np.append(inside[2:], [False, False])[: len(inside)]
    total = np.add.reduceat(np.where(whole, mixed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 0), begins)
    length = np.add.reduceat(inside.astype(np.int64), begins)
    own = row[begins]
    again = (total[1:] == total[:-1]) & (length[1:] == length[:-1]) & (length[1:] > 2) & (own[1:] == own[:-1])
    return np.bincount(own[1:][again], minlength=n) / np.maximum(np.bincount(own, minlength=n), 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Gated attention over passages: ``weights`` holds the layers by name."""

    weights: dict[str, np.ndarray]

    def read(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Hidden representation and attention (before it is shared out) of encoded passages."""
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(hidden @ w["content"]), sigmoid(hidden @ w["gate"])
        return {"hidden": hidden, "content": content, "gate": gate, "attention": (content * gate) @ w["attend"]}

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Scores of whole texts (without NULLs), 0 to 1; memory is bounded by ``AT_ONCE`` passages and the texts."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first, starts, ends = passages(offsets[:-1], offsets[1:])
        parts = []
        for at in range(0, len(starts), AT_ONCE):
            seen = self.read(encode(data, starts[at : at + AT_ONCE], ends[at : at + AT_ONCE]))
            parts.append(np.stack([seen["attention"], seen["hidden"] @ self.weights["judge"]]))
        attention, value = np.concatenate(parts, 1)
        share = np.exp(attention - np.repeat(np.maximum.reduceat(attention, first), np.diff([*first, len(starts)])))
        return sigmoid(np.add.reduceat(share * value, first) / np.add.reduceat(share, first) + self.weights["offset"])


def fit(x: np.ndarray, first: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 400, seed: int = 0) -> QualityModel:
    """Learn all layers from the labels of whole documents, by gradient steps (Adam) on ``TOGETHER`` documents each.

    ``first`` is the first passage of each document in ``x``, ``good`` its label.
    Documents should come in random order.
    """
    rng, ends, weight = np.random.default_rng(seed), np.append(first, len(x)), weight / weight.mean()
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {
        "encode": 4 * draw(WIDTH, HIDDEN), "shift": np.zeros(HIDDEN, np.float32), "content": draw(HIDDEN, ATTENTION),
        "gate": draw(HIDDEN, ATTENTION), "attend": draw(ATTENTION), "judge": draw(HIDDEN), "offset": np.zeros(1, np.float32),
    }
    model, mean, square = QualityModel(w), {k: 0.0 for k in w}, {k: 0.0 for k in w}
    for step in range(1, steps + 1):
        begin = (step - 1) * TOGETHER % len(good)
        now = slice(begin, begin + TOGETHER)
        rows = x[ends[now][0] : ends[min(begin + TOGETHER, len(good))]]
        start, counts = first[now] - first[begin], np.diff(ends[begin : begin + TOGETHER + 1])
        s = model.read(rows)
        hidden, content, gate = s["hidden"], s["content"], s["gate"]
        share = np.exp(s["attention"] - s["attention"].max())
        share /= np.repeat(np.add.reduceat(share, start), counts)
        document = np.add.reduceat(share[:, None] * hidden, start)
        wrong = weight[now] * (sigmoid(document @ w["judge"] + w["offset"]) - good[now]) / len(start)
        pull = np.repeat(wrong, counts)[:, None] * w["judge"]
        gain = share * (pull * hidden).sum(1)
        attended = gain - share * np.repeat(np.add.reduceat(gain, start), counts)
        to_content = attended[:, None] * w["attend"] * gate * (1 - content**2)
        to_gate = attended[:, None] * w["attend"] * content * gate * (1 - gate)
        below = (share[:, None] * pull + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - hidden**2)
        slopes = {
            "encode": rows.T @ below, "shift": below.sum(0), "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
            "attend": (content * gate).T @ attended, "judge": document.T @ wrong, "offset": wrong.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k] * (k != "offset")
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * slope, 0.999 * square[k] + 0.001 * slope**2
            w[k] -= (0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, most_per_class: int = 2000) -> QualityModel:
    """Learn from labelled documents (``labels``: ``doc_id, quality``, 1 for good and 0 for poor texts).

    At most ``most_per_class`` documents of each class and of up to
    ``LONGEST_SAMPLE`` characters are used, chosen by a hash of their ids and
    weighted to the classes' true numbers. Labels other than 0 and 1 count as
    missing. With fewer than two classes every text gets the share of good ones.
    """
    rows, weights = labelled_sample(docs, labels, "quality", most_per_class, LONGEST_SAMPLE)
    if len({y for _, y in rows}) < 2:
        share = float(rows[0][1]) if rows else 0.5
        layers = {"encode": (WIDTH, HIDDEN), "shift": HIDDEN, "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "attend": ATTENTION, "judge": HIDDEN}
        return QualityModel({k: np.zeros(size, np.float32) for k, size in layers.items()} | {"offset": np.array([40 * share - 20])})
    rows = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))]
    texts = [t.encode() for t, _ in rows]
    ends = np.cumsum([len(t) for t in texts])
    first, starts, stops = passages(ends - [len(t) for t in texts], ends)
    good = np.array([y for _, y in rows], np.float32)
    data = np.frombuffer(b"".join(texts), np.uint8)
    x = np.concatenate([encode(data, starts[i : i + AT_ONCE], stops[i : i + AT_ONCE]) for i in range(0, len(starts), AT_ONCE)])
    return fit(x, first, good, np.where(good > 0, weights[1], weights[0]).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document, 0 to 1; higher for texts like those labelled good.

    Every passage of the whole text counts, by its attention. NULL counts as
    empty, and all empty texts get one score. Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = shared.value.scores(batch.column(1).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores.astype(float))], ["doc_id", "score"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(score, "doc_id long, score double")
