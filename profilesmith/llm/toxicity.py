"""Toxic documents, found by words that resemble known insults letter by letter."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import labelled_sample, small_batches

LETTERS = 40
# Subsequences of three characters count within this many characters, less for every gap.
SPAN, DECAY = 7, 0.6
SPACED_OUT = re.compile(r"(?<!\S)\w(?:\s+\w){3,}(?!\S)")
MARKS = re.compile(r"[\W_]+")
GRAM = 5
# Two documents are copies if this many of their SKETCH words with the smallest hashes agree.
SKETCH, COPIED = 16, 12
# Surprise that settles whether most documents with a letter run are toxic, and whether a word with
# a telling run is an insult although clean documents have it.
DOUBT = 3.0
# Words whose scores a worker keeps; beyond that it starts afresh.
KNOWN_WORDS = 400_000
LONGEST_SAMPLE = 20_000
# Letters whose subsequences are held at once.
LETTERS_AT_ONCE = 100_000
# Examples with an inserted letter that each insult adds to the training words.
INSERTIONS = 4


def words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, with spaced-out ones put together."""
    low = (text or "").lower()
    return {*low.split(), *("".join(m[0].split()) for m in SPACED_OUT.finditer(low))}


def by_length(items: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time, as their places in ``items`` and rows of letter codes.

    Marks inside a word are left out. Codes 0 to 25 are a to z; other
    characters share the codes from 26 on.
    """
    groups: dict[int, tuple[list[int], list[str]]] = defaultdict(lambda: ([], []))
    for i, word in enumerate(items):
        bare = MARKS.sub("", word)
        if len(bare) >= 3:
            groups[len(bare)][0].append(i)
            groups[len(bare)][1].append(bare)
    for length, (places, bare) in groups.items():
        points = np.frombuffer("".join(bare).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.int64)
        small = (points >= 97) & (points <= 122)
        yield np.array(places), np.where(small, points - 97, 26 + points % (LETTERS - 26))


def subsequences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gapped subsequences of words of one length, and weights that give each word norm 1."""
    length = codes.shape[1]
    found, weights = [], []
    for last in range(2, min(SPAN, length)):
        for middle in range(1, last):
            a, b, c = codes[:, : length - last], codes[:, middle : length - last + middle], codes[:, last:]
            found.append((a * LETTERS + b) * LETTERS + c)
            weights.append(np.full(length - last, DECAY ** (last - 2)))
    keys, weight = np.concatenate(found, 1), np.concatenate(weights)
    # A subsequence that occurs twice counts as one with the weights added.
    order = np.argsort(keys, 1)
    ranked, value = np.take_along_axis(keys, order, 1), weight[order]
    new = np.ones(ranked.shape, bool)
    new[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
    sums = np.add.reduceat(value.ravel(), np.flatnonzero(new))
    norms = np.sqrt(np.bincount(np.nonzero(new)[0], sums**2, len(keys)))
    return keys, weight / norms[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear function of a word's subsequences, and the curve from a text's highest value to its score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, items: list[str]) -> np.ndarray:
        out = np.full(len(items), self.bias)
        for places, codes in by_length(items):
            rows = max(1, LETTERS_AT_ONCE // codes.shape[1])
            for at in range(0, len(places), rows):
                keys, values = subsequences(codes[at : at + rows])
                out[places[at : at + rows]] += (self.weights[keys] * values).sum(1)
        return out

    def highest(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """The largest margin of a word of each text; the bias for a text without words."""
        out = []
        for at in range(0, len(texts), 500):
            own = [words(t) for t in texts[at : at + 500]]
            new = list(set().union(*own) - known.keys())
            if len(known) + len(new) > KNOWN_WORDS:
                known.clear()
                new = list(set().union(*own))
            known.update(zip(new, self.margins(new).tolist()))
            out += [max(map(known.__getitem__, w), default=self.bias) for w in own]
        return np.array(out)

    def scores(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts, known) + self.offset, -30, 30)))


def fit_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps on the active rows."""
    x1 = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x1.shape[1])
    ridge[-1, -1] = 1e-6
    w, active = np.zeros(x1.shape[1]), None
    for _ in range(50):
        now = y * (x1 @ w) < 1
        if active is not None and (now == active).all():
            break
        active = now
        rows = x1[active] * (cost * weight[active])[:, None]
        w = np.linalg.solve(ridge + rows.T @ x1[active], rows.T @ y[active])
    return w[:-1], float(w[-1])


def different(items: list[str], n: int) -> list[str]:
    """Up to ``n`` words, each the one least explained by those before it (pivoted Cholesky)."""
    rows = [(i, k, v) for places, codes in by_length(items) for i, k, v in zip(places, *subsequences(codes))]
    left, factors, chosen = np.zeros(len(items)), [], []
    left[[i for i, _, _ in rows]] = 1.0
    own = {i: (k, v) for i, k, v in rows}
    while len(chosen) < n and left.max(initial=0) > 0.05:
        pivot = int(left.argmax())
        dense = np.zeros(LETTERS**3)
        np.add.at(dense, *own[pivot])
        column = np.array([dense[own[i][0]] @ own[i][1] if i in own else 0.0 for i in range(len(items))])
        column = (column - sum((f * f[pivot] for f in factors), np.zeros(len(items)))) / np.sqrt(left[pivot])
        factors.append(column)
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
        chosen.append(items[pivot])
    return chosen


def with_inserted(word: str, rng: np.random.Generator) -> str:
    """``word`` with a letter inserted at a random place inside it."""
    at = int(rng.integers(1, max(2, len(word))))
    return word[:at] + chr(97 + int(rng.integers(26))) + word[at:]


def fit_words(toxic: list[str], clean: list[str], landmarks: int, seed: int = 0) -> ToxicityModel:
    """Separate insults from other words by the string kernel, approximated on ``landmarks`` words.

    Nyström features project a word on the span of the landmarks: half of them
    insults as different from each other as can be, half clean words. Insults
    also occur with inserted letters, as writers evade filters that way. The
    most insult-like clean words are added in three rounds.
    """
    rng = np.random.default_rng(seed)
    pick = lambda items, n: [items[i] for i in rng.permutation(len(items))[:n]]
    toxic = toxic + [with_inserted(word, rng) for word in toxic for _ in range(INSERTIONS)]
    marks = different(toxic, landmarks // 2) + pick(clean, landmarks // 2)
    table = np.zeros((len(marks), LETTERS**3), np.float32)
    for places, codes in by_length(marks):
        keys, values = subsequences(codes)
        np.add.at(table, (places[:, None], keys), values)
    size, vectors = np.linalg.eigh(table @ table.T)
    good = size > 1e-4 * size.max()
    root = vectors[:, good] / np.sqrt(size[good])

    def features(items: list[str]) -> np.ndarray:
        kernel = np.zeros((len(items), len(marks)))
        for places, codes in by_length(items):
            keys, values = subsequences(codes)
            for row, k, v in zip(places, keys, values):
                kernel[row] = table[:, k] @ v
        return kernel @ root

    negative, positive = pick(clean, 3000), features(toxic)
    for _ in range(3):
        x = np.concatenate([positive, features(negative)])
        y = np.concatenate([np.ones(len(toxic)), -np.ones(len(negative))])
        w, bias = fit_hinge(x, y, np.where(y > 0, len(y) / (2 * len(toxic)), len(y) / (2 * len(negative))), cost=10.0)
        model = ToxicityModel((root @ w) @ table, bias)
        hardest = np.argsort(-model.margins(clean))[:1000]
        negative = list(dict.fromkeys(negative + [clean[i] for i in hardest]))
    return model


def grams(word: str) -> set[str]:
    """Runs of five characters of a word with its ends marked."""
    bare = f"^{MARKS.sub('', word)}$"
    return {bare[i : i + GRAM] for i in range(max(1, len(bare) - GRAM + 1))}


def surprise(toxic: int, clean: int, share: float) -> float:
    """How unlikely it is that so many documents of one property are toxic by chance (log scale)."""
    n, p = toxic + clean, toxic / (toxic + clean)
    return n * (p * log(p / share) + ((1 - p) * log((1 - p) / (1 - share)) if p < 1 else 0)) if p > share else 0.0


def is_telling(toxic: int, clean: int, share: float, needed: float) -> bool:
    """Whether toxic documents have a property more often than by chance, and are most of those that have it."""
    return surprise(toxic, clean, share) > needed and surprise(toxic, clean, max(0.5, share)) > DOUBT


def without_copies(texts: list[set[str]]) -> list[int]:
    """The places of texts (as sets of words) that are no copies of ones before them, also with some words changed.

    Texts of fewer than ``SKETCH`` words are copies only if their words are all the same.
    """
    kept, holders, short = [], defaultdict(list), set()
    for i, own in enumerate(texts):
        if len(own) < SKETCH:
            if (key := frozenset(own)) not in short:
                short.add(key)
                kept.append(i)
            continue
        sketch = sorted(crc32(w.encode()) for w in own)[:SKETCH]
        if max(Counter(j for h in sketch for j in holders[h]).values(), default=0) < COPIED:
            kept.append(i)
            for h in sketch:
                holders[h].append(i)
    return kept


def telling_grams(rows: list[tuple[str, int]]) -> set[str]:
    """Letter runs that more toxic documents have than chance explains, given the clean ones that have them.

    A few clean documents with a run, such as quotations or wrong labels, do
    not clear it. Copies of a toxic document are no further evidence; otherwise
    all their words would look telling. Of the runs found, the most surprising
    one is taken first and settles the words that contain it, so endings that
    merely go with a telling stem are not taken.
    """
    texts = dict(rows)
    share = min(0.999, max(1e-3, sum(map(bool, texts.values())) / max(1, len(texts))))
    toxic = [words(t) for t, y in texts.items() if y]
    toxic = [toxic[i] for i in without_copies(toxic)]
    of_word = {w: grams(w) for own in toxic for w in own}
    runs_of = lambda own: set().union(*(of_word.get(w) or grams(w) for w in own))
    clean = Counter(g for t, y in texts.items() if not y for g in runs_of(words(t)))
    having = Counter(g for own in toxic for g in runs_of(own))
    needed = log(max(2, len(having))) + 1
    telling = {g for g, n in having.items() if is_telling(n, clean[g], share, needed)}

    # Documents of each word with a telling run; a run counts while its words are not settled by another.
    holders = defaultdict(set)
    for i, own in enumerate(toxic):
        for w in own:
            if of_word[w] & telling:
                holders[w].add(i)
    chosen: set[str] = set()
    while holders:
        documents = defaultdict(set)
        for w, own in holders.items():
            for g in of_word[w] & telling:
                documents[g] |= own
        best = max(documents, key=lambda g: (surprise(len(documents[g]), clean[g], share), len(documents[g]), g))
        if not is_telling(len(documents[best]), clean[best], share, needed):
            break
        chosen.add(best)
        holders = {w: own for w, own in holders.items() if best not in of_word[w]}
    return chosen


def sorted_words(rows: list[tuple[str, int]], telling: set[str]) -> tuple[list[str], list[str]]:
    """Insults and clean words of labelled texts.

    A word with a telling run is an insult if no clean document has it, or if
    its toxic documents outweigh the clean ones that quote it or are labelled
    wrongly. If a single clean document has it and they do not, it is neither.
    """
    texts = dict(rows)
    toxic, clean = (Counter(w for t, y in texts.items() if bool(y) == kind for w in words(t)) for kind in (True, False))
    share = min(0.999, max(1e-3, sum(map(bool, texts.values())) / max(1, len(texts))))
    suspects = {w for w in toxic.keys() | clean.keys() if grams(w) & telling}
    insults = {w for w in suspects if toxic[w] and (not clean[w] or surprise(toxic[w], clean[w], share) > DOUBT)}
    return sorted(insults), sorted(w for w in clean if w not in suspects or w not in insults and clean[w] > 1)


def train(docs: DataFrame, labels: DataFrame, most_per_class: int = 2000, landmarks: int = 160) -> ToxicityModel:
    """Learn from labelled documents (``labels``: ``doc_id, toxic``).

    At most ``most_per_class`` documents of each class and of up to
    ``LONGEST_SAMPLE`` characters are used, chosen by a hash of their ids.
    Insults are the words with letter runs typical of toxic documents; the other
    words of clean documents are their counterpart. Without such words every
    text scores below one half.
    """
    rows, _ = labelled_sample(docs, labels, "toxic", most_per_class, LONGEST_SAMPLE)
    return learn(rows, landmarks)


def learn(rows: list[tuple[str, int]], landmarks: int = 160) -> ToxicityModel:
    """The model of labelled texts (1: toxic)."""
    insults, clean = sorted_words(rows, telling_grams(rows))
    if not insults or not clean:
        return ToxicityModel(np.zeros(LETTERS**3), -1.0)
    return calibrated(fit_words(insults, clean, landmarks), rows)


def calibrated(model: ToxicityModel, rows: list[tuple[str, int]]) -> ToxicityModel:
    """Fit the logistic curve from a text's highest margin to the share of toxic texts."""
    x, y = model.highest([t for t, _ in rows], {}), np.array([y for _, y in rows], float)
    x1, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        w += np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + 1e-2 * np.eye(2), x1.T @ (y - p) - 1e-2 * w)
    return replace(model, slope=float(w[0]), offset=float(w[1]))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document: the score of its most insult-like word, 0 to 1.

    NULL and empty texts get the score of a text without insults.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in small_batches(batches, 1):
            scores = shared.value.scores(batch.column(1).to_pylist(), known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns; NULL texts stay."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in small_batches(batches, at):
            yield batch.filter(pa.array(shared.value.scores(batch.column(at).to_pylist(), known) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
