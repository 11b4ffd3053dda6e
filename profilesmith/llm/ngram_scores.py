"""How well the rest of a corpus predicts each document, by stupid backoff over n-gram counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that is counted and scored together, in bytes.
BLOCK_BYTES = 24_000_000
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # any odd number


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in ascending order, and the place of every key among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ranked[new], places


class Block:
    """The words of some documents, and the distinct words and word pairs among them.

    ``word`` and ``document`` number every word's text and document, ``pair`` the
    pair it forms with the word before it; ``first`` marks words without one.
    """

    def __init__(self, rows: pa.Table):
        numbers: dict[bytes, int] = {}
        documents: dict[int | None, int] = {}
        found, owner = [np.empty(0, np.int64)], []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            words = (text.as_py() or "").lower().encode().split()
            found.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            owner.append(documents.setdefault(doc_id.as_py(), len(documents)))
        lengths = np.array([len(words) for words in found[1:]], np.int64)
        self.doc_ids = list(documents)
        self.word = np.concatenate(found)
        self.document = np.repeat(np.array(owner, np.int64), lengths)
        self.first = np.zeros(len(self.word), bool)
        self.first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True

        before, size = np.roll(self.word, 1), max(1, len(numbers))
        pairs, places = numbered((before * size + self.word)[~self.first])
        self.pair = np.zeros(len(self.word), np.int64)
        self.pair[~self.first] = places
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        # One table of n-grams: the words, the pairs, and the empty n-gram that every word has.
        grams = np.concatenate([hashes, hashes[pairs // size] * PAIR_FACTOR + hashes[pairs % size], np.zeros(1, np.uint64)])
        self.counts = np.concatenate([
            np.bincount(self.word, minlength=len(numbers)), np.bincount(places, minlength=len(pairs)), [len(self.word)]
        ])
        self.n_words, self.order = len(numbers), np.argsort(grams)
        self.grams = grams[self.order]

    def own(self, items: np.ndarray) -> np.ndarray:
        """For every word, how often its entry of ``items`` occurs in its document."""
        _, places = numbered(self.document * (items.max(initial=0) + 1) + items)
        return np.bincount(places)[places]

    def scores(self, elsewhere: np.ndarray, backoff: float) -> np.ndarray:
        """The log score of every word, given the counts that other blocks have of ``grams``."""
        totals = self.counts.copy()
        totals[self.order] += elsewhere
        others = totals[self.word] - self.own(self.word)
        before = np.roll(others, 1)
        # First words have no pair; the empty n-gram, last in the table, stands in for it.
        pair = np.where(self.first, len(totals) - 1 - self.n_words, self.pair)
        seen = totals[self.n_words + pair] - self.own(pair)
        known = ~self.first & (seen > 0) & (before > 0)
        share = backoff * np.maximum(others, 1) / max(1, totals[-1])
        return np.log(np.where(known, seen / np.maximum(before, 1), share))


def backoff_scores(docs: DataFrame, backoff: float = 0.4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every document.

    A word scores its count after the word before it over that word's count, or
    ``backoff`` times its share of all words if the pair is unknown. Counts are
    those of the other documents, so no text vouches for itself; a word that no
    other document has counts as seen once. Documents without words have
    ``n_words`` 0 and NULL scores; rows that repeat an id are one document, also
    those without an id. Words are compared in lower case, by 64-bit hashes.

    Documents are dealt to blocks of about ``block_bytes``. Each block sends its
    distinct n-grams with their counts to count tables partitioned by hash, gets
    back the counts of all other blocks, joins them to its words and sums the
    scores per document. A frequent n-gram thus travels once for each block.
    """
    text = F.col("text").cast("string")
    blocks = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes
    bounds = np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64)
    rows = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    )

    def count(key: tuple[pa.Scalar], block_rows: pa.Table) -> pa.Table:
        block = Block(block_rows)
        cuts = np.concatenate([[0], np.searchsorted(block.grams, bounds), [len(block.grams)]])
        part = np.flatnonzero(np.diff(cuts))
        cuts = pa.array(np.append(cuts[part], cuts[-1]), pa.int32())
        return pa.table({
            "block": pa.array(np.full(len(part), key[0].as_py())),
            "part": pa.array(part),
            "grams": pa.ListArray.from_arrays(cuts, block.grams.view(np.int64)),
            "counts": pa.ListArray.from_arrays(cuts, block.counts[block.order].astype(np.int32)),
        })

    def add_up(tables: pa.Table) -> pa.Table:
        tables = tables.combine_chunks()
        grams, counts = tables["grams"].combine_chunks(), tables["counts"].combine_chunks()
        own = counts.flatten().to_numpy()
        _, places = numbered(grams.flatten().to_numpy())
        elsewhere = np.bincount(places, own).astype(np.int64)[places] - own
        cuts = np.concatenate([[0], np.cumsum(grams.value_lengths().to_numpy())]).astype(np.int32)
        return pa.table({
            "block": tables["block"], "part": tables["part"], "elsewhere": pa.ListArray.from_arrays(cuts, elsewhere)
        })

    def score(block_rows: pa.Table, counted: pa.Table) -> pa.Table:
        block = Block(block_rows)
        elsewhere = counted.sort_by("part")["elsewhere"].combine_chunks().flatten().to_numpy()
        n = np.bincount(block.document, minlength=len(block.doc_ids))
        total = np.bincount(block.document, block.scores(elsewhere, backoff), len(block.doc_ids))
        mean = total / np.maximum(n, 1)
        return pa.table({
            "doc_id": pa.array(block.doc_ids, pa.int64()), "n_words": pa.array(n, pa.int64()),
            "log_score": pa.array(total, pa.float64(), mask=n == 0), "mean_log_score": pa.array(mean, pa.float64(), mask=n == 0),
        })

    counts = rows.groupBy("block").applyInArrow(count, "block long, part long, grams array<long>, counts array<int>")
    elsewhere = counts.groupBy("part").applyInArrow(add_up, "block long, part long, elsewhere array<long>")
    return rows.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double"
    )
