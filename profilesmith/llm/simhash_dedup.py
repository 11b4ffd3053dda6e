"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import free_name, stored
from profilesmith.operators.identity import component_roots

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16
# Most fingerprints of one probe value that a task compares with each other.
BLOCK = 20_000
# Comparing two fingerprints costs this part of moving one through a shuffle.
PAIR_COST = 0.01


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a whole text as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space. Each
    shingle counts as often as it occurs; a bit is set if more than half of the
    shingles' hashes set it. A text with fewer words than a shingle is one
    shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    data = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    shingles = (data[a : b - 1] for a, b in zip(starts, starts[n:]))
    total, ones = len(words) - n + 1, np.zeros(BITS, np.int64)
    for done in range(0, total, HASHES_AT_ONCE):
        count = min(HASHES_AT_ONCE, total - done)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for _, s in zip(range(count), shingles)), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def joint_bits(prints: DataFrame) -> np.ndarray:
    """How often each two of the 64 bits are set together, over all fingerprints."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n double")
    out = np.zeros(BITS * BITS)
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # 4096 rows for any input
        out[row["cell"]] = row["n"]
    return out.reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of about equal size whose bits go together."""
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = (BITS * (part + 1)) // parts - (BITS * part) // parts
        group = [max(free, key=lambda b: (correlation[b, list(free)].sum(), b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (correlation[b, group].sum(), b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one per part, that add up to ``total``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, extra in part.items():
                option = (cost + extra, [*chosen, threshold])
                if spent + threshold not in after or option < after[spent + threshold]:
                    after[spent + threshold] = option
        best = after
    return best.get(total, (float("inf"), []))


def probe_masks(both: np.ndarray, n: int, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under one of them.

    By the generalised pigeonhole principle, thresholds that add up to
    ``distance - parts + 1`` leave no pair out: two such fingerprints differ by
    at most its threshold in some part (-1 leaves a part out). A threshold of
    ``t`` takes one mask for each choice of ``t`` bits to ignore. The number of
    parts and their thresholds minimise rows to shuffle and pairs to compare;
    the pairs are estimated from how often each bit is set.
    """
    n = max(n, 1)
    share = np.diag(both) / n
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share))) + 1e-9
    correlation = np.abs(both / n - np.outer(share, share)) / spread
    np.fill_diagonal(correlation, 0)
    plans = []
    for parts in range(1, distance + 2):
        groups, costs = group_bits(correlation, parts), []
        for group in groups:
            differing = np.ones(1)  # probability of 0, 1, 2, ... differing bits
            for bit in group:
                q = 2 * share[bit] * (1 - share[bit])
                differing = np.convolve(differing, [1 - q, q])
            costs.append({-1: 0.0} | {
                t: n * comb(len(group), t) + PAIR_COST * n * n / 2 * comb(len(group), t) * differing[: t + 1].sum()
                for t in range(min(distance, len(group)) + 1)
            })
        plans.append((*allocate(costs, distance - parts + 1), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [
        sum(1 << bit for bit in group if bit not in ignored)
        for group, threshold in zip(groups, thresholds) if threshold >= 0
        for ignored in combinations(group, threshold)
    ]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` that connect ``values`` as all such links do, one fewer than values at most."""
    links, label = [], np.arange(len(values))
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= distance) + i + 1
        for j in near[label[near] != label[i]]:
            if label[j] != label[i]:
                links.append((int(values[i]), int(values[j])))
                label[label == label[j]] = label[i]
        if len(links) == len(values) - 1:
            break
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``src, dst`` links between distinct fingerprints that connect all within ``distance`` bits.

    Fingerprints meet by the value they have under a probe mask and are then
    compared in full. A value with more than ``BLOCK`` fingerprints is cut into
    blocks, and each two blocks meet in a task of their own.
    """
    n = prints.count()
    masks = probe_masks(joint_bits(prints), n, distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    probes = F.array(*[
        F.struct(F.lit(i).alias("probe"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(signed)
    ])
    keys = prints.select("fingerprint", F.explode(probes).alias("key")).select("fingerprint", "key.*")
    crowded = keys.groupBy("probe", "value").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        keys.join(crowded, ["probe", "value"], "left")
        .select("fingerprint", "probe", "value", blocks.alias("blocks"))
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("probe", "value", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "fingerprint")
    )
    names = ["probe", "value", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            edges = np.concatenate([[0], cuts, [len(rows)]])
            links = [x for a, b in zip(edges, edges[1:]) if b - a > 1 for x in spanning_links(rows[a:b, 4], distance)]
            src, dst = zip(*links) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

        held = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([held, rows])
            whole = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(1))  # the last value may go on
            cut = whole[-1] + 1 if len(whole) else 0
            if cut:
                yield found(rows[:cut])
            held = rows[cut:]
        yield found(held)

    return dealt.repartition(*names).sortWithinPartitions(*names, "fingerprint").mapInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Every document with its near-duplicate group.

    Columns: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that a chain of fingerprints reaches, each within
    ``distance`` bits of the next. NULL and empty texts share fingerprint 0.
    """
    rows = stored(fingerprints(docs, shingle))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(near_links(prints, distance))
    member = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = member.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows that repeat an id stay or go together.
    """
    kept = near_duplicates(docs, shingle, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias(name := free_name(docs, "kept"))).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
