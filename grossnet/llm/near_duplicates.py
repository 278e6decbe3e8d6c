"""Near-duplicate documents by SuperMinHash signatures and exact confirmation.

A document is its set of distinct word shingles.  Documents with equal sets
fall into one class at once.  Each class gets a SuperMinHash signature: every
shingle ranks all slots by a permutation of its own, and a slot keeps the
lowest rank it is given, so ranks within a shingle are correlated and
estimates vary less than with independent hashes.  Ranks are dealt one at a
time and a document stops once no slot can improve.  Bands of the signature
propose pairs, the full sets confirm them, and union-find groups the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.components import connected, staged
from grossnet.llm.words import combine, mix, row_slices, split_words, whole_runs

# A pair of similarity 0.8 shares no band with probability below 4 in a million.
BANDS, ROWS = 32, 5
SLOTS = 163  # a prime of at least BANDS * ROWS, so that steps visit every slot
MEMBERS_PER_TASK_GROUP = 256
PIVOTS = 4
BLOCK, BLOCK_SHINGLES = 1024, 250_000  # documents of a large bucket, and their shingles, that are compared with as many others at once
COLUMNS = 1024  # shingles counted at once there


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, lower: bool = True
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` per cent of their union.  ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks that document.  A
    text with fewer words is one shingle; a null text or one without words
    has none and is linked with nothing.  Repeated rows are copies of each
    other; a row without an id is kept and belongs to no component.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(
        texts.mapInArrow(partial(_sign, words=words, lower=lower), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")
    )
    classes = staged(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    groups = _group_classes(classes, texts, words, percent, lower)
    members = staged(classes.join(groups, F.col("rep") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("root", "rep").alias("component")))
    return signed.join(members, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _group_classes(classes: DataFrame, texts: DataFrame, words: int, percent: int, lower: bool) -> DataFrame:
    """Components of the classes, as (node, root) for every linked class.

    Comparing all pairs of a band's bucket is never needed, because documents
    already in one component need no further link.  The first pass compares
    each bucket with its smallest member, the second with up to ``PIVOTS``
    more.  The last compares what is still apart, so that no link between
    components is lost: small buckets pair by pair, large ones block against
    block, which sends each document once per block and returns links only.
    """
    rows = classes.select("rep", "size", F.explode("bands").alias("band"))
    buckets = staged(rows.groupBy("band").agg(F.min(F.struct("rep", "size")).alias("pivot"), F.count("*").alias("n")).where("n > 1"))
    rows = staged(rows.join(buckets.select("band"), "band"))
    texts = staged(texts.join(rows.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"]))
    alike = F.expr(f"100 * least(size, pivot.size) >= {percent} * greatest(size, pivot.size)")
    pairs = rows.join(buckets, "band").where(alike).select(F.col("pivot.rep").alias("a"), F.col("rep").alias("b"))
    links = _confirmed(pairs, texts, words, percent, lower)
    groups = connected(links)
    apart = _still_apart(rows, groups)
    pivot = F.struct("rep", "size", "label").alias("pivot")
    unlike = alike & F.expr("label != pivot.label")
    ordered = [F.least("rep", "pivot.rep").alias("a"), F.greatest("rep", "pivot.rep").alias("b")]
    chosen = apart.groupBy("band", F.pmod(F.xxhash64("rep"), F.lit(PIVOTS))).agg(F.min(pivot).alias("pivot")).select("band", "pivot")
    links = links.union(_confirmed(apart.join(chosen, "band").where(unlike).select(*ordered), texts, words, percent, lower))
    apart = _still_apart(rows, connected(links))
    small = apart.where(f"n <= {2 * PIVOTS}")
    pairs = small.join(small.select("band", pivot), "band").where(unlike & F.expr("rep < pivot.rep")).select(*ordered)
    links = links.union(_confirmed(pairs, texts, words, percent, lower)).union(_linked_in_blocks(apart.where(f"n > {2 * PIVOTS}"), texts, words, percent, lower))
    return connected(links)


def _still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several components: (band, rep, size, label, n, shingles)."""
    labelled = rows.join(groups, rows["rep"] == groups["node"], "left").select("band", "rep", "size", F.coalesce("root", "rep").alias("label"))
    buckets = labelled.groupBy("band").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.min("label").alias("low"), F.max("label").alias("high"))
    return staged(labelled.join(buckets.where("n > 2 AND low != high").select("band", "n", "shingles"), "band"))


def _linked_in_blocks(apart: DataFrame, texts: DataFrame, words: int, percent: int, lower: bool) -> DataFrame:
    """Links between members of a bucket with different labels: (a, b)."""
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    dealt = apart.select("band", "rep", "label", F.pmod(F.xxhash64("rep"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    cells = dealt.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "label", F.col("rep").alias("doc_id"))
    grouped = cells.join(texts, "doc_id").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return staged(grouped.mapInArrow(partial(_compare_blocks, words=words, percent=percent, lower=lower), "a long, b long").distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int, lower: bool) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough.

    Rows travel grouped by ``a``; the members of a large group are dealt over
    several parts, each of which gets its own copy of a's text.
    """
    pairs = staged(pairs.where("a != b").distinct())
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_GROUP).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    roles = dealt.select("a", "part", F.col("a").alias("doc_id"), F.lit(0).alias("member")).distinct()
    roles = roles.union(dealt.select("a", "part", F.col("b").alias("doc_id"), F.lit(1).alias("member")))
    grouped = roles.join(texts, "doc_id").repartition("a", "part").sortWithinPartitions("a", "part", "member")
    return staged(grouped.mapInArrow(partial(_compare, words=words, percent=percent, lower=lower), "a long, b long"))


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int, lower: bool) -> Iterator[pa.RecordBatch]:
    group, own = None, None
    for batch in row_slices(batches):
        a, doc = batch.column("a").to_pylist(), batch.column("doc_id").to_pylist()
        part, member = batch.column("part").to_pylist(), batch.column("member").to_pylist()
        found = []
        for row, shingles in enumerate(shingle_sets(batch.column("text"), words, lower)):
            if not member[row]:
                group, own = (a[row], part[row]), shingles
            elif group == (a[row], part[row]):
                common = len(np.intersect1d(own, shingles, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(shingles) - common):
                    found.append((a[row], doc[row]))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _compare_blocks(batches: Iterator[pa.RecordBatch], words: int, percent: int, lower: bool) -> Iterator[pa.RecordBatch]:
    cell, members = None, []
    for batch in row_slices(batches):
        rows = zip(*(batch.column(name).to_pylist() for name in ("band", "low", "high", "block", "label", "doc_id")), strict=True)
        for (*key, block, label, doc), shingles in zip(rows, shingle_sets(batch.column("text"), words, lower), strict=True):
            if key != cell:
                yield _links_of_cell(cell, members, percent)
                cell, members = key, []
            members.append((block, label, doc, shingles))
    yield _links_of_cell(cell, members, percent)


def _links_of_cell(cell: list | None, members: list[tuple], percent: int) -> pa.RecordBatch:
    """Links between the two blocks of a cell, or within its only block."""
    links = np.zeros((2, 0), dtype=np.int64)
    if members:
        block, label, doc = (np.array([m[i] for m in members]) for i in range(3))
        # What lies in the most frequent component needs no link to itself.
        kinds, counts = np.unique(label, return_counts=True)
        common = label == kinds[np.argmax(counts)]
        first = np.flatnonzero(~common)
        sizes = np.array([len(m[3]) for m in members])
        shared = common_shingles([m[3] for m in members], first)
        linked = 100 * shared >= percent * (sizes[first][:, None] + sizes - shared)
        linked &= label[first][:, None] != label
        if cell[1] != cell[2]:
            linked &= block[first][:, None] != block
        a, b = np.nonzero(linked)
        links = np.stack([np.minimum(doc[first[a]], doc[b]), np.maximum(doc[first[a]], doc[b])])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])


def common_shingles(sets: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Shingles that each set in ``first`` has in common with every set."""
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(holders > 1) - 1
    kept = holders[column] > 1
    doc, column = doc[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    total = np.zeros((len(first), len(sets)), dtype=np.float32)
    for low in range(0, int(number[-1]) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[doc[part], column[part] - low] = 1
        total += held[first] @ held.T
    return total.astype(np.int64)


def shingle_sets(texts: pa.Array, n: int, lower: bool) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = split_words(texts, lower)
    at = whole_runs(words, n)
    runs = combine(words.hashes, n)[at]
    cuts = np.searchsorted(at, words.bounds)
    sets = []
    for row, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if low < high:
            sets.append(np.unique(runs[low:high]))
        else:
            own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            sets.append(combine(own, len(own)) if len(own) else own)
    return sets


def _sign(batches: Iterator[pa.RecordBatch], words: int, lower: bool) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        sets = shingle_sets(batch.column("text"), words, lower)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
        filled = np.flatnonzero(sizes)
        cuts = np.cumsum(sizes[filled]) - sizes[filled]
        digests = np.zeros((2, len(sets)), dtype=np.uint64)
        for k in range(2 if len(filled) else 0):  # sums do not depend on the order of a set
            digests[k, filled] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), cuts)
        bands = np.zeros((len(sets), BANDS), dtype=np.int64)
        bands[filled] = band_keys(super_minhash(shingles, np.repeat(np.arange(len(filled)), sizes[filled]), len(filled)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes),
                pa.array(digests[0].view(np.int64)),
                pa.array(digests[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def super_minhash(elements: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """SuperMinHash signature of each document's elements: (n_docs, SLOTS)."""
    signature = np.full((n_docs, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = signature.reshape(-1)
    start = (elements % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(elements + np.uint64(7)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        # The rank fills the top byte, a fresh hash of the element the rest.
        value = (np.uint64(rank) << np.uint64(56)) | (mix(elements + np.uint64(1000 + rank)) >> np.uint64(8))
        np.minimum.at(flat, doc * SLOTS + (start + rank * step) % SLOTS, value)
        open_docs = signature.max(axis=1, initial=0) >> np.uint64(56) > rank
        if not open_docs.any():
            break
        more = open_docs[doc]
        if not more.all():
            elements, doc, start, step = elements[more], doc[more], start[more], step[more]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal rows of the same band."""
    keys = np.empty((len(signature), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        total = np.full(len(signature), band + 1, dtype=np.uint64)
        for slot in range(band * ROWS, band * ROWS + ROWS):
            total = mix(total + signature[:, slot])
        keys[:, band] = total
    return keys.view(np.int64)
