"""Group near-duplicate texts whose SimHash fingerprints differ in few bits.

Equal fingerprints are merged first, so copies cost one node however many there are.
Links between different fingerprints come from a self-join of binary tries: pairs of
nodes are followed down together, differing bits add up, and a pair is dropped once
they exceed the bound. Spark supplies the tries' upper levels: bits are cut into
``most_bits + 2`` blocks, two of which must agree in any linked pair, so a trie is
built for each choice of two blocks and their value, with those bits on top.

A trie reports links that connect its fingerprints, not every linked pair, and leaves
out node pairs that are already connected; a dense cluster then costs little more than
its size. A trie with very many fingerprints is cut into parts, and each pair of
parts goes to a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.llm.common import free_name, stored
from tenantdns.operators.components import connected_components

SEED = 42
#: Nodes that hold no more pairs than this are compared member by member.
LEAF_PAIRS = 64


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text of no words.

    Letters A to Z are lowered. A bit is set if it is set in over half the shingle hashes.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(w) + 1 for w in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(tokens) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(tokens)) - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 16):
        block = np.array([hashed(joined[a:b], SEED) for a, b in
                          zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)], strict=True)], dtype=">u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return digest(text)


def trie_links(tries: np.ndarray, bits: np.ndarray, part: np.ndarray, own: np.ndarray, most_bits: int,
               depth: int, at_once: int = 1 << 15) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs that connect all fingerprints linked within a trie.

    ``bits`` are distinct and sorted within each trie (``tries`` is its number), whose upper
    ``depth`` bits agree. Where ``own`` is false only fingerprints of different ``part`` are
    compared. Nodes are ranges of the sorted array.
    """
    n = len(bits)
    # How many of the fingerprints before each have bit d set: where a node splits follows from two of these.
    ones = np.zeros((64, n + 1), dtype=np.int32)
    for d in range(depth, 64):
        np.cumsum((bits >> np.uint64(63 - d)) & np.uint64(1), out=ones[d, 1:])
    label, change = np.arange(n), np.arange(n)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    first = np.flatnonzero(np.concatenate(([True], tries[1:] != tries[:-1]))) if n else np.zeros(0, dtype=np.int64)
    last = np.append(first[1:], n) if n else first
    zero = np.zeros(len(first), dtype=np.int64)
    # A pair of nodes: both ranges, the bits that differ so far, and the next bit.
    stack = [np.stack([first, last, first, last, zero, zero + depth])[:, last - first > 1]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > at_once:
            stack += [pairs[:, at_once:], pairs[:, :at_once]]
            continue
        # Ranges of one label throughout, and the same in both nodes, are connected already.
        a, b, c, d, gap, bit = pairs
        joined = (label[a] == label[c]) & (change[a] == change[b - 1]) & (change[c] == change[d - 1])
        pairs = pairs[:, ~joined]
        a, b, c, d, gap, bit = pairs
        small = (b - a) * (d - c) <= LEAF_PAIRS
        x, y = _members(*pairs[:4, small])
        close = np.bitwise_count(bits[x] ^ bits[y]) <= most_bits
        close &= own[x] | (part[x] != part[y])
        if close.any():
            x, y = x[close], y[close]
            keep = _join(label, x, y)
            change = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
            found.append((x[keep], y[keep]))
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        stack += _children(pairs, ones, most_bits)
    return found


def _members(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a member of a to b and one of c to d, each once where the two are the same node."""
    width = d - c
    count = (b - a) * width
    pair = np.repeat(np.arange(len(a)), count)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    x, y = a[pair] + nth // width[pair], c[pair] + nth % width[pair]
    return x[x < y], y[x < y]


def _children(pairs: np.ndarray, ones: np.ndarray, most_bits: int) -> list[np.ndarray]:
    """The pairs one bit further down: those that differ there first on the stack, so equal ones come up first."""
    a, b, c, d, gap, bit = pairs
    mid = b - (ones[bit, b] - ones[bit, a])
    mid2 = d - (ones[bit, d] - ones[bit, c])
    same = a == c
    cross = np.concatenate([np.stack([a, mid, mid2, d, gap + 1, bit + 1]),
                            np.stack([mid, b, c, mid2, gap + 1, bit + 1])[:, ~same]], axis=1)
    equal = np.concatenate([np.stack([a, mid, c, mid2, gap, bit + 1]), np.stack([mid, b, mid2, d, gap, bit + 1])], axis=1)
    cross = cross[:, (cross[1] > cross[0]) & (cross[3] > cross[2]) & (cross[4] <= most_bits)]
    filled = (equal[1] > equal[0]) & (equal[3] > equal[2])
    equal = equal[:, filled & ~((equal[0] == equal[2]) & (equal[1] - equal[0] == 1))]
    return [x for x in (cross, equal) if x.shape[1]]


def _join(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Give linked fingerprints the smallest label among them; marks the links that were needed."""
    needed = np.zeros(len(x), dtype=bool)
    while True:
        p, q = label[x], label[y]
        apart = np.flatnonzero(p != q)
        if not len(apart):
            return needed
        high, low = np.maximum(p, q)[apart], np.minimum(p, q)[apart]
        high, where = np.unique(high, return_index=True)
        needed[apart[where]] = True
        target = np.arange(len(label))
        target[high] = low[where]
        while (target != (onward := target[target])).any():
            target = onward
        label[:] = target[label]


def near_links(fingerprints: DataFrame, most_bits: int = 4, part_size: int = 50_000) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``most_bits`` of each other.

    ``fingerprints`` has one distinct, non-null column ``fingerprint``.
    """
    blocks = most_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    choices = list(combinations(range(blocks), 2))
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << (64 - edges[i + 1]) for i in pair) for pair in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask")) \
        .select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("top"), "fingerprint")
    parts = keyed.groupBy("choice", "top").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts")).where("parts > 1")
    # Few tries are this large; each of their parts meets every other part once.
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    placed = keyed.join(parts, ["choice", "top"], "left").withColumn("part", part) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))) \
        .select("choice", "top", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "part", "fingerprint")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_tries(batches):
            yield from _links_of(rows, choices, masks, most_bits)

    return placed.repartition("choice", "top", "low", "high").sortWithinPartitions("choice", "top", "low", "high") \
        .mapInPandas(join, "a long, b long")


def _whole_tries(batches: Iterator[pd.DataFrame], rows: int = 400_000) -> Iterator[pd.DataFrame]:
    """Sorted rows in tables of about ``rows`` that never cut a trie."""
    keys, held, n = ["choice", "top", "low", "high"], [], 0
    for batch in batches:
        if n >= rows:
            last = held[-1][keys].iloc[-1]
            same = int((batch[keys] == last).all(axis=1).sum())
            held.append(batch.iloc[:same])
            if same < len(batch):
                yield pd.concat(held, ignore_index=True)
                held, n = [batch.iloc[same:]], 0
        else:
            held.append(batch)
        n += len(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _links_of(rows: pd.DataFrame, choices: list, masks: list[int], most_bits: int) -> Iterator[pd.DataFrame]:
    for choice, own in rows.groupby("choice", sort=False):
        tries = own.groupby(["top", "low", "high"], sort=False).ngroup().to_numpy()
        plain = own["fingerprint"].to_numpy().view(np.uint64)
        bits, depth = _blocks_on_top(plain, masks[choice])
        order = np.lexsort((bits, tries))
        low, high = own["low"].to_numpy()[order], own["high"].to_numpy()[order]
        for x, y in trie_links(tries[order], bits[order], own["part"].to_numpy()[order], low == high, most_bits, depth):
            yield pd.DataFrame({"a": plain[order][x].view(np.int64), "b": plain[order][y].view(np.int64)})


def _blocks_on_top(bits: np.ndarray, mask: int) -> tuple[np.ndarray, int]:
    """The bits in a new order, those of the mask first, and how many they are."""
    runs, at = [], 63
    while at >= 0:
        end = at
        while end >= 0 and (mask >> end & 1) == (mask >> at & 1):
            end -= 1
        runs.append((mask >> at & 1, end + 1, at - end))
        at = end
    moved, place = np.zeros_like(bits), 64
    for _, start, width in sorted(runs, key=lambda r: -r[0]):
        place -= width
        moved |= ((bits >> np.uint64(start)) & np.uint64((1 << width) - 1)) << np.uint64(place)
    return moved, mask.bit_count()


def _grouped(documents: DataFrame, key: str, text: str, shingle: int, most_bits: int, bits: str, row: str) -> tuple[DataFrame, DataFrame]:
    """The documents with their fingerprint and a row number, and ``root, first``: each fingerprint's
    group by the key and row of its first document."""
    marked = stored(documents.withColumn(bits, fingerprint(F.col(text), shingle)).withColumn(row, F.monotonically_increasing_id()), "simhash")
    first = F.min(F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col(row).alias("row")))
    nodes = marked.groupBy(F.col(bits).alias("fingerprint")).agg(first.alias("first")).checkpoint()
    found = connected_components(near_links(nodes.select("fingerprint"), most_bits), "a", "b") \
        .withColumnRenamed("node", "fingerprint")
    members = nodes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = members.groupBy("component").agg(F.min("first").alias("first"))
    return marked, members.drop("first").join(firsts, "component").select(F.col("fingerprint").alias("root"), "first")


def with_components(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    most_bits: int = 4) -> DataFrame:
    """``documents`` with ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key reachable.

    Texts link if their fingerprints differ in at most ``most_bits`` bits. Null and empty
    texts share the fingerprint zero and link like any other. A group of null keys alone has
    a null component. Repeated rows stay. The documents are written to the shared folder
    with their fingerprints, so pass only the columns you need. Input columns of the two
    names are replaced.
    """
    documents = documents.drop("fingerprint", "component_id")
    bits, row = free_name(documents, "bits_"), free_name(documents, "row_")
    marked, groups = _grouped(documents, key, text, shingle, most_bits, bits, row)
    return marked.join(groups, marked[bits] == groups["root"]).select(
        *[marked[c] for c in documents.columns], F.lower(F.lpad(F.hex(marked[bits]), 16, "0")).alias("fingerprint"),
        groups["first"]["key"].alias("component_id"))


def one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Of each group of near-duplicates one document: that with the smallest key, null last.

    Groups are those of ``with_components``; of repeated rows one stays.
    """
    bits, row = free_name(documents, "bits_"), free_name(documents, "row_")
    marked, groups = _grouped(documents, key, text, shingle, most_bits, bits, row)
    kept = groups.select(F.col("first.row").alias(free_name(marked, "kept_row_"))).distinct()
    return marked.join(kept, marked[row] == kept[kept.columns[0]], "left_semi") \
        .select(*documents.columns)
