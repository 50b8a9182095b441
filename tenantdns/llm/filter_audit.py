"""How corpus filters interact: what each removes in every order, and how much of it others remove too.

Rows are counted by part and by the set of filters they fail, a bit for each. Those counts, at
most 2**n cells for n filters, hold all that any order of the filters can do. A Gray code walks
through the subsets of filters, switching one filter on or off at a time: every cell
counts the switched-on filters that it fails, and the survivors change only where that count leaves
or reaches zero. Each step of an order is then the difference of two stored subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.llm.common import stored, words

MEASURES = ("rows", "good", "toxic")
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS)
_PARTS_AT_ONCE = 500


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short (under 50 words), repeats words, shouts, or holds symbols of markup and code."""
    found, distinct = F.size(words(text)), F.size(F.array_distinct(words(text)))
    return [found < 50, 100 * distinct < 65 * found, 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
            text.rlike("[#$%&*|]")]


def failures(documents: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``key, digest, part, mask`` of every document, written to the shared folder, so that later steps carry no texts.

    Bits 0 to 3 of the mask stand for ``text_failures``. Null texts count as empty, null parts as an empty string.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(body))), F.lit(0))
    return stored(documents.select(F.col(key).alias("key"), F.unhex(F.sha2(body.cast("binary"), 256)).alias("digest"),
                                   F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), bits.alias("mask")), "filter-failures")


def failure_cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, rows, good, toxic``: documents by part and failed filters, from ``failures``.

    ``labels`` has ``key, good, toxic``, null or 0 for no, once per key. Bit 4 of the mask marks a text that a smaller key
    holds already. Of equal texts exactly one row passes that filter: that of the smallest key, null
    keys last, and one of them if the key repeats.
    """
    rows = failed.join(labels, "key", "left").select(
        F.struct(F.col("key").isNull().alias("last"), "key").alias("rank"), "digest", "part", "mask",
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in ("good", "toxic")])

    def cells(of: DataFrame, mask: int, sign: int) -> DataFrame:
        return of.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")) \
            .select("part", (F.col("mask") + mask).alias("mask"), *[(sign * F.col(c)).alias(c) for c in MEASURES])

    # Whatever isn't the first holder of its text is a copy, so no row needs to be joined to its group.
    first = rows.groupBy("digest").agg(F.min(F.struct("rank", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    passing = cells(first, 0, 1)
    return passing.unionByName(cells(rows, 16, 1)).unionByName(cells(first, 16, -1)).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in MEASURES])


def survivors_by_subset(cells: np.ndarray) -> np.ndarray:
    """What is left for every subset of filters; ``cells`` holds the measures by mask on its first axis."""
    left = np.empty_like(cells)
    running, active, before = cells.sum(axis=0), np.zeros(len(cells), int), 0
    left[0] = running
    for step in range(1, len(cells)):
        subset = step ^ (step >> 1)
        switched = subset ^ before
        for mask in range(len(cells)):
            if mask & switched:
                active[mask] += 1 if subset & switched else -1
                if subset & switched and active[mask] == 1:
                    running = running - cells[mask]
                elif not subset & switched and active[mask] == 0:
                    running = running + cells[mask]
        left[subset] = running
        before = subset
    return left


def _audit(parts: list[str], cells: np.ndarray, filters: str) -> pd.DataFrame:
    """All steps of all orders for some parts; the axes of ``cells`` are mask, part and measure."""
    left = survivors_by_subset(cells)
    masks = np.arange(len(cells))
    fails = [cells[masks & (1 << f) > 0].sum(axis=0)[:, 0] for f in range(len(filters))]
    steps, shapley = [], np.zeros((len(filters), len(parts)), np.int64)
    for order in permutations(range(len(filters))):
        subset = 0
        for step, f in enumerate(order, 1):
            lost = left[subset] - left[subset | 1 << f]
            subset |= 1 << f
            shapley[f] += lost[:, 0]
            steps.append(("".join(filters[i] for i in order), step, f, left[subset][:, 0], lost))
    columns = {"kept": [s[3] for s in steps], "removed": [s[4][:, 0] for s in steps], "redundant": [fails[s[2]] - s[4][:, 0] for s in steps],
               "unique_fails": [cells[1 << s[2]][:, 0] for s in steps], "good_lost": [s[4][:, 1] for s in steps],
               "toxic_lost": [s[4][:, 2] for s in steps], "shapley": [shapley[s[2]] for s in steps]}
    return pd.DataFrame({"part": np.tile(np.array(parts, object), len(steps)), "filter_order": np.repeat([s[0] for s in steps], len(parts)),
                         "step": np.repeat([s[1] for s in steps], len(parts)), **{name: np.concatenate(c) for name, c in columns.items()}})


def audit_filters(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from counts by part and mask (see ``failure_cells``).

    ``filters`` names the bits of the mask, lowest first, by one character each. ``kept`` rows are left after the
    step and ``removed`` ones go in it; ``redundant`` ones fail its filter but went before, ``unique_fails``
    fail no other filter, and ``shapley`` is what the filter removes, summed over all orders. The number of
    orders is the factorial of the number of filters, so keep them few.
    """
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for since in range(0, len(batch), _PARTS_AT_ONCE):
                some = batch.iloc[since:since + _PARTS_AT_ONCE]
                table = np.zeros((2 ** len(filters), len(some), len(MEASURES)), np.int64)
                for i, found in enumerate(some["cells"]):
                    for cell in found:
                        table[cell["mask"], i] = [cell[m] for m in MEASURES]
                yield _audit(list(some["part"]), table, filters)

    return by_part.mapInPandas(walk, AUDIT)
