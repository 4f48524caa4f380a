"""Join texts whose sets of word shingles overlap, with signature trees.

Texts with equal sets are one class.  Minimum hashes deal the classes into
buckets so that a pair at the threshold misses all of them with a chance below
one in a million; classes that buckets connect form a neighbourhood.  Within
one, classes are dealt into blocks by set size and every pair of blocks is
joined by two signature trees: each node holds the combined token bitmap and the
size range of the sets below it, and a pair of nodes is left as soon as no two
sets below them can overlap enough.  Sets that remain are compared exactly.

Only what connects is returned, never all pairs of a group.  Blocks are first
joined with themselves and their neighbours; after that, only blocks whose
members aren't yet all connected are joined with the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.shingles import shingle_sets
from verdant.llm.texts import slices
from verdant.session import cut_lineage

ROWS = 4
MISSED = 1e-6
BLOCK = 256
FANOUT = 8
SLICE = 1 << 20
#: Ids of texts to read again that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def set_key(values: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(values.tobytes())


def sketch_texts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row its id, set size, the set's hash and its bucket in each band of minimum hashes."""
    bands = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS)))
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**32, bands * ROWS, np.uint32) | np.uint32(1)
    shifts = random.integers(0, 2**32, bands * ROWS, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, limit=SLICE)):
            sets = shingle_sets(part.column(1), size)
            lows = np.full((len(sets), bands * ROWS), 2**32 - 1, np.uint32)
            for low, own in zip(lows, sets, strict=True):
                short = (own >> np.uint64(32)).astype(np.uint32)
                for some in (short[k : k + 8192] for k in range(0, len(short), 8192)):
                    np.minimum(low, (some * factors[:, None] + shifts[:, None]).min(1), out=low)
            keys = [[xxhash.xxh3_64_intdigest(row[k : k + ROWS].tobytes(), k) - 2**63 for k in range(0, bands * ROWS, ROWS)] for row in lows]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "buckets"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, buckets array<long>")


class SignatureTree:
    """Bitmaps and size ranges over sets, in levels from the sets up to the root."""

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        self.sets = sets
        maps = np.zeros((len(sets), bits), bool)
        for row, own in zip(maps, sets, strict=True):
            row[(own % np.uint64(bits)).astype(np.int64)] = True
        sizes = np.array([len(x) for x in sets])
        hidden = sizes - maps.sum(1)  # tokens that share a bit with another
        self.levels = [(np.packbits(maps, axis=1).view(np.uint64), sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            maps_, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps_, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))


def possible_pairs(a: SignatureTree, b: SignatureTree, percent: int) -> np.ndarray:
    """Pairs of sets that remain after both trees are walked down together."""
    share = percent / 100
    pairs = np.zeros((1, 2), np.int64)
    depth = max(len(a.levels), len(b.levels))
    for level in range(depth - 1, -1, -1):
        la, lb = min(level, len(a.levels) - 1), min(level, len(b.levels) - 1)
        if level < depth - 1:
            spread = []
            for side, (tree, own) in enumerate(((a, la), (b, lb))):
                down = own < min(level + 1, len(tree.levels) - 1)
                kids = pairs[:, side, None] * FANOUT + np.arange(FANOUT) if down else pairs[:, side, None]
                spread.append(np.where(kids < len(tree.levels[own][1]), kids, -1))
            left, right = np.broadcast_arrays(spread[0][:, :, None], spread[1][:, None, :])
            pairs = np.stack([left.ravel(), right.ravel()], 1)
            pairs = pairs[(pairs >= 0).all(1)]
        kept = []
        for some in np.array_split(pairs, max(1, len(pairs) // 4096)):
            (ma, low_a, high_a, hidden_a), (mb, low_b, high_b, hidden_b) = ([x[some[:, s]] for x in t.levels[own]] for s, (t, own) in enumerate(((a, la), (b, lb))))
            most = np.bitwise_count(ma & mb).sum(1, dtype=np.int64) + np.minimum(hidden_a, hidden_b)
            fits = (most * (1 + share) >= share * (low_a + low_b) - 1e-9) & (high_a >= share * low_b - 1e-9) & (high_b >= share * low_a - 1e-9)
            kept.append(some[fits])
        pairs = np.concatenate(kept)
    return pairs


def join_blocks(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Edges that connect all linked sets of two blocks, or of one."""
    group = group.sort_values(["n_shingles", "rep"])
    sides = [group[group["block"] == x] for x in (group["i"].iloc[0], group["j"].iloc[0])]
    sides = [s for s in sides if len(s)]
    sets = [[np.frombuffer(x, np.uint64) for x in s["packed"]] for s in sides]
    bits = 1 << max(9, (4 * int(group["n_shingles"].max())).bit_length())
    trees = [SignatureTree(x, min(bits, 1 << 16)) for x in sets]
    reps = [s["rep"].tolist() for s in sides]
    root = {r: r for own in reps for r in own}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    edges = []
    for x, y in possible_pairs(trees[0], trees[-1], percent).tolist():
        a, b = reps[0][x], reps[-1][y]
        if find(a) == find(b):
            continue
        one, two = sets[0][x], sets[-1][y]
        both = len(one) + len(two) - len(np.union1d(one, two))
        if 100 * both >= percent * (len(one) + len(two) - both):
            root[find(a)] = find(b)
            edges.append((a, b))
    return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def packed_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """The sets of ``members (rep, set_key, ...)``, read again from their texts."""
    ids = members.select("rep").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, limit=SLICE)):
            sets = shingle_sets(part.column(0), size)
            yield pa.RecordBatch.from_arrays([pa.array([set_key(x) for x in sets], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())], names=["set_key", "packed"])

    texts = docs.join(ids, F.col("doc_id") == F.col("rep")).select("text")
    return texts.mapInArrow(run, "set_key binary, packed binary").join(members, "set_key").dropDuplicates(["set_key"])


def link_blocks(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Edges within the given pairs ``(hood, i, j)`` of blocks."""
    sides = pairs.select("hood", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    dealt = sides.join(sets, ["hood", "block"]).select("hood", "i", "j", "block", "rep", "n_shingles", "packed")
    return dealt.groupBy("hood", "i", "j").applyInPandas(lambda x: join_blocks(x, percent), "a long, b long")


def link_neighbourhoods(docs: DataFrame, classes: DataFrame, hoods: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect all linked classes of every neighbourhood."""
    members = classes.join(hoods.select(F.col("node").alias("rep"), F.col("component").alias("hood")), "rep")
    # Linked sets lie in the same band of sizes or in neighbouring ones.
    members = members.withColumn("band", F.floor(F.log("n_shingles") / -math.log(percent / 100) + 1e-6))
    parts = members.groupBy("hood", "band").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    block = F.col("band") * (1 << 40) + F.pmod(F.xxhash64("rep"), F.col("parts"))
    members = cut_lineage(members.join(parts, ["hood", "band"]).select("rep", "hood", "set_key", "n_shingles", block.alias("block")))
    sets = cut_lineage(packed_sets(docs, members, size))

    blocks = members.select("hood", "block").distinct()
    i, j = blocks.withColumnRenamed("block", "i"), blocks.withColumnRenamed("block", "j")
    follows = (F.col("j") - F.col("i")).isin(0, 1, 1 << 40)
    first = cut_lineage(link_blocks(sets, i.join(j, "hood").where(follows), percent))

    groups = connected_components(first).select(F.col("node").alias("rep"), "component")
    state = members.join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    ranges = cut_lineage(state.groupBy("hood", "block").agg(F.min("component").alias("low"), F.max("component").alias("high")))
    i = ranges.select("hood", F.col("block").alias("i"), F.col("low").alias("low_i"), F.col("high").alias("high_i"))
    j = ranges.select("hood", F.col("block").alias("j"), F.col("low").alias("low_j"), F.col("high").alias("high_j"))
    near = (F.col("j") > F.col("i")) & (F.shiftright("j", 40) - F.shiftright("i", 40) <= 1)
    apart = F.least("low_i", "low_j") < F.greatest("high_i", "high_j")
    rest = i.join(j, "hood").where(near & apart & ~follows).select("hood", "i", "j")
    return first.union(link_blocks(sets, rest, percent)) if rest.head(1) else first


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, ``set_rep`` and ``component_id``.

    A text's set holds its distinct shingles of ``size`` words, A-Z as a-z; a
    shorter text is one shingle.  Texts link when 100 times the intersection is
    at least ``percent`` times the union.  ``component_id`` is the smallest id
    reachable by links, ``set_rep`` the smallest id with an equal set.  Null and
    empty texts have no shingles, link with nothing and are their own component,
    as is a row without an id.  Rows that repeat are equal sets.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sketches = cut_lineage(sketch_texts(source, size, percent))
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    classes = cut_lineage(classes)
    placed = classes.select("rep", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    near = placed.join(shared, "bucket").where("rep > low").select(F.col("rep").alias("a"), F.col("low").alias("b"))
    edges = link_neighbourhoods(source, classes.drop("buckets"), connected_components(near), size, percent)
    groups = connected_components(edges).select(F.col("node").alias("rep"), "component")
    known = classes.join(groups, "rep", "left").select("set_key", F.col("rep").alias("set_rep"), F.coalesce("component", "rep").alias("component_id"))
    own = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return sketches.join(known, "set_key", "left").select(
        "doc_id", "n_shingles", *[F.when(own, F.col("doc_id")).otherwise(F.col(c)).alias(c) for c in ("set_rep", "component_id")]
    )
