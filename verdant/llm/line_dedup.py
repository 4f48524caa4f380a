"""Drop lines that many documents share, by probing minimal perfect hash shards.

A line's key is the line without surrounding white space and with A-Z in lower
case.  A key of at least ``min_chars`` code points found in at least
``min_docs`` documents loses its lines everywhere but in the document with the
largest id that holds it.

Keys travel as 128-bit hashes.  Tasks count them per partition before the
shuffle, so a line that stands in a third of all documents costs one row per
task.  The keys found often enough are dealt into shards by hash; each shard is
a minimal perfect hash whose slots hold a fingerprint, the document count and
the last document.  Documents probe the shards where they are: no line is
joined.  The shards are broadcast when they fit ``broadcast_bytes``; larger ones
are looked up by a join on the keys, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from verdant.llm.texts import SPACES, slices
from verdant.session import cut_lineage

SHARD_KEYS = 1 << 17
NOWHERE = -(1 << 63)
SLOT_BYTES = 26  # fingerprint, count, last document and the hash's own bits


def line_key(line: str, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key, or None where the key is too short."""
    key = line.strip(SPACES)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None  # bytes.lower: A-Z only


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    Each level is a bit array in which a key owns the bit that no other key of
    the level hits; keys that meet go on to the next level.  A key's slot is
    the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        counts = [0, *np.cumsum([int(x.sum()) for x in levels]).tolist()]
        self.ranks = [np.cumsum(x, dtype=np.int64) - 1 + c for x, c in zip(levels, counts, strict=False)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = _mix(keys, len(levels)) % np.uint64(2 * len(keys))
            hits = np.bincount(at.astype(np.int64), minlength=2 * len(keys))
            levels.append(hits == 1)
            keys = keys[hits[at.astype(np.int64)] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for keys outside the set any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = (_mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            own = bits[at]
            out[left[own]] = ranks[at[own]]
            left = left[~own]
        return out

    def to_bytes(self) -> bytes:
        return b"".join(len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels, at = [], 0
        while at < len(data):
            n = int.from_bytes(data[at : at + 8], "little")
            size = (n + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, size, at + 8), count=n).astype(bool))
            at += 8 + size
        return cls(levels)


def count_keys(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """Each long key's number of documents and largest document id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int]] = {}
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for key in {line_key(x, min_chars) for x in text.split("\n") if len(x) >= min_chars} - {None}:
                    own = found.setdefault(key, [0, doc])
                    own[0] += 1
                    own[1] = max(own[1], doc)
            keys = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            values = np.array(list(found.values()), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (keys[:, 0], keys[:, 1], values[:, 0], values[:, 1])], names=["hi", "lo", "n", "last"]
            )

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col)).dropna()
    partial = source.mapInArrow(run, "hi long, lo long, n long, last long")
    return partial.groupBy("hi", "lo").agg(F.sum("n").alias("n_docs"), F.max("last").alias("last_doc"))


def build_shards(keys: DataFrame, n_keys: int) -> DataFrame:
    """One row per shard: its minimal perfect hash and the arrays that it indexes."""
    n_shards = max(1, -(-n_keys // SHARD_KEYS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        own = group["lo"].to_numpy().view(np.uint64)
        _, first = np.unique(own, return_index=True)
        hashed = PerfectHash.build(own[first])
        order = first[np.argsort(hashed.slots(own[first]))]
        arrays = [group[c].to_numpy()[order].tobytes() for c in ("hi", "n_docs", "last_doc")]
        return pd.DataFrame([[int(group["shard"].iloc[0]), hashed.to_bytes(), *arrays]], columns=["shard", "hash", "marks", "counts", "last"])

    dealt = keys.withColumn("shard", F.pmod(F.col("hi"), F.lit(n_shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(build, "shard int, hash binary, marks binary, counts binary, last binary")


class Shards:
    """The shards as tasks probe them."""

    def __init__(self, rows: list[tuple]) -> None:
        self.n = max([r[0] for r in rows], default=0) + 1
        self.parts = {r[0]: (PerfectHash.from_bytes(bytes(r[1])), *(np.frombuffer(r[i], np.int64) for i in (2, 4))) for r in rows}

    def last_doc(self, keys: np.ndarray) -> np.ndarray:
        """For (hi, lo) pairs the last document of the key, or NOWHERE for a key in no shard."""
        out = np.full(len(keys), NOWHERE, np.int64)
        shard = keys[:, 0] % self.n
        for s in np.unique(shard):
            if (part := self.parts.get(int(s))) is None:
                continue
            hashed, marks, last = part
            at = np.flatnonzero(shard == s)
            slot = hashed.slots(np.ascontiguousarray(keys[at, 1]).view(np.uint64))
            hit = (slot >= 0) & (marks[slot] == keys[at, 0])
            out[at[hit]] = last[slot[hit]]
        return out


def keys_to_drop(docs: DataFrame, keys: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """Per document id the hashes of the shared lines it loses: the way for key sets too large to broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = {line_key(x, min_chars) for x in text.split("\n") if len(x) >= min_chars} - {None}
                ids += [doc] * len(own)
                found += own
            pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(found, pa.binary())], names=["_id", "hi", "lo", "key"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col)).dropna()
    lines = source.mapInArrow(run, "_id long, hi long, lo long, key binary")
    return lines.join(keys, ["hi", "lo"]).where("_id != last_doc").groupBy("_id").agg(F.collect_set("key").alias("_drop"))


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``docs`` with the shared lines gone from its texts, plus ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and comes back empty.  A row without
    an id is never the last document of a line, is not counted, and keeps its
    text.  Rows that repeat an id count as documents of their own.  Other
    columns pass through; one named like a result is replaced.
    """
    keys = cut_lineage(count_keys(docs, min_chars, id_col, text_col).where(F.col("n_docs") >= min_docs))
    n_keys = keys.count()
    made = ("n_lines", "n_dropped")
    kept = [c for c in docs.columns if c not in (text_col, *made)]
    shared, rows = None, docs.withColumn("_drop", F.lit(None).cast("array<binary>"))
    if n_keys * SLOT_BYTES > broadcast_bytes:
        dropped = keys_to_drop(docs, keys, min_chars, id_col, text_col)
        rows = docs.join(dropped, F.col(id_col).cast("long") == F.col("_id"), "left")
    else:
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in build_shards(keys, n_keys).collect()])
    source = rows.select(*kept, F.col(id_col).cast("long").alias("_doc"), "_drop", F.coalesce(text_col, F.lit("")).alias("_text"))
    schema = source.drop("_doc", "_drop", "_text").schema
    for name, kind in ((text_col, StringType()), *((x, LongType()) for x in made)):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = Shards(shared.value) if shared else None
        for part in (x for batch in batches for x in slices(batch)):
            ids, drops, texts = (part.column(i).to_pylist() for i in (-3, -2, -1))
            lines = [x.split("\n") for x in texts]
            at = [(d, i, k) for d, own in enumerate(lines) for i, x in enumerate(own) if len(x) >= min_chars and (k := line_key(x, min_chars))]
            if shards:
                last = shards.last_doc(np.frombuffer(b"".join(k for _, _, k in at), np.int64).reshape(-1, 2)).tolist()
                gone = [(d, i) for (d, i, _), x in zip(at, last, strict=True) if x != NOWHERE and ids[d] not in (None, x)]
            else:
                lost = [set(x or ()) for x in drops]
                gone = [(d, i) for d, i, k in at if k in lost[d]]
            bad: dict[int, set[int]] = {}
            for d, i in gone:
                bad.setdefault(d, set()).add(i)
            for d, own in bad.items():
                texts[d] = "\n".join(x for i, x in enumerate(lines[d]) if i not in own)
            made = [pa.array(texts, pa.string()), pa.array([len(x) for x in lines], pa.int64()), pa.array([len(bad.get(d, ())) for d in range(len(lines))], pa.int64())]
            yield pa.RecordBatch.from_arrays([*part.columns[:-3], *made], names=schema.names)

    return source.mapInArrow(run, schema).select(*[c for c in docs.columns if c not in made], *made)
