"""The best documents for each of many queries, by reading impact-sorted lists only as far as needed.

One pass over the texts keeps, for the queries' terms alone, how often each
document holds them.  Search tasks then turn their share of the documents into
one list per term, highest impact first, and answer every query with no random
access: lists are read from the top, each document seen has a lower score (what
was read) and an upper one (plus the next unread impact of every list in which it
has not come up).  Reading goes on until no other document can enter the k best,
ties included, and the remaining ones' scores are final.  A task keeps its k best
from one batch of documents to the next, so later batches need few reads, and
sends on no more than these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from verdant.llm.texts import text_buffer, with_text_columns
from verdant.session import run_dir

#: Text of queries answered in one pass over the documents; more take further passes.
BLOCK_BYTES = 8 << 20
#: List entries that a task holds at once.
POSTINGS = 2_000_000
#: Entries read from each list at first; every further read doubles them.
FIRST_READ = 128
NO_ID = 2**63 - 1

#: What each byte of a text becomes: A-Z lower-cased, other ASCII than letters and digits a separator.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)]


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, and the number of the text that each belongs to."""
    data, offsets = text_buffer(texts)
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.copy()), pa.py_buffer(_FOLDED[data])])
    lists = pc.ascii_split_whitespace(folded)
    terms, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(terms, "")
    return terms.filter(filled), text[filled.to_numpy(zero_copy_only=False)]


def term_counts(docs: DataFrame, vocabulary: Sequence[str], text_col: str) -> DataFrame:
    """``docs`` with ``n_terms``, and the numbers and frequencies of the terms in ``vocabulary`` as ``terms`` and ``tf``."""
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, text = split_terms(texts)
        number = pc.fill_null(pc.index_in(found, pa.array(shared.value, pa.large_string())), -1).to_numpy()
        size = len(shared.value) + 1
        keys, tf = np.unique(text[number >= 0] * size + number[number >= 0], return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * size), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (keys % size, tf)]
        return [pa.array(np.bincount(text, minlength=len(texts)), pa.int64()), *lists]

    fields = [StructField("n_terms", LongType()), *[StructField(c, ArrayType(IntegerType())) for c in ("terms", "tf")]]
    return with_text_columns(docs, fields, compute, text_col)


@dataclass(frozen=True)
class Corpus:
    """Documents with any term, all their terms, and each vocabulary term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, tf: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """A term's share of the score before weighting, for its frequency in a text of ``n_terms`` terms."""
        length = 50 + 50 * n_terms * self.documents // max(self.terms, 1)
        return 1_000_000_000 * tf // (1000 * tf + 20 * length)


class Lists:
    """A batch of documents as one list per term, highest impact first."""

    def __init__(self, corpus: Corpus, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray) -> None:
        order = np.lexsort((-impact, term))
        self.ids, self.doc, self.impact, self.weights = ids, doc[order], impact[order], corpus.weights
        self.bounds = np.searchsorted(term[order], np.arange(len(corpus.weights) + 1)).tolist()

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that can be among the ``k`` best with ``floor`` or more."""
        own = [t for t in terms.tolist() if self.weights[t] > 0 and self.bounds[t] < self.bounds[t + 1]]
        at, ends = [self.bounds[t] for t in own], [self.bounds[t + 1] for t in own]
        weights = [int(self.weights[t]) for t in own]
        lower, seen = np.zeros(len(self.ids), np.int64), np.zeros((len(own), len(self.ids)), bool)
        step = FIRST_READ
        while True:
            for i, w in enumerate(weights):
                part = slice(at[i], min(ends[i], at[i] + step))
                lower[self.doc[part]] += w * self.impact[part]
                seen[i, self.doc[part]] = True
                at[i] = part.stop
            ahead = np.array([w * int(self.impact[a]) if a < e else 0 for w, a, e in zip(weights, at, ends, strict=True)], np.int64)
            least = floor if len(lower) < k else max(floor, int(np.partition(lower, -k)[-k]))
            if ahead.sum() < least:  # no document that has not come up can enter
                left = np.flatnonzero(lower + ahead.sum() >= least)
                left = left[lower[left] + ahead @ ~seen[:, left] >= least]
                if len(left) <= 2 * k or not ahead.any():
                    break
            step *= 2
        wanted = np.zeros(len(self.ids), bool)
        wanted[left] = True
        for i, w in enumerate(weights if len(left) else []):  # the lists' rest settles the scores
            rest = slice(at[i], ends[i])
            hits = wanted[self.doc[rest]]
            lower[self.doc[rest][hits]] += w * self.impact[rest][hits]
        return lower[left], self.ids[left]


def best_of_task(batches: Iterator[pa.RecordBatch], corpus: Corpus, queries: Sequence[np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's number with scores and ids of the ``k`` best documents of a task."""
    tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    waiting: list[tuple[np.ndarray, ...]] = []

    def search() -> None:
        sizes = np.cumsum([0, *[len(ids) for ids, *_ in waiting]])
        ids, term, impact = (np.concatenate([x[i] for x in waiting]) for i in (0, 1, 3))
        lists = Lists(corpus, ids, term, np.concatenate([x[2] + n for x, n in zip(waiting, sizes, strict=False)]), impact)
        for q, terms in enumerate(queries):
            scores, found = tops[q]
            new = lists.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
            scores, found = np.r_[scores, new[0]], np.r_[found, new[1]]
            order = np.lexsort((found, -scores))[:k]
            tops[q] = scores[order], found[order]
        waiting.clear()

    for batch in batches:
        ids, n_terms, terms, tf = batch.columns
        doc = pc.list_parent_indices(terms).to_numpy()
        frequency, size = tf.flatten().to_numpy().astype(np.int64), n_terms.to_numpy()
        waiting.append((ids.to_numpy(), terms.flatten().to_numpy(), doc, corpus.impacts(frequency, size[doc])))
        if sum(len(x[1]) for x in waiting) >= POSTINGS:
            search()
    if waiting:
        search()
    yield from ((q, *top) for q, top in enumerate(tops))


def search_block(docs: DataFrame, block: list[Row], k: int, text_col: str) -> DataFrame:
    """``query, doc_id, score`` of every task's best documents for queries given as ``query, text`` rows."""
    spark = docs.sparkSession
    found, query = split_terms(pa.array([r.text for r in block], pa.string()))
    vocabulary = sorted(set(found.to_pylist()))
    number = pc.index_in(found, pa.array(vocabulary, pa.large_string())).to_numpy(zero_copy_only=False)
    queries = [np.unique(number[query == i]) for i in range(len(block))]

    path = run_dir(spark, "term_counts")
    term_counts(docs, vocabulary, text_col).select("doc_id", "n_terms", "terms", "tf").write.parquet(path)
    index = spark.read.parquet(path)
    total = index.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    shared = spark.sparkContext.broadcast((Corpus(total.documents, total.terms, np.array(weights, np.int64)), queries, [r["query"] for r in block]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, own, numbers = shared.value
        for q, scores, ids in best_of_task(batches, corpus, own, k):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), numbers[q])), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return index.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id") -> DataFrame:
    """``query_col``, ``rank``, ``doc_id`` and ``score`` of each query's ``k`` best documents.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII,
    with A-Z lower-cased.  A document scores, for each distinct term of the query,
    the term's weight (higher for terms that fewer documents hold) times a value
    that grows with its frequency and falls with the document's length, all in
    whole numbers.  Only scores above 0 count; equal ones go by id, null last.

    ``queries`` has its text in ``text``; each row is a query of its own, and one
    without terms finds nothing.  A null document text has no terms.  ``id_col``
    holds integers; documents that repeat an id are ranked separately.  An empty
    table on either side gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "queries")
    queries.select(F.monotonically_increasing_id().alias("query"), F.col(f"`{query_col}`").alias("own"), F.coalesce("text", F.lit("")).alias("text")).write.parquet(path)
    numbered = spark.read.parquet(path)
    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    size = numbered.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_BYTES
    blocks = (numbered.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == i).select("query", "text").collect() for i in range(n_blocks))
    found = reduce(DataFrame.unionByName, [search_block(texts, block, k, "text") for block in blocks])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    doc_id = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
    return ranked.join(numbered.select("query", "own"), "query").select(F.col("own").alias(query_col), "rank", doc_id, "score")
