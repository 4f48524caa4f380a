"""Turn raw documents into training tokens, stage by stage.

Documents of poor quality go, lines that many documents share are removed, one
document of each group of near-duplicates stays, sources are mixed to their
target weights, and the mix is encoded.  ``run`` writes every stage's result as
Parquet into the shared work folder and hands it to the next one, so a lost
executor costs no more than the stage at hand.  Rows are told apart by keys of
their own, so documents without an id or with a repeated one take part like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.bpe import encode_texts
from verdant.llm.line_dedup import dedup_lines
from verdant.llm.mixing import mix_sources
from verdant.llm.ngram_join import similar_texts
from verdant.llm.quality_rules import judge_quality
from verdant.llm.queries import tokenizer_definition
from verdant.session import cut_lineage, run_dir
from verdant.sources.tables import read_table

#: Rows of ids (about 50 bytes each) that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Below all ids of documents: from here on rows without one get numbers from their content.
FIRST_ID = -(2**62)


def small_side(rows: DataFrame) -> DataFrame:
    """``rows`` for a join: broadcast where their number allows it."""
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in ``_row``, written out so that every later reading finds the same keys."""
    path = run_dir(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  A document without words, so also a null text, goes."""
    rows = with_row_keys(spark, docs)
    poor = judge_quality(rows, id_col="_row").where("NOT kept").select(F.col("doc_id").alias("_row"))
    return rows.join(small_side(poor), "_row", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least five of them share; the last of these keeps them.

    Documents without an id come before all others; equal ones among them count as one.
    """
    content = F.pmod(F.xxhash64(*docs.columns), F.lit(-FIRST_ID))
    rows = docs.withColumn("_row", F.coalesce("doc_id", content + FIRST_ID))
    return dedup_lines(rows, id_col="_row").withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group that shares four fifths of its five-word shingles.

    One without an id stays only where no other of its group has one.
    """
    rows = with_row_keys(spark, docs)
    groups = similar_texts(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(small_side(first.select("first._row")), "_row", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, which can be never."""
    rows = with_row_keys(spark, docs)
    taken = mix_sources(rows, key_col="_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return rows.join(small_side(taken), "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they stand for."""
    return encode_texts(docs, tokenizer_definition("word_bpe_49k.json"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix_to_weights),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
