"""The corpus operators applied to the tables of a folder, each as ``f(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.bpe import encode_texts
from verdant.llm.embedding_dedup import near_duplicates
from verdant.llm.line_dedup import dedup_lines
from verdant.llm.mixing import mix_sources
from verdant.llm.ngram_join import similar_texts
from verdant.llm.packing import Limits, pack_examples
from verdant.llm.quality_rules import judge_quality
from verdant.llm.ranked_search import search
from verdant.llm.secret_scan import find_secrets
from verdant.llm.suffix_dedup import drop_repeats
from verdant.llm.token_counts import count_tokens
from verdant.llm.word_ids import with_token_ids
from verdant.sources.tables import read_table


def tokenizer_definition(name: str) -> str:
    """The JSON of a tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to find those over a model's context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_definition("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_definition("word_bpe_49k.json"), keep=["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because at least five documents hold them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the weighted rules."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by known formats and by random-looking strings."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_random")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because an earlier one holds the same 50-byte strings."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens; every token bears loss."""
    docs = with_token_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_definition("word_bpe_49k.json"), end_id=1)
    packed = pack_examples(docs, Limits(tokens=2048, segments=128, loss_tokens=2048))

    def piece(p: Column) -> Column:
        ids = F.substring("token_ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))
        return F.struct(p["key"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"), F.crc32(ids).alias("ids_crc32"), p["tokens"].alias("doc_tokens"), p["offset"].alias("offset"))

    pieces = packed.select("sequence_id", F.inline(F.transform("pieces", piece)))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to see where a benchmark leaks into the corpus."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
