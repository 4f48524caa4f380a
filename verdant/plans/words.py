"""Word-count queries over the ``text_lines`` table and over text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import words
from verdant.operators.keywords import keywords
from verdant.operators.phrases import phrases
from verdant.sources.tables import read_table
from verdant.sources.text import read_text_folder, write_text_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line id and 0-based position."""
    return words.tokenize_lines(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return words.word_count(_lines(spark, tables_dir).select("line"))


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals rendered as ``(word,count)`` lines."""
    return words.word_count_lines(word_count(spark, tables_dir))


def text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus size: lines, files, tokens, distinct words, empty tokens, blank lines."""
    return words.text_profile(_lines(spark, tables_dir))


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count and an approximate distinct-word count."""
    return words.vocabulary_size_approx(_lines(spark, tables_dir).select("line"))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each text file apart from the rest."""
    return keywords(_lines(spark, tables_dir).select("file_name", "line"), k)


def find_phrases(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Word pairs that stand together far more often than chance, to count them as fixed phrases."""
    return phrases(_lines(spark, tables_dir).select("line"), min_count)


def batch_word_count_job(spark: SparkSession, input_dir: str, output_dir: str, overwrite: bool = False) -> DataFrame:
    """Count the words of every text file under ``input_dir``.

    Writes one ``(word,count)`` line per word to the new folder ``output_dir``
    (failing, without writing, when it already exists) and returns the counts
    as ``word, count``.
    """
    counts = words.word_count(read_text_folder(spark, input_dir))
    write_text_lines(words.word_count_lines(counts), output_dir, overwrite=overwrite)
    return counts


# -------------------------------------------------------- equivalent SQL
# DuckDB statements over the tables registered as views under their names,
# stating the same results independently; tests compare the queries with them.

# Tokens of a line: '' gives one empty token, only spaces give none, else cut
# at single spaces after dropping trailing spaces.
LINE_TOKENS_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

TOKENS_WITH_POSITIONS_SQL = f"""
WITH t AS (SELECT line_id, {LINE_TOKENS_SQL} AS toks FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM t
"""

WORD_TOTALS_SQL = f"""
WITH t AS (SELECT unnest({LINE_TOKENS_SQL}) AS word FROM text_lines)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY word
"""

WORD_TOTAL_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_TOTALS_SQL})
"""

CORPUS_PROFILE_SQL = f"""
WITH l AS (SELECT file_name, {LINE_TOKENS_SQL} AS toks FROM text_lines)
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       CAST(sum(len(toks)) AS BIGINT) AS n_tokens,
       (SELECT CAST(count(DISTINCT w) AS BIGINT) FROM (SELECT unnest(toks) AS w FROM l)) AS n_words,
       CAST(sum(len(list_filter(toks, lambda x: x = ''))) AS BIGINT) AS n_empty_tokens,
       CAST(count(*) FILTER (WHERE len(toks) = 0) AS BIGINT) AS n_blank_lines
FROM l
"""

FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT file_name, unnest(regexp_extract_all(lower(line), '[\p{L}\p{Nd}]+')) AS word FROM text_lines),
c AS (SELECT file_name, word, count(*) AS n_in_file FROM w GROUP BY ALL),
d AS (SELECT word, count(*) AS n_files FROM c GROUP BY word),
s AS (
  SELECT file_name, word, n_in_file, n_files,
         round(n_in_file * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n_files), 9) AS weight
  FROM c JOIN d USING (word)
), r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY weight DESC, word) AS rank FROM s WHERE weight > 0)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, CAST(n_in_file AS BIGINT) AS n_in_file, CAST(n_files AS BIGINT) AS n_files, weight
FROM r WHERE rank <= 10
"""

FIXED_PHRASES_SQL = r"""
WITH l AS (SELECT regexp_extract_all(lower(line), '[\p{L}\p{Nd}]+') AS w FROM text_lines),
p AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM l WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*) AS o FROM p GROUP BY ALL),
t AS (
  SELECT *, sum(o) OVER (PARTITION BY first_word) AS r, sum(o) OVER (PARTITION BY second_word) AS s, sum(o) OVER () AS n FROM c
), g AS (
  SELECT *, 2 * (
    o * ln(o * n / (r * s))
    + CASE WHEN r > o THEN (r - o) * ln((r - o) * n / (r * (n - s))) ELSE 0 END
    + CASE WHEN s > o THEN (s - o) * ln((s - o) * n / ((n - r) * s)) ELSE 0 END
    + CASE WHEN n - r - s + o > 0 THEN (n - r - s + o) * ln((n - r - s + o) * n / ((n - r) * (n - s))) ELSE 0 END
  ) AS score
  FROM (SELECT first_word, second_word, o::DOUBLE AS o, r::DOUBLE AS r, s::DOUBLE AS s, n::DOUBLE AS n FROM t WHERE o >= 5 AND o * n > r * s)
)
SELECT first_word, second_word, CAST(o AS BIGINT) AS n_together, CAST(r AS BIGINT) AS n_first, CAST(s AS BIGINT) AS n_second, score
FROM g WHERE score >= 10.83
"""
