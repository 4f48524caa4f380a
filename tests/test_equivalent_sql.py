"""Each query with an equivalent SQL statement returns exactly what the SQL states."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from verdant.plans import pages, recommend, words

TABLES = ["page_train", "page_test", "ratings", "item_catalog", "text_lines", "line_feed"]

CASES = {
    "tokenize_lines": (words.tokenize_lines, words.TOKENS_WITH_POSITIONS_SQL),
    "word_count": (words.word_count, words.WORD_TOTALS_SQL),
    "word_count_lines": (words.word_count_lines, words.WORD_TOTAL_LINES_SQL),
    "text_profile": (words.text_profile, words.CORPUS_PROFILE_SQL),
    "file_keywords": (words.file_keywords, words.FILE_KEYWORDS_SQL),
    "find_phrases": (words.find_phrases, words.FIXED_PHRASES_SQL),
    "load_page_train": (pages.load_page_train, pages.CLEAN_PAGE_TRAIN_SQL),
    "load_page_test": (pages.load_page_test, pages.CLEAN_PAGE_TEST_SQL),
    "page_record_counts": (pages.page_record_counts, pages.PAGE_RECORD_COUNTS_SQL),
    "page_quarantine": (pages.page_quarantine, pages.REJECTED_PAGES_SQL),
    "page_category_index": (pages.page_category_index, pages.CATEGORY_INDEX_SQL),
    "page_features": (pages.page_features, pages.LABELLED_VECTORS_SQL),
    "page_test_features": (pages.page_test_features, pages.SCORING_VECTORS_SQL),
    "page_unseen_categories": (pages.page_unseen_categories, pages.UNSEEN_CATEGORIES_SQL),
    "page_split": (pages.page_split, pages.URL_SPLIT_SQL),
    "page_scaler_stats": (pages.page_scaler_stats, pages.SLOT_STATS_SQL),
    "page_test_preview": (pages.page_test_preview, pages.FIRST_PAGES_TO_SCORE_SQL),
    "hard_label_auc": (pages.hard_label_auc, pages.NEWS_FLAG_AUC_SQL),
    "score_auc": (pages.score_auc, pages.LINK_RATIO_AUC_SQL),
    "load_ratings": (recommend.load_ratings, recommend.CURRENT_RATINGS_SQL),
    "load_item_catalog": (recommend.load_item_catalog, recommend.CATALOG_TITLES_SQL),
    "ratings_quarantine": (recommend.ratings_quarantine, recommend.REJECTED_RATINGS_SQL),
    "ratings_profile": (recommend.ratings_profile, recommend.RATINGS_COUNTS_SQL),
    "ratings_split": (recommend.ratings_split, recommend.PAIR_SPLIT_SQL),
    "item_rating_counts": (recommend.item_rating_counts, recommend.ITEM_RATING_COUNTS_SQL),
    "item_mean_baseline_rmse": (recommend.item_mean_baseline_rmse, recommend.ITEM_MEAN_BASELINE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, folder, name):
    query, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = Counter(tuple(_norm(x) for x in r) for r in query(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())
    assert got == want
