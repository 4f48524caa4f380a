import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from verdant.plans import recommend
from verdant.sources import ratings as src


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings generated from known rank-2 factors plus a little noise."""
    rng = np.random.default_rng(11)
    users, items = rng.normal(size=(80, 2)), rng.normal(size=(50, 2))
    rows = []
    for u in range(80):
        for i in range(50):
            if rng.random() < 0.5:
                rows.append((u + 1, i + 1, float(3 + users[u] @ items[i] + 0.1 * rng.normal())))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    return recommend.with_split(df).cache()


def _factors(df):
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.collect()}


def test_current_rating_rules(spark):
    t = dt.datetime
    raw = spark.createDataFrame(
        [
            (1, 7, 3, t(2025, 1, 1)),
            (1, 7, 5, t(2026, 1, 1)),
            (1, 7, 2, None),
            (2, 7, 4, None),
            (2, 7, 1, None),
            (3, 7, None, t(2026, 1, 1)),
            (0, 7, 4, t(2026, 1, 1)),
            (4, 3_000_000_000, 4, t(2026, 1, 1)),
            (5, 8, 4, t(2026, 1, 1)),
            (5, 8, 4, t(2026, 1, 1)),
        ],
        "user_id bigint, item_id bigint, rating int, rated_at timestamp",
    )
    load = src.load_ratings(raw)
    got = sorted((r["user_id"], r["item_id"], r["rating"]) for r in load.valid.collect())
    assert got == [(1, 7, 5.0), (2, 7, 4.0), (5, 8, 4.0)]
    assert load.quarantine.count() == 3
    prof = recommend.profile(raw).first().asDict()
    assert prof == {"n_rows_read": 10, "n_ratings": 3, "n_users": 3, "n_items": 2}


def test_rating_and_catalog_files_round_trip(spark, scratch):
    ratings = spark.createDataFrame(
        [(1, 2, 5, dt.datetime(2026, 1, 2, 3, 4, 5, 6)), (1, 3, None, None)],
        "user_id bigint, item_id bigint, rating int, rated_at timestamp",
    )
    src.write_rating_files(ratings, f"{scratch}/r")
    back = sorted(src.read_rating_files(spark, f"{scratch}/r").collect(), key=lambda r: r["item_id"])
    assert back[0]["rated_at"] == dt.datetime(2026, 1, 2, 3, 4, 5, 6) and back[1]["rating"] is None
    # Made-up catalogue lines, one with a bad id.
    with open(f"{scratch}/items.txt", "w", encoding="utf-8") as f:
        f.write("1|Café (1994)|01-Jan-1994|x\n1|Zed (1994)|01-Jan-1994|x\nx9|Bad|01-Jan-1994|x\n2||01-Jan-1994|x\n")
    load = src.load_catalog(src.read_catalog_files(spark, f"{scratch}/items.txt"))
    assert sorted((r["item_id"], r["title"]) for r in load.valid.collect()) == [(1, "Zed (1994)"), (2, None)]
    assert load.quarantine.count() == 1


def test_catalogue_in_latin_1_keeps_its_accents(spark, scratch):
    with open(f"{scratch}/items.txt", "w", encoding="latin-1") as f:
        f.write("1|Café (1994)|01-Jan-1994|x\n")
    titles = recommend.load_catalog_files_job(spark, f"{scratch}/items.txt", f"{scratch}/catalog", "ISO-8859-1")
    assert titles.first()["title"] == "Café (1994)"


def test_ratings_split_spreads_hot_item(spark, sf001):
    split = recommend.ratings_split(spark, sf001)
    hot = {r["split"]: r["count"] for r in split.filter(F.col("item_id") == 7).groupBy("split").count().collect()}
    assert set(hot) == {"train", "validation", "test"}
    assert split.count() == split.select("user_id", "item_id").distinct().count()


def test_profile_approx_within_three_percent(spark, sf001):
    exact = recommend.ratings_profile(spark, sf001).first()
    approx = recommend.ratings_profile_approx(spark, sf001).first()
    assert abs(approx["n_users_approx"] - exact["n_users"]) <= 0.03 * exact["n_users"]
    assert abs(approx["n_items_approx"] - exact["n_items"]) <= 0.03 * exact["n_items"]
    assert approx["n_ratings"] == exact["n_ratings"]


def test_ratings_are_read_as_delivered_in_any_time_zone(spark, scratch):
    lines = ["1\t2\t3.5\t2026-03-08 02:30:00", "1\t3\t4\t881250949", "1\t4\t5\t", "1\t5\tx\t2026-11-01 05:30:00.25"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # both times fall into a change of clocks there
    try:
        read = src.read_rating_files(spark, f"{scratch}/in")
        src.write_rating_files(read, f"{scratch}/out")
        again = src.read_rating_files(spark, f"{scratch}/out")
        got, back = ({r.item_id: (r.rating, r.s) for r in x.selectExpr("*", "unix_millis(rated_at) s").collect()} for x in (read, again))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == back == {2: (3.5, 1772937000000), 3: (4.0, 881250949000), 4: (5.0, None), 5: (None, 1793511000250)}


def test_counts_of_an_empty_table_are_zero(spark):
    raw = spark.createDataFrame([], "user_id long, item_id long, rating int, rated_at timestamp")
    assert recommend.profile(raw).first().n_rows_read == 0
    assert recommend.item_mean_baseline(raw).first().n_total == 0
