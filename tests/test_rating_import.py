"""Importing rating and catalogue files as delivered: strict values, kept lines, titles."""

from __future__ import annotations


import pytest
from verdant.plans import recommend

# Made-up lines; those of user 9 are unreadable.
RATINGS = """1\t7\t3.5\t1767225600\tweb
1\t7\t4.5\t1767225600\tweb\textra
1\t7\t0.5\t\tweb
1\t8\t-0.5\t
2\t7\t.5e1\t-1\tweb
9\t7\tNaN\t1\tweb
9\t7\tInfinity\t1\tweb
9\t7\t5d\t1\tweb
9\t7\t1e999\t1\tweb
9\t7\t\t1\tweb
9\t7
9.0\t7\t4\t1\tweb
0\t7\t4\t1\tweb
9\t2147483648\t4\t1\twéb
2147483647\t2147483647\t1\tsoon\tweb

"""
CATALOG = "7|Café (1994)|01-Jan-1994\n7|Cafz (1994)|\n7||\n8||\nx|Lost|\n2147483648|Far|\n9|No|x\n"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_delivered_files_become_titled_ratings(spark, scratch, zone):
    for name, text in (("ratings", RATINGS), ("catalog", CATALOG)):
        with open(f"{scratch}/{name}.txt", "w", encoding="latin-1") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        job = recommend.import_ratings_job(spark, f"{scratch}/ratings.txt", f"{scratch}/catalog.txt", f"{scratch}/out", "ISO-8859-1", "ISO-8859-1")
        got = {(r.user_id, r.item_id): (r.rating, r.at, r.title) for r in job.selectExpr("*", "unix_seconds(rated_at) AS at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    best = "Café (1994)"  # é sorts behind z
    assert got == {(1, 7): (4.5, 1767225600, best), (1, 8): (-0.5, None, None), (2, 7): (5.0, -1, best), (2147483647, 2147483647): (1.0, None, None)}
    rejected = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/out/ratings/quarantine").collect()}
    lines = RATINGS.splitlines()
    assert set(rejected) == set(lines[5:14]) and rejected[lines[5]] == "unreadable rating" and "item_id" in rejected[lines[13]]
    assert {r.line for r in spark.read.parquet(f"{scratch}/out/catalog/quarantine").collect()} == {"x|Lost|", "2147483648|Far|"}
