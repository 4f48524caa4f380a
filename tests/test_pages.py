import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.operators import features as feat
from verdant.operators import sgd
from verdant.plans import pages as page_queries
from verdant.sources import pages as src

FIELDS = src.raw_fields(True)


def _raw_row(url, urlid, category, numbers, label):
    # Made-up page records in the delivered quoted form.
    values = [f'"{url}"', str(urlid), '"{""title"":""x""}"', f'"{category}"']
    values += [f'"{n}"' for n in numbers] + [f'"{label}"']
    return tuple(values)


def _raw_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in FIELDS)
    return spark.createDataFrame(rows, schema)


def test_cleaning_strips_quotes_and_imputes(spark):
    nums = ["?", "0.5", "-1.2e-05", "12", "+3", ".5", "1.", "0", "0", "0", "0", "0", "0", "1"]
    bad = list(nums)
    bad[3] = "1,5"
    rows = [
        _raw_row("http://a.example/x", 1, "Bus iness", nums, "1"),
        _raw_row("http://b.example/y", 2, "?", bad, "0"),
        _raw_row("http://c.example/z", 3, "x", nums, "2"),
    ]
    load = src.load_pages(_raw_df(spark, rows), labelled=True)
    valid = load.valid.collect()
    assert len(valid) == 1
    v = valid[0]
    assert v["url"] == "http://a.example/x" and v["category"] == "Bus iness"
    assert [v[c] for c in src.NUMERIC_FIELDS[:7]] == [0.0, 0.5, -1.2e-05, 12.0, 3.0, 0.5, 1.0]
    assert v["label"] == 1.0
    reasons = sorted(r["reason"] for r in load.quarantine.collect())
    assert reasons == ["label not 0 or 1", "unreadable number in tag_ratio"]


@pytest.mark.parametrize("text", ["n/a", "", "1,5", "0.3.1", "-", "abc", "NaN", "1e", "Infinity"])
def test_malformed_numbers_are_rejected(spark, text):
    nums = ["1"] * 14
    nums[0] = text
    load = src.load_pages(_raw_df(spark, [_raw_row("u", 1, "c", nums, "1")]), labelled=True)
    assert load.valid.count() == 0 and load.quarantine.count() == 1


def test_tsv_reader_drops_one_header_per_file(spark, scratch):
    raw = _raw_df(spark, [_raw_row("http://a.example/1", 1, "c", ["1"] * 14, "1")])
    src.write_page_files(raw, f"{scratch}/one", labelled=True)
    src.write_page_files(raw, f"{scratch}/two", labelled=True)
    both = src.read_page_files(spark, [f"{scratch}/one", f"{scratch}/two"], labelled=True)
    rows = both.collect()
    assert len(rows) == 2
    assert all(r["url"] == '"http://a.example/1"' for r in rows)
    assert src.load_pages(both, True).valid.count() == 2


def test_tsv_reader_quarantines_wrong_field_count(spark, scratch):
    with open(f"{scratch}/f.tsv", "w") as f:
        f.write("\t".join(FIELDS) + "\n")
        f.write('"u"\t1\t"b"\n')
    load = src.load_pages(src.read_page_files(spark, f"{scratch}/f.tsv", True), True)
    assert load.valid.count() == 0
    rejected = load.quarantine.first()
    assert (rejected["reason"], rejected["line"]) == ("wrong number of fields", '"u"\t1\t"b"')


def test_category_index_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("?",), ("B",)], "category string")
    d = feat.fit_categories(df)
    assert d.categories == ("?", "B", "a", "b")
    idx = {r["category"]: r["category_index"] for r in d.table(spark).collect()}
    assert idx == {"?": 0, "B": 1, "a": 2, "b": 3}
    test = spark.createDataFrame([("a",), ("unseen",)], "category string")
    for c in src.NUMERIC_FIELDS:
        test = test.withColumn(c, F.lit(1.0))
    vecs = {r["category"]: r["features"][: d.size] for r in feat.with_features(test, d, ["category"]).collect()}
    assert vecs == {"a": [0.0, 0.0, 1.0, 0.0], "unseen": [0.0, 0.0, 0.0, 0.0]}


def test_twenty_thousand_categories(spark):
    k = 20_000
    pages = spark.range(k).select(F.format_string("c%05d", "id").alias("category"), *[F.col("id").cast("double").alias(c) for c in src.NUMERIC_FIELDS])
    d = feat.fit_categories(pages)
    assert (d.size, d.categories[-1]) == (k, "c19999")
    vectors = feat.with_features(pages.filter("category < 'c00040'"), d, ["category"])
    scaler = feat.fit_scaler(vectors, d.width, d.size)
    weights = [0.0] * d.width
    weights[7], weights[-1] = 2.0, 1.0
    scaled = feat.standard_scale(vectors, scaler, ["category"]).select("category", "features", sgd.margin(weights, F.col("features")).alias("m"))
    x = np.zeros((40, d.width))
    x[np.arange(40), np.arange(40)], x[:, k:] = 1.0, np.arange(40)[:, None]
    spread = x.std(0, ddof=1)
    z = np.divide(x - x.mean(0), spread, out=np.zeros_like(x), where=spread > 0)
    for r in scaled.collect():
        own = z[int(r["category"][1:])]
        assert np.allclose(r["features"], own) and r["m"] == pytest.approx(own @ weights)


def test_standard_scale_uses_sample_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    scaler = feat.fit_scaler(df, 2)
    assert scaler.means == (2.0, 5.0) and scaler.stds[0] == 1.0 and scaler.stds[1] == 0.0
    out = [r["features"] for r in feat.standard_scale(df, scaler, []).collect()]
    assert sorted(out) == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def _numpy_sgd(x, y, step, iterations):
    w = np.zeros(x.shape[1])
    updates = 0
    for t in range(1, iterations + 1):
        g = ((1 / (1 + np.exp(-(x @ w))) - y)[:, None] * x).mean(axis=0)
        new = w - step / math.sqrt(t) * g
        delta = np.linalg.norm(new - w)
        w = new
        updates += 1
        if updates >= 2 and delta < 0.001 * max(np.linalg.norm(w), 1.0):
            break
    return w


def test_sgd_matches_fixture_and_numpy(spark):
    x = [(1.0, 2.0), (2.0, -1.0), (-1.0, -1.0), (-2.0, 1.0), (0.5, 0.5), (1.0, 1.0)]
    y = [1.0, 1.0, 0.0, 0.0, 0.0, 1.0]
    df = spark.createDataFrame([(list(a), b, i) for i, (a, b) in enumerate(zip(x, y))], "features array<double>, label double, row_key bigint")
    paths = sgd.sgd_paths(df, 2, [(10.0, 1.0)], [5, 60])[0]
    assert paths[5][0] == pytest.approx((3.769478, -0.376236), abs=1e-6)
    assert paths[60][0] == pytest.approx((2.285803, -0.087170), abs=1e-6)
    assert paths[60][0] == pytest.approx(tuple(_numpy_sgd(np.array(x), np.array(y), 10.0, 60)), abs=1e-12)


def test_sgd_grid_runs_are_prefixes_of_longer_runs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + 0.3 * rng.normal(size=200) > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, a)), float(b), i) for i, (a, b) in enumerate(zip(x, y))],
                               "features array<double>, label double, row_key bigint")
    together = sgd.sgd_paths(df, 3, [(10.0, 0.5), (50.0, 1.0)], [5, 10])
    alone = sgd.sgd_paths(df, 3, [(10.0, 0.5)], [5])
    assert together[0][5][0] == pytest.approx(alone[0][5][0], abs=1e-12)
    assert together[1][10][0] == pytest.approx(tuple(_numpy_sgd(x, y, 50.0, 10)), abs=1e-9)


def test_zero_margin_is_class_zero(spark):
    df = spark.createDataFrame([([1.0, -1.0],), ([2.0, 0.0],)], "features array<double>")
    m = sgd.LinearModel((1.0, 1.0))
    got = [r["p"] for r in df.select(m.prediction(F.col("features")).alias("p")).collect()]
    assert got == [0.0, 1.0]


def test_split_is_stable_and_balanced(spark):
    df = spark.range(20000).select(F.concat(F.lit("http://p.example/"), F.col("id").cast("string")).alias("url"))
    from verdant.functions.splits import split_name

    a = df.select("url", split_name(F.col("url")).alias("s"))
    b = df.repartition(7).select("url", split_name(F.col("url")).alias("s"))
    assert a.exceptAll(b).count() == 0
    shares = {r["s"]: r["count"] / 20000 for r in a.groupBy("s").count().collect()}
    assert abs(shares["train"] - 0.8) < 0.01 and abs(shares["validation"] - 0.1) < 0.01


def test_tree_tuning_grid_and_predictions(spark, sf001):
    trials = page_queries.tree_tune(spark, sf001).collect()
    assert len(trials) == 50 and sum(t["is_best"] for t in trials) == 1
    best = max(trials, key=lambda t: (t["auc"] if t["auc"] is not None else -1, t["trial"]))
    assert best["is_best"]
    assert (trials[0]["impurity"], trials[0]["max_depth"], trials[0]["max_bins"]) == ("gini", 3, 3)
    assert (trials[49]["impurity"], trials[49]["max_depth"], trials[49]["max_bins"]) == ("entropy", 20, 100)


def test_tree_fits_training_rows(spark, sf001):
    rows = page_queries.tree_train(spark, sf001).collect()
    correct = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    majority = max(sum(r["label"] for r in rows), sum(1 - r["label"] for r in rows)) / len(rows)
    assert correct >= majority


def test_logreg_tuning_grid(spark, sf001):
    trials = page_queries.logreg_tune(spark, sf001).collect()
    assert len(trials) == 36 and sum(t["is_best"] for t in trials) == 1
    assert (trials[0]["num_iterations"], trials[0]["step_size"], trials[0]["mini_batch_fraction"]) == (5, 10.0, 0.5)
    assert (trials[35]["num_iterations"], trials[35]["step_size"], trials[35]["mini_batch_fraction"]) == (60, 100.0, 1.0)
