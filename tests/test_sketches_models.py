import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricelens.operators import history, identity, models, sketches
from pricelens.schemas import OBSERVATION_SCHEMA
from pricelens.sources.tables import read_observations

SCALES = ["sf0.01", "odd"]


def obs_at(spark, scale):
    return read_observations(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_bounds(spark, scale):
    obs = obs_at(spark, scale)
    exact = {r[0]: r[1] for r in obs.groupBy("category").agg(F.count_distinct("product_id")).collect()}
    est = {r.category: r.est_products for r in sketches.approx_products_per_category(obs).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] >= 1 and abs(est[k] - v) <= 0.05 * v
    day = F.to_date(F.col("scraped_at").cast("timestamp_ntz"))
    exact = {r[0]: r[1] for r in obs.groupBy(day).agg(F.count_distinct("product_id")).collect()}
    est = {r.price_date: r.est_products for r in sketches.approx_daily_distinct_products(obs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_rank_error(spark, scale):
    obs = obs_at(spark, scale)
    prices = defaultdict(list)
    for r in obs.filter("price IS NOT NULL").select("category", "price").collect():
        prices[r.category].append(r.price)
    got = {r.category: r for r in sketches.approx_price_quantiles(obs).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        r = got[cat]
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            slack = max(0.01 * n, 1)
            assert lo <= q * n + slack and hi >= q * n - slack, (cat, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_busiest_products(spark, scale):
    obs = obs_at(spark, scale)
    n = obs.count()
    exact = {r[0]: r[1] for r in obs.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_observations for r in sketches.approx_busiest_products(obs).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for name, pid in pairs:
        by_name[name].append(pid)
        find(pid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for pid in parent:
        members[find(pid)].append(pid)
    return {pid: (min(ms), len(ms)) for ms in members.values() for pid in ms}


def test_identity_groups_chain(spark):
    rows = [
        (pid, name, "c", 1.0, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s")
        for pid, name in [("D", "x"), ("C", "x"), ("C", "y"), ("B", "y"), ("B", "z"), ("A", "z"), ("E", "w"), ("F", "X")]
    ]
    got = {r.product_id: (r.group_id, r.group_size) for r in identity.identity_groups(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 1), "F": ("F", 1)}


@pytest.mark.parametrize("scale", SCALES)
def test_identity_groups_match_union_find(spark, scale):
    obs = obs_at(spark, scale)
    pairs = [tuple(r) for r in obs.select("product_name", "product_id").distinct().collect()]
    want = union_find_groups(pairs)
    got = {r.product_id: (r.group_id, r.group_size) for r in identity.identity_groups(obs).collect()}
    assert got == want


def _category_truth(obs):
    """Per name with NULL-category rows: the agreed normalised majority category of its ids."""
    rows = obs.select("product_id", "product_name", "category").collect()
    per_id = defaultdict(Counter)
    ids_of = defaultdict(set)
    missing = set()
    for r in rows:
        ids_of[r.product_name].add(r.product_id)
        if r.category is None:
            missing.add(r.product_name)
        else:
            per_id[r.product_id][r.category.strip().lower()] += 1
    truth = {}
    for name in missing:
        votes = {per_id[i].most_common(1)[0][0] for i in ids_of[name] if per_id[i]}
        if len(votes) == 1:
            truth[name] = votes.pop()
    return truth


@pytest.mark.parametrize("scale", SCALES)
def test_category_from_name_quality(spark, scale):
    obs = obs_at(spark, scale)
    got = {r.product_name: r.predicted_category for r in models.category_from_name(obs).collect()}
    missing = {r[0] for r in obs.filter("category IS NULL").select("product_name").distinct().collect()}
    assert set(got) == missing
    top = [r.category for r in obs.filter("category IS NOT NULL").groupBy("category").count().orderBy(F.desc("count")).limit(12).collect()]
    assert all(v in top for v in got.values())
    truth = _category_truth(obs)
    hits = sum(1 for name, c in truth.items() if got[name].strip().lower() == c)
    assert hits >= 0.9 * len(truth)


def test_category_model_held_out(spark, sf_dir):
    obs = read_observations(spark, sf_dir)
    vocab = models.category_vocabulary(obs)
    pairs = models.name_training_set(obs, vocab)
    names = pairs.select("product_name").distinct()
    train_names, test_names = names.randomSplit([0.8, 0.2], seed=7)
    model = models.train_category_model(pairs.join(train_names, "product_name"))
    test = pairs.join(test_names, "product_name")
    scored = model.predict(test.select("product_name").distinct()).join(test, "product_name")
    acc = scored.agg(F.avg((F.col("predicted_category") == F.col("label_category")).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_drop_forecast_beats_baseline(spark, sf_dir):
    hist = history.price_history(read_observations(spark, sf_dir))
    feats = models.forecast_features(hist).filter("label IS NOT NULL")
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    model = models.forecast_pipeline().fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    base = test.agg(F.avg("label")).collect()[0][0]
    assert acc > max(base, 1 - base) + 0.05
    out = models.price_drop_forecast(hist)
    assert out.count() == hist.select("product_id").distinct().count()
    assert out.filter("drop_probability < 0 OR drop_probability > 1").count() == 0


def test_identity_groups_long_chain(spark):
    # A chain of 300 ids, each sharing one name with the next: 300 links deep.
    n = 300
    rows = []
    for i in range(n):
        pid = f"P{i:04d}"
        rows.append((pid, f"name-{i}", "c", 1.0, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s"))
        if i + 1 < n:
            rows.append((pid, f"name-{i + 1}", "c", 1.0, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s"))
    got = identity.identity_groups(spark.createDataFrame(rows, OBSERVATION_SCHEMA).repartition(4))
    assert got.filter("group_id != 'P0000' OR group_size != 300").count() == 0
    assert got.count() == n
