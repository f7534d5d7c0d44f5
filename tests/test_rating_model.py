"""The saved rating model, held-out predictions and recommendations against scoring every pair."""

import math
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from propgraph.operators.recommend import SvdConf, top_items, train_svd
from propgraph.plans import ratings
from propgraph.sources.tables import current_ratings, read_table


def test_model_scores_better_than_the_mean(spark, small_dir):
    rows = ratings.rating_model(spark, small_dir).collect()
    users, pages = ({r.id: r for r in rows if r.kind == kind} for kind in ("user", "page"))
    train = current_ratings(read_table(spark, small_dir, "ratings")).collect()
    rated, wrong, plain = defaultdict(list), 0.0, 0.0
    for r in train:
        u, p = users[r.user_id], pages[r.item_id]
        score = u.mean + u.bias + p.bias + sum(a * b for a, b in zip(u.implicit, p.factors, strict=True))
        wrong += (r.rating - min(5, max(0, score))) ** 2
        plain += (r.rating - u.mean) ** 2
        rated[r.user_id].append(pages[r.item_id].implicit)
    assert wrong < plain and set(rated) == set(users)
    for i, own in rated.items():
        bracket = [p + sum(y[k] for y in own) / math.sqrt(len(own)) for k, p in enumerate(users[i].factors)]
        assert users[i].implicit == pytest.approx(bracket, abs=1e-9)


def test_held_out_ratings_are_the_latest_and_predicted_better_than_by_the_mean(spark, small_dir):
    train = defaultdict(list)
    for r in current_ratings(read_table(spark, small_dir, "ratings")).collect():
        train[r.user_id].append((r.rated_at, r.item_id, r.rating))
    held = {u: max(own)[1:] for u, own in train.items() if len(own) > 1}
    got = {r.user_id: r for r in ratings.rating_holdout_predictions(spark, small_dir).collect()}
    assert {u: (r.item_id, r.rating) for u, r in got.items()} == held
    rest = [x[2] for u, own in train.items() for x in own if u not in held or x[1] != held[u][0]]
    mean = sum(rest) / len(rest)
    assert sum((r.rating - r.prediction) ** 2 for r in got.values()) < sum((r.rating - mean) ** 2 for r in got.values())


def test_recommendations_equal_scoring_all_pairs(spark):
    # Made-up ratings: some users have rated nearly everything, and one has only an empty rating besides.
    made = [(u, i, float((u * i) % 5 + 1)) for u in range(60) for i in range(40) if (u * 7 + i * 3) % (2 + u % 9) < 1 or u == 5 and i < 37]
    train = spark.createDataFrame(made, "user_id bigint, item_id bigint, rating double")
    rated = train.union(spark.createDataFrame([(1, 39, None)], train.schema))
    model = train_svd(train, SvdConf(passes=3, init_scale=2.0))
    seen = {(r.user_id, r.item_id) for r in rated.collect()}
    expected = {}
    scores = model.users.crossJoin(model.items).select("user_id", "item_id", model.raw_score().alias("s")).collect()
    for u in {r.user_id for r in scores}:
        best = sorted((-r.s, r.item_id) for r in scores if r.user_id == u and (u, r.item_id) not in seen)[:10]
        expected |= {(u, n): i for n, (_, i) in enumerate(best, 1)}
    got = top_items(model, rated, 10)
    assert {(r.user_id, r.position): r.item_id for r in got.collect()} == expected
    assert got.where(~F.col("prediction").between(0, 5)).count() == 0


def test_a_training_pass_follows_the_summed_gradients(spark):
    made = [(u, i, float((u * i) % 5 + 1)) for u in range(9) for i in range(7) if (u + i * 3) % 4 or i == 2]  # made-up ratings
    train = spark.createDataFrame(made, "user_id bigint, item_id bigint, rating double")
    conf = SvdConf(passes=0, init_scale=2.0, lr_bias=0.1, lr_factor=0.2, reg_bias=0.3, reg_factor=0.4)
    start, after = train_svd(train, conf), train_svd(train, replace(conf, passes=1))
    users, items = {r.user_id: r for r in start.users.collect()}, {r.item_id: r for r in start.items.collect()}
    moves = defaultdict(float)
    for u, i, rating in made:
        a, b = users[u], items[i]
        err = rating - min(5, max(0, start.mean + a.b_u + b.b_i + a.z0 * b.q0 + a.z1 * b.q1))
        moves["b_u", u] += err - 0.3 * a.b_u
        moves["b_i", i] += err - 0.3 * b.b_i
        for k in "01":
            moves["p" + k, u] += err * b["q" + k] - 0.4 * a["p" + k]
            moves["q" + k, i] += err * a["z" + k] - 0.4 * b["q" + k]
            moves["y" + k, i] += err / math.sqrt(a.n_u) * b["q" + k] - 0.4 * b["y" + k]
    found = {("user_id", r.user_id): r for r in after.users.collect()} | {("item_id", r.item_id): r for r in after.items.collect()}
    for (name, key), move in moves.items():
        kind, rows, count = ("user_id", users, "n_u") if name[0] == "p" or name == "b_u" else ("item_id", items, "n_i")
        n, lr = rows[key][count], 0.1 if name[0] == "b" else 0.2
        assert found[kind, key][name] == pytest.approx(rows[key][name] + (1 - (1 - lr) ** n) / n * move, abs=1e-9)
