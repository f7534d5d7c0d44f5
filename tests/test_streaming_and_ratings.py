"""Streaming jobs against batch answers, restart behaviour, and SVD++."""

import datetime as dt
import math

import pytest

from propgraph.operators.recommend import SvdConf, svd_plus_plus
from propgraph.streaming.follows import FOLLOW_SCHEMA, daily_new_follows, edge_upsert, mutual_follows, running_in_degree

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


# Made-up follow events: a repeated row, a row three days late, a NULL relation,
# a NULL weight tying on time with a real weight, and a case variant of a relation.
FIRST = [
    (1, 2, "follows", 3, ts(1), ts(1, 1)),
    (1, 2, "follows", 3, ts(1), ts(1, 1)),
    (3, 2, "Follows ", 5, ts(1, 5), ts(1, 6)),
    (4, 2, "mentions", None, ts(2), ts(2, 1)),
    (4, 2, "mentions", 7, ts(2), ts(2, 1)),
    (5, 1, None, 1, ts(2, 3), ts(2, 4)),
]
SECOND = [
    (6, 2, "follows", 2, ts(1, 2), ts(4, 3)),  # more than two days late
    (1, 2, "follows", 9, ts(3), ts(3, 1)),
    (7, 1, "is-friends-with", 4, ts(3, 2), ts(3, 2)),
]


def write(spark, rows, path):
    spark.createDataFrame(rows, FOLLOW_SCHEMA).coalesce(1).write.parquet(path)


def test_in_degree_counts_on_time_rows_once_and_resumes(spark, tmp_path):
    src = tmp_path / "follows"
    write(spark, FIRST, str(src / "part1"))
    folder = str(src / "part1")
    first = {r.id: r.in_degree for r in running_in_degree(spark, folder, "*.parquet").collect()}
    assert first == {2: 4, 1: 1}
    again = {r.id: r.in_degree for r in running_in_degree(spark, folder, "*.parquet").collect()}
    assert again == first  # a second run over the same input adds nothing


def test_a_replaced_file_gives_the_new_answer(spark, tmp_path):
    folder = tmp_path / "stream"
    folder.mkdir()
    for name, rows in {"a": FIRST, "b": FIRST + SECOND}.items():
        write(spark, rows, str(tmp_path / name))
        part = next(p for p in (tmp_path / name).iterdir() if p.suffix == ".parquet")
        (folder / "follows.parquet").write_bytes(part.read_bytes())
        found = {r.id: r.in_degree for r in running_in_degree(spark, str(folder), "*.parquet").collect()}
        assert found == {"a": {2: 4, 1: 1}, "b": {2: 5, 1: 2}}[name]


def test_mutual_follows_meet_in_any_order_of_files(spark, tmp_path):
    # Made-up follows: both directions in different files, far apart, repeated, of another relation, and of oneself.
    parts = [
        [(1, 2, "follows", 1, ts(9), ts(9)), (3, 3, "follows", 1, ts(1), ts(1)), (4, 5, "mentions", 1, ts(1), ts(1))],
        [(2, 1, " Follows", 1, ts(2), ts(20)), (1, 2, "follows", 1, ts(5), ts(5)), (5, 4, "follows", 1, ts(1), ts(1))],
        [(4, 5, "FOLLOWS", None, ts(7), ts(7)), (2, 1, "follows", 1, ts(3), ts(3))],
    ]
    for order in ([0, 1, 2], [2, 1, 0]):
        folder = tmp_path / f"stream{order[0]}"
        folder.mkdir()
        for i in order:
            write(spark, parts[i], str(tmp_path / f"{order[0]}-{i}"))
            part = next(p for p in (tmp_path / f"{order[0]}-{i}").iterdir() if p.suffix == ".parquet")
            (folder / f"{i}.parquet").write_bytes(part.read_bytes())
            found = mutual_follows(spark, str(folder), "*.parquet")
        got = {(r.account_a, r.account_b): r.mutual_since.replace(tzinfo=UTC) for r in found.collect()}
        assert got == {(1, 2): ts(5), (4, 5): ts(7)}


def test_streams_pick_up_new_files_without_recounting(spark, tmp_path):
    folder = tmp_path / "stream"
    folder.mkdir()
    write(spark, FIRST, str(tmp_path / "a"))
    write(spark, SECOND, str(tmp_path / "b"))
    # move the single part files into one stream folder, one after the other
    part_a = next(p for p in (tmp_path / "a").iterdir() if p.suffix == ".parquet")
    part_b = next(p for p in (tmp_path / "b").iterdir() if p.suffix == ".parquet")
    (folder / "1.parquet").write_bytes(part_a.read_bytes())
    before = {r.id: r.in_degree for r in running_in_degree(spark, str(folder), "*.parquet").collect()}
    assert before == {2: 4, 1: 1}
    (folder / "2.parquet").write_bytes(part_b.read_bytes())
    after = {r.id: r.in_degree for r in running_in_degree(spark, str(folder), "*.parquet").collect()}
    assert after == {2: 5, 1: 2}

    days = {(r.day.isoformat(), r.rel): r.n for r in daily_new_follows(spark, str(folder), "*.parquet").collect()}
    assert days == {
        ("2024-03-01", "follows"): 2,
        ("2024-03-02", "mentions"): 2,
        ("2024-03-02", None): 1,
        ("2024-03-03", "follows"): 1,
        ("2024-03-03", "is-friends-with"): 1,
    }

    edges = {(r.src, r.dst, r.rel): r for r in edge_upsert(spark, str(folder), "*.parquet").collect()}
    assert edges[(1, 2, "follows")].events == 2
    assert edges[(1, 2, "follows")].last_weight == 9
    assert edges[(4, 2, "mentions")].last_weight == 7
    assert edges[(4, 2, "mentions")].events == 2
    assert edges[(6, 2, "follows")].events == 1  # late rows still apply to the edge table
    assert (5, 1, None) in edges


RATINGS = [(1, 11, 5.0), (1, 12, 4.0), (2, 12, 5.0), (2, 13, 5.0), (3, 11, 5.0), (3, 13, 2.0), (4, 11, 4.0), (4, 12, 4.0)]


def rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_svd_plus_plus_beats_the_mean_and_repeats(spark):
    df = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double")
    predictions, mean = svd_plus_plus(df, SvdConf(seed=3))
    assert mean == pytest.approx(4.25)
    rows = predictions.collect()
    assert len(rows) == len(RATINGS)
    assert all(0.0 <= r.prediction <= 5.0 for r in rows)
    assert rmse([(r.rating, r.prediction) for r in rows]) < rmse([(r.rating, mean) for r in rows])
    untrained, _ = svd_plus_plus(df, SvdConf(seed=3, passes=0))
    assert rmse([(r.rating, r.prediction) for r in rows]) < rmse([(r.rating, r.prediction) for r in untrained.collect()])
    again, _ = svd_plus_plus(df, SvdConf(seed=3))
    first = {(r.user_id, r.item_id): r.prediction for r in rows}
    for r in again.collect():
        assert r.prediction == pytest.approx(first[(r.user_id, r.item_id)], abs=1e-12)


@pytest.mark.parametrize("job", [edge_upsert, running_in_degree])
def test_seen_rows_take_few_files_however_many_days(spark, tmp_path, monkeypatch, job):
    # Made-up follow events, one a day.
    times = [dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(days=i) for i in range(300)]
    write(spark, [(i, 1, "follows", 1, t, t) for i, t in enumerate(times)], str(tmp_path / "follows"))
    monkeypatch.setattr("propgraph.session.checkpoint_root", lambda _: str(tmp_path / "state"))
    rows = job(spark, str(tmp_path / "follows"), "*.parquet").collect()
    assert len(rows) == (300 if job is edge_upsert else 1)
    assert 0 < len(list((tmp_path / "state").glob("**/seen/**/*.parquet"))) < 20
