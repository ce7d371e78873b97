"""The random walk over listeners and artists against a dense matrix."""

import numpy as np

from data_folders import data_dir
from tunestar import jobs
from tunestar.plans import related
from tunestar.plans.related import audiences, related_artists


def dense(pairs, restart=0.15):
    users, artists = (sorted({p[i] for p in pairs}) for i in (0, 1))
    heard = np.zeros((len(users), len(artists)))
    for user, artist in pairs:
        heard[users.index(user), artists.index(artist)] = 1
    listeners = heard.sum(0)
    move = (heard / listeners).T @ (heard / heard.sum(1, keepdims=True))
    start = np.zeros(len(artists))
    start[np.argmax(listeners)] = 1
    score = np.linalg.solve(np.eye(len(artists)) - (1 - restart) * move.T, restart * start)
    return {a: (int(n), s, s * len(pairs) / n) for a, n, s in zip(artists, listeners, score)}


def assert_close(rows, want):
    assert {r["artist_id"]: r["listeners"] for r in rows} == {a: w[0] for a, w in want.items()}
    for r in rows:
        assert np.allclose((r["score"], r["lift"]), want[r["artist_id"]][1:], atol=1e-7)


def test_scores_equal_those_of_a_dense_matrix(spark):
    folder = data_dir("sf0.001")
    heard = audiences(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("play_log", "song_catalog")))
    rows = jobs.related_artists(spark, folder).collect()
    assert_close(rows, dense([tuple(r) for r in heard.collect()]))
    assert abs(sum(r["score"] for r in rows) - 1) < 1e-9


def test_artists_out_of_reach_have_no_score(spark):
    pairs = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "x"), (4, "x"), (4, "y"), (5, "b")]
    rows = related_artists(spark.createDataFrame(pairs, "user_id int, artist_id string")).collect()
    assert_close(rows, dense(pairs))
    assert {r["artist_id"] for r in rows if r["score"] == 0} == {"x", "y"}
    assert related_artists(spark.createDataFrame([], "user_id int, artist_id string")).count() == 0


def test_a_move_copies_sums_and_shuffles_no_pairs(spark, monkeypatch):
    plans = []
    store = related.reliable_checkpoint
    monkeypatch.setattr(related, "reliable_checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    pairs = [(user, artist) for user in range(20) for artist in "abcd"[: 1 + user % 4]]
    related_artists(spark.createDataFrame(pairs, "user_id int, artist_id string"))
    moves = [plan for plan in plans if "passed" in plan]
    assert moves and all("BroadcastHashJoin" in plan and "Window" not in plan for plan in moves)
