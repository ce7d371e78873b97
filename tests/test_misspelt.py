"""Misspelt songs against a comparison of every reported song with every record."""

from data_folders import data_dir
from pyspark.sql import functions as F

from tunestar import jobs
from tunestar.plans.event_reports import unmatched_plays
from tunestar.plans.listening import caseless
from tunestar.plans.misspelt import meeting_points, misspelt_songs, near_pieces, pieces


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(lost, known):
    found = set()
    for song, artist, plays in lost:
        near = set()
        for title, name in known:
            sides = (caseless(song), caseless(title)), (caseless(artist), caseless(name))
            if sum(abs(len(a) - len(b)) for a, b in sides) <= 2 and (edits := sum(distance(a, b) for a, b in sides)) <= 2:
                near.add((song, artist, title, name, edits, plays))
        if all(n[4] for n in near):
            found |= near
    return found


def test_every_record_within_two_edits_is_found(spark):
    # Invented titles and misspellings; plain letters, so that folding doesn't change their number.
    known = [("Blue Moon", "Ann Lee"), ("Blue Noon", "Ann Lee"), ("Go", "U2"), ("", "X"), ("Aa", "Aa"), ("Blue Moon", "Ann Lee")]
    heard = ["Blue Mon", "blue moon", "Bleu Moon", "Blue Moo", "Bluemon", "Blue Moon!!", "G", "", "Goo", "aaaa", None]
    plays = [("NextSong", s, a) for s in heard for a in ("Ann Lee", "An Lee", "Ann Leee!", "U2", "u", "", "aa", None)]
    events = spark.createDataFrame(plays + plays[:5], "page string, song string, artist string")
    catalog = spark.createDataFrame(known, "title string, artist_name string")
    lost = [r for r in unmatched_plays(events, catalog).collect() if None not in (r["song"], r["artist"])]
    got = [tuple(r) for r in misspelt_songs(events, catalog).collect()]
    assert len(got) == len(set(got)) > 20
    assert set(got) == all_pairs(lost, set(known))


def test_reported_songs_of_the_log(spark):
    rows = jobs.misspelt_songs(spark, data_dir("sf0.001")).collect()
    assert all(1 <= r["edits"] <= 2 and r["plays"] > 0 for r in rows)


def test_long_texts_meet_at_few_points(spark):
    pair = spark.createDataFrame([("ab" * 128, "cd" * 128)], "song string, artist string")
    for of, most in ((pieces, 10), (near_pieces, 74)):
        assert 0 < pair.select(F.size(meeting_points("song", "artist", of))).first()[0] <= most
