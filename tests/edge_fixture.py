"""A hand-checkable fixture: seven events and five song records as raw JSON.

The names, ids and songs are made up for the tests.
"""

import json

EDGE_EVENTS = [
    {"ts": 1541903636796, "userId": "1", "firstName": "Ada", "lastName": "Lee", "gender": "F", "level": "free",
     "page": "NextSong", "song": "Alpha", "artist": "Ann"},
    {"ts": 1541903636999, "userId": "1", "firstName": "Ada", "lastName": "Lee", "gender": "F", "level": "paid",
     "page": "NextSong", "song": "Alpha", "artist": "Bob"},
    {"ts": 1546300799000, "userId": 2, "firstName": "Max", "lastName": "Roe", "gender": "M", "level": "free",
     "page": "NextSong", "song": "Beta", "artist": "Ann"},
    {"ts": 1609459200000, "userId": 2, "firstName": "Max", "lastName": "Roe", "gender": "M", "level": "free",
     "page": "NextSong", "song": "Gamma", "artist": "Cy"},
    {"ts": 1541903700000, "userId": 2, "firstName": "Max", "lastName": "Roe", "gender": "M", "level": "free",
     "page": "NextSong", "song": "alpha", "artist": "Ann"},
    {"ts": 1541903760000, "userId": "", "firstName": None, "lastName": None, "gender": None, "level": "free",
     "page": "Home", "song": None, "artist": None},
    {"ts": None, "userId": 3, "firstName": "Kim", "lastName": "Poe", "gender": "F", "level": "free",
     "page": "Home", "song": "Alpha", "artist": "Ann"},
]

EDGE_SONGS = [
    {"song_id": "SO1", "title": "Alpha", "artist_id": "AR1", "artist_name": "Ann", "artist_location": "Oslo",
     "duration": 218.93179, "year": 2001},
    {"song_id": "SO2", "title": "Beta", "artist_id": "AR1", "artist_name": "Ann", "artist_location": "",
     "duration": 200.5, "year": 0},
    {"song_id": "SO2", "title": "Beta", "artist_id": "AR1", "artist_name": "Ann", "artist_location": "",
     "duration": 200.6, "year": 0},
    {"song_id": "SO3", "title": "Alpha", "artist_id": "AR2", "artist_name": "Bob", "artist_location": None,
     "duration": 99.4, "year": 1999},
    {"song_id": None, "title": "Gamma", "artist_id": None, "artist_name": "Cy", "artist_location": None,
     "duration": 10, "year": 2010},
]


def lines_df(spark, events, file="log_data/2018/11/2018-11-11-events.json"):
    rows = [(file, i + 1, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def song_files_df(spark, songs):
    rows = [(f"song_data/A/A/A/TR{i:04d}.json", s if isinstance(s, str) else json.dumps(s)) for i, s in enumerate(songs)]
    return spark.createDataFrame(rows, "file string, body string")


def default_paths():
    from tunestar.sources.json_staging import default_paths as paths

    return paths()
