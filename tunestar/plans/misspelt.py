"""Catalogue songs meant by plays whose song or artist is misspelt."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.plans.event_reports import unmatched_plays
from tunestar.plans.listening import caseless
from tunestar.session import reliable_checkpoint

MOST_EDITS = 2


def pieces(kind: str, text: Column, edits: int) -> list[Column]:
    """Hashes of ``edits + 1`` equal parts of a text, of which so many edits leave one as it is."""
    length = F.length(text)
    return [_piece(kind, text, length, i, edits, F.lit(0)) for i in range(edits + 1)]


def near_pieces(kind: str, text: Column, edits: int) -> list[Column]:
    """Hashes of which one is among the :func:`pieces` of every text at most ``edits`` edits away.

    Such a text is up to ``edits`` longer or shorter.  If the first part without
    an edit is its ``i``-th, ``i`` edits stand before it and at most
    ``edits - i`` behind it, which bounds how far the part has moved.  Hashes
    that can't be are NULL.
    """
    shifts = [(i, before, behind) for i in range(edits + 1) for before in range(-i, i + 1) for behind in range(i - edits, edits - i + 1)]
    return [_piece(kind, text, F.length(text) - before - behind, i, edits, F.lit(before)) for i, before, behind in shifts]


def _piece(kind: str, text: Column, length: Column, i: int, edits: int, moved: Column) -> Column:
    """Hash of what stands in ``text`` at part ``i`` of a text of that ``length``, moved by so many characters."""
    start, end = (F.floor(length * k / (edits + 1)).cast("int") for k in (i, i + 1))
    inside = (length >= 0) & (start + moved >= 0) & (end + moved <= F.length(text))
    return F.when(inside, F.xxhash64(F.lit(kind), F.lit(i), length, F.substring(text, start + moved + 1, end - start)))


def meeting_points(song: str, artist: str, of: Callable[[str, Column, int], list[Column]]) -> Column:
    """Hashes of which two pairs at most two edits apart share at least one, if one side takes ``pieces`` and the other ``near_pieces``.

    Two edits are one in each text at most, or both in one text while the other
    is equal.
    """
    parts = lambda kind, text, edits: F.array_compact(F.array(*of(kind, F.col(text), edits)))
    artists = parts("artist", artist, 1)
    both = F.flatten(F.transform(parts("song", song, 1), lambda s: F.transform(artists, lambda a: F.xxhash64(s, a))))
    one_song = F.transform(parts("song alone", song, MOST_EDITS), lambda s: F.xxhash64(s, F.col(artist)))
    one_artist = F.transform(parts("artist alone", artist, MOST_EDITS), lambda a: F.xxhash64(a, F.col(song)))
    return F.array_distinct(F.concat(both, one_song, one_artist))


def misspelt_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """For reported songs without a catalogue record, the records one or two typing errors away.

    One row per reported (song, artist) and distinct catalogue (title,
    artist_name): ``edits``, the characters to insert, delete or replace in both
    texts together, and the plays lost.  Case, normalisation form and white
    space at the ends don't count; reported songs that differ from a record in
    these alone are left out, as are those with a NULL.

    No reported song is compared with the whole catalogue: pairs meet at hashes
    of parts of their texts, and are then compared exactly.
    """

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", caseless(text)))

    lost = unmatched_plays(events, catalog).where("song IS NOT NULL AND artist IS NOT NULL")
    known = catalog.select("title", "artist_name").where("title IS NOT NULL AND artist_name IS NOT NULL").distinct()
    lost = lost.select("*", folded("song").alias("song_key"), folded("artist").alias("artist_key"))
    known = known.select("*", folded("title").alias("title_key"), folded("artist_name").alias("name_key"))
    known = reliable_checkpoint(known.withColumn("known_id", F.monotonically_increasing_id()))
    same = known.select(F.col("title_key").alias("song_key"), F.col("name_key").alias("artist_key"))
    lost = lost.join(same, ["song_key", "artist_key"], "left_anti")
    lost = reliable_checkpoint(lost.withColumn("lost_id", F.monotonically_increasing_id()))

    reported = lost.select("lost_id", F.explode(meeting_points("song_key", "artist_key", pieces)).alias("point"))
    recorded = known.select("known_id", F.explode(meeting_points("title_key", "name_key", near_pieces)).alias("point"))
    met = reported.join(recorded, "point").select("lost_id", "known_id").distinct()
    edits = F.levenshtein("song_key", "title_key") + F.levenshtein("artist_key", "name_key")
    pairs = met.join(lost, "lost_id").join(known, "known_id").withColumn("edits", edits)
    return pairs.where(F.col("edits") <= MOST_EDITS).select("song", "artist", "title", "artist_name", "edits", "plays")
