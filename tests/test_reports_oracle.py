"""Reports and builds compared row for row with DuckDB over the same tables."""

import pytest

from data_folders import data_dir
from oracle import assert_same, duck
from tunestar import jobs
from tunestar.plans import analytics, event_reports, listening, star
from tunestar.tables import EVENT_COLUMNS

EVENT_LOG_COLUMNS = EVENT_COLUMNS + ["arrived_at"]

CASES = [
    ("users_dimension", jobs.users_dimension, star.BUILD_USERS_SQL, None),
    ("songs_dimension", jobs.songs_dimension, star.BUILD_SONGS_SQL, None),
    ("artists_dimension", jobs.artists_dimension, star.BUILD_ARTISTS_SQL, None),
    ("time_dimension", jobs.time_dimension, star.BUILD_TIME_SQL, None),
    ("top_songs", jobs.top_songs, analytics.TOP_SONGS_SQL, ["title", "play_count"]),
    ("daily_plays", jobs.daily_plays, analytics.DAILY_PLAYS_SQL, ["play_date"]),
    ("most_active_users", jobs.most_active_users, analytics.MOST_ACTIVE_USERS_SQL, ["user_id", "play_count"]),
    ("songs_by_user", jobs.songs_by_user, analytics.SONGS_BY_USER_SQL, ["user_id", "title"]),
    ("top_artists", jobs.top_artists, analytics.TOP_ARTISTS_SQL, ["artist_id"]),
    ("plays_by_hour", jobs.plays_by_hour, analytics.PLAYS_BY_HOUR_SQL, None),
    ("plays_by_weekday", jobs.plays_by_weekday, analytics.PLAYS_BY_WEEKDAY_SQL, None),
    ("plays_by_level", jobs.plays_by_level, analytics.PLAYS_BY_LEVEL_SQL, None),
    ("sort_rows", jobs.sort_rows, analytics.SORT_ROWS_SQL, ["year", "title"]),
    ("group_count", jobs.group_count, event_reports.GROUP_COUNT_SQL, None),
    ("group_by_expression", jobs.group_by_expression, event_reports.GROUP_BY_EXPRESSION_SQL, None),
    ("top_k", jobs.top_k, event_reports.TOP_K_SQL, ["session_id"]),
    ("epoch_ms_to_timestamp", jobs.epoch_ms_to_timestamp_report, event_reports.EPOCH_MS_TO_TIMESTAMP_SQL, None),
    ("date_parts", jobs.date_parts, event_reports.DATE_PARTS_SQL, None),
    ("cast_to_date", jobs.cast_to_date, event_reports.CAST_TO_DATE_SQL, None),
    ("daily_active_users", jobs.daily_active_users, event_reports.DAILY_ACTIVE_USERS_SQL, None),
    ("page_counts_by_day", jobs.page_counts_by_day, event_reports.PAGE_COUNTS_BY_DAY_SQL, None),
    ("session_summary", jobs.session_summary, event_reports.SESSION_SUMMARY_SQL, None),
    (
        "duplicate_event_report",
        jobs.duplicate_event_report,
        event_reports.duplicate_event_report_sql(EVENT_LOG_COLUMNS),
        None,
    ),
    ("null_profile", jobs.null_profile, event_reports.null_profile_sql(EVENT_LOG_COLUMNS), None),
    ("unmatched_plays", jobs.unmatched_plays, event_reports.UNMATCHED_PLAYS_SQL, None),
    ("catalog_fanout", jobs.catalog_fanout, event_reports.CATALOG_FANOUT_SQL, None),
    ("distinct_rows", jobs.distinct_rows, jobs.DISTINCT_ROWS_SQL, None),
    ("project_rename", jobs.project_rename, jobs.PROJECT_RENAME_SQL, None),
    ("project_derived", jobs.project_derived, jobs.PROJECT_DERIVED_SQL, None),
    ("filter_equals", jobs.filter_equals, jobs.FILTER_EQUALS_SQL, None),
    ("filter_not_null", jobs.filter_not_null, jobs.FILTER_NOT_NULL_SQL, None),
    ("join_composite", jobs.join_composite, jobs.JOIN_COMPOSITE_SQL, None),
    ("join_replicated", jobs.join_replicated, jobs.JOIN_REPLICATED_SQL, None),
    ("join_star", jobs.join_star, jobs.JOIN_STAR_SQL, None),
    ("user_level_changes", jobs.user_level_changes, event_reports.USER_LEVEL_CHANGES_SQL, None),
    ("peak_concurrent_plays", jobs.peak_concurrent_plays, listening.PEAK_CONCURRENT_PLAYS_SQL, None),
    ("artist_plays_by_level", jobs.artist_plays_by_level, analytics.ARTIST_PLAYS_BY_LEVEL_SQL, None),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("name,job,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, con, name, job, sql, ordered_by):
    df = job(spark, data_dir(scale))
    assert_same(df, con, sql, ordered_by)
