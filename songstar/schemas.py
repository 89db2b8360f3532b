"""Field lists and schemas of the inputs and of the tables the jobs build."""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen keys of an activity-log event, in the order of the staging table.
EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# Staging column types of the event keys (staging names are the keys in lower case).
EVENT_STAGING_TYPES = {
    "artist": "string", "auth": "string", "firstName": "string",
    "gender": "string", "itemInSession": "int", "lastName": "string",
    "length": "double", "level": "string", "location": "string",
    "method": "string", "page": "string", "registration": "double",
    "sessionId": "int", "song": "string", "status": "int", "ts": "bigint",
    "userAgent": "string", "userId": "int",
}

# Header of the per-day CSV exports of events: the event keys without userAgent.
CSV_EVENT_HEADER = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userId",
]

# The eleven fields of the quoted play extract, as (output name, CSV header name).
EXTRACT_FIELDS = [
    ("artist", "artist"), ("first_name", "firstName"), ("gender", "gender"),
    ("item_in_session", "itemInSession"), ("last_name", "lastName"),
    ("length", "length"), ("level", "level"), ("location", "location"),
    ("session_id", "sessionId"), ("song", "song"), ("user_id", "userId"),
]

# The ten keys of a song record and their declared types.
SONG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Star tables, as DDL column lists.
SONGPLAYS_DDL = (
    "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, "
    "song_id string, artist_id string, session_id int, location string, "
    "user_agent string"
)
HASHED_SONGPLAYS_DDL = SONGPLAYS_DDL.replace("songplay_id bigint", "songplay_id string")
USERS_DDL = "user_id int, first_name string, last_name string, gender string, level string"
SONGS_DDL = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS_DDL = "artist_id string, name string, location string, latitude double, longitude double"
TIME_DDL = (
    "start_time timestamp_ntz, hour int, day int, week int, month int, "
    "year int, weekday string"
)

SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Staging tables of the warehouse and scheduled loads.
STAGING_EVENTS_DDL = ", ".join(
    f"{k.lower()} {t}" for k, t in EVENT_STAGING_TYPES.items()
)
STAGING_SONGS_DDL = (
    "num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, "
    "song_id string, title string, duration double, year int"
)

# Question-keyed lookup tables.
SONG_SESSION_DDL = (
    "session_id int, item_in_session int, artist string, song_title string, "
    "song_length float"
)
SONG_PLAYLIST_SESSION_DDL = (
    "user_id int, session_id int, item_in_session int, artist string, "
    "song string, first_name string, last_name string"
)
USER_SONG_DDL = "song string, user_id int, first_name string, last_name string"
