"""Schemas of the raw inputs and of the star tables.

Raw names follow the source files (camelCase log keys); staged and star names are
snake_case.  ``REQUIRED`` lists the columns that must never be null in each star table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def struct(fields: list[tuple[str, T.DataType]], required: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


# One JSON record of a song file, keys in file order.
SONG_RECORD = struct([
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
])

# One JSON line of the listening log, raw key names.
LOG_RECORD = struct([
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
])

# Raw log key -> staged column name and type.
LOG_STAGE_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("artist", "artist", S), ("auth", "auth", S), ("firstName", "first_name", S),
    ("gender", "gender", S), ("itemInSession", "item_in_session", I),
    ("lastName", "last_name", S), ("length", "length", D), ("level", "level", S),
    ("location", "location", S), ("method", "method", S), ("page", "page", S),
    ("registration", "registration", D), ("sessionId", "session_id", I), ("song", "song", S),
    ("status", "status", I), ("ts", "ts", L), ("userAgent", "user_agent", S),
    ("userId", "user_id", I),
]

STAGED_LOG = struct([(staged, t) for _, staged, t in LOG_STAGE_COLUMNS])

# Column order of the headed event CSV files.
EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]

USERS = struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)],
               required=("user_id",))
SONGS = struct([("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)],
               required=("song_id", "title"))
ARTISTS = struct([("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)],
                 required=("artist_id", "name"))
TIME = struct([("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
               ("year", I), ("weekday", I)], required=("start_time",))
SONGPLAYS = struct([
    ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
], required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"))

STAR_TABLES: dict[str, T.StructType] = {
    "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME, "songplays": SONGPLAYS,
}

REQUIRED: dict[str, list[str]] = {
    name: [f.name for f in schema.fields if not f.nullable] for name, schema in STAR_TABLES.items()
}

FACT_COLUMNS = [f.name for f in SONGPLAYS.fields]
