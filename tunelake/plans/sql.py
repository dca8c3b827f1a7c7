"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables as named views.

Each constant states in plain SQL what the job of the same name returns; the tests run
both and compare the results.  Shared definitions (plays, the fact, the dimensions) are
common table expressions composed below.
"""

from __future__ import annotations


def _blank_null(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\s*$') THEN NULL ELSE {col} END"


_UID = "try_cast(userId AS INTEGER)"

PLAYS_CTE = "plays AS (SELECT * FROM listen_events WHERE page = 'NextSong')"

SONGS_CTE = """songs_dim AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file NULLS FIRST, title NULLS FIRST,
      artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL AND title IS NOT NULL) WHERE rn = 1)"""

ARTISTS_CTE = f"""artists_dim AS (
  SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, {_blank_null('artist_location')} AS location,
      artist_latitude AS latitude, artist_longitude AS longitude,
      row_number() OVER (PARTITION BY artist_id ORDER BY src_file NULLS FIRST, artist_name NULLS FIRST,
        {_blank_null('artist_location')} NULLS FIRST, artist_latitude NULLS FIRST,
        artist_longitude NULLS FIRST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL) WHERE rn = 1)"""


def _users_cte(name: str, where: str) -> str:
    return f"""{name}_rows AS (SELECT *, {_UID} AS uid FROM listen_events WHERE {where}),
{name}_first AS (SELECT uid, firstName, lastName, gender, row_number() OVER (PARTITION BY uid ORDER BY
    ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST, src_file NULLS FIRST,
    (level <> 'paid') NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST,
    level NULLS FIRST) AS rn FROM {name}_rows),
{name}_last AS (SELECT uid, level, row_number() OVER (PARTITION BY uid ORDER BY
    ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, src_file DESC NULLS LAST,
    (level = 'paid') DESC NULLS LAST, level DESC NULLS LAST) AS rn FROM {name}_rows),
{name} AS (SELECT f.uid AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender,
    l.level FROM {name}_first f JOIN {name}_last l ON f.uid = l.uid AND f.rn = 1 AND l.rn = 1)"""


_PLAY_USER = f"page = 'NextSong' AND {_UID} IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL"

USERS_CTE = _users_cte("users_dim", _PLAY_USER)

TIME_CTE = """time_dim AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
    CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
    CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
  FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL))"""

FACT_ROWS_CTE = f"""fact_rows AS (
  SELECT epoch_ms(e.ts) AS start_time, try_cast(e.userId AS INTEGER) AS user_id, e.level, c.song_id,
    c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e JOIN song_catalog c ON e.song = c.title AND e.artist = c.artist_name
  WHERE e.page = 'NextSong' AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL AND e.ts IS NOT NULL
    AND try_cast(e.userId AS INTEGER) IS NOT NULL)"""

_FACT_ORDER = ("start_time NULLS FIRST, session_id NULLS FIRST, user_id NULLS FIRST, song_id NULLS FIRST, "
               "level NULLS FIRST, artist_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST")

FACT_CTE = f"""{FACT_ROWS_CTE},
fact AS (SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT) AS songplay_id, * FROM fact_rows)"""

EXACT_BEST_CTE = """cat_ids AS (SELECT title, artist_name, duration, song_id, artist_id FROM song_catalog
    WHERE song_id IS NOT NULL),
best_song AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM cat_ids GROUP BY 1, 2, 3),
best AS (SELECT b.title, b.artist_name, b.duration, b.song_id, min(c.artist_id) AS artist_id
  FROM best_song b JOIN cat_ids c ON c.title = b.title AND c.artist_name = b.artist_name
    AND c.duration = b.duration AND c.song_id = b.song_id GROUP BY 1, 2, 3, 4)"""

_PLAY_MATCH_COLS = "e.ts, e.sessionId, e.itemInSession, e.userId, e.src_file, e.song, e.artist, c.song_id, c.artist_id"

_LOG_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
                "userAgent", "userId", "src_file"]


def _latest_order(extra_first: list[str]) -> str:
    cols = extra_first + [c for c in _LOG_COLUMNS if c not in extra_first]
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_LATEST = _latest_order(["ts", "src_file", "userId"])

# ---------------------------------------------------------------- dimensions

SONGS_DIMENSION = f"WITH {SONGS_CTE} SELECT * FROM songs_dim"

ARTISTS_DIMENSION = f"WITH {ARTISTS_CTE} SELECT * FROM artists_dim"

PLAYED_ARTISTS_DIMENSION = f"""SELECT DISTINCT artist_id, artist_name AS name, {_blank_null('artist_location')} AS location,
  artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
  AND title IN (SELECT song FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL)"""

USERS_DIMENSION = f"WITH {USERS_CTE} SELECT * FROM users_dim"

USERS_DIMENSION_ALL_PAGES = f"WITH {_users_cte('u', f'{_UID} IS NOT NULL')} SELECT * FROM u"

USER_LEVEL_HISTORY = f"""SELECT DISTINCT {_UID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE {_PLAY_USER}"""

TIME_DIMENSION = f"WITH {TIME_CTE} SELECT * FROM time_dim"

TIME_WEEKDAY_CONVENTIONS = """SELECT start_time, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday_mon0,
  CAST(dayofweek(start_time) AS INTEGER) AS weekday_sun0, CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday_sun1
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)"""

# ---------------------------------------------------------------- facts

SONGPLAYS_FACT = f"WITH {FACT_CTE} SELECT * FROM fact"

SONGPLAYS_EXACT_FACT = f"""WITH {EXACT_BEST_CTE},
fact_rows AS (
  SELECT epoch_ms(e.ts) AS start_time, try_cast(e.userId AS INTEGER) AS user_id, e.level, b.song_id, b.artist_id,
    e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e JOIN best b ON e.song = b.title AND e.artist = b.artist_name AND e.length = b.duration
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND try_cast(e.userId AS INTEGER) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT) AS songplay_id, * FROM fact_rows"""

FACT_CONFORM_REJECTS = """SELECT e.ts, e.userId, e.sessionId, e.itemInSession, c.song_id, c.artist_id,
  concat_ws(',', CASE WHEN e.ts IS NULL THEN 'start_time' END,
    CASE WHEN try_cast(e.userId AS INTEGER) IS NULL THEN 'user_id' END,
    CASE WHEN c.song_id IS NULL THEN 'song_id' END, CASE WHEN c.artist_id IS NULL THEN 'artist_id' END) AS reason
FROM listen_events e JOIN song_catalog c ON e.song = c.title AND e.artist = c.artist_name
WHERE e.page = 'NextSong'
  AND (e.ts IS NULL OR try_cast(e.userId AS INTEGER) IS NULL OR c.song_id IS NULL OR c.artist_id IS NULL)"""

# ---------------------------------------------------------------- matching

PLAY_MATCH_EXACT = f"""WITH {EXACT_BEST_CTE}
SELECT {_PLAY_MATCH_COLS} FROM listen_events e
JOIN best c ON e.song = c.title AND e.artist = c.artist_name AND e.length = c.duration
WHERE e.page = 'NextSong'"""

PLAY_MATCH_TITLE_ARTIST = f"""SELECT {_PLAY_MATCH_COLS} FROM listen_events e
JOIN song_catalog c ON e.song = c.title AND e.artist = c.artist_name WHERE e.page = 'NextSong'"""

PLAY_MATCH_TITLE = f"""SELECT {_PLAY_MATCH_COLS} FROM listen_events e
JOIN song_catalog c ON e.song = c.title WHERE e.page = 'NextSong'"""

# DuckDB's LIKE has no escape character unless one is named, so a backslash matches itself.
PLAY_MATCH_PATTERN = f"""SELECT {_PLAY_MATCH_COLS} FROM listen_events e
JOIN song_catalog c ON e.song LIKE c.title AND e.artist LIKE c.artist_name WHERE e.page = 'NextSong'"""

PLAY_ENRICH_LEFT = f"""SELECT {_PLAY_MATCH_COLS} FROM listen_events e
LEFT JOIN song_catalog c ON e.song = c.title WHERE e.page = 'NextSong'"""

SONGS_WITH_PLAYS = f"""WITH {SONGS_CTE}
SELECT epoch_ms(e.ts) AS start_time, try_cast(e.userId AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
  e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM songs_dim s JOIN listen_events e ON s.title = e.song WHERE e.page = 'NextSong'"""

SONGPLAYS_DENORMALIZED = f"""WITH {FACT_CTE}, {SONGS_CTE}, {ARTISTS_CTE}, {USERS_CTE}, {TIME_CTE}
SELECT f.songplay_id, f.start_time, t.hour, t.weekday, f.user_id, u.first_name, u.last_name, f.level,
  f.song_id, s.title, s.artist_id, a.name AS artist_name, f.session_id, f.location
FROM fact f JOIN songs_dim s ON f.song_id = s.song_id JOIN artists_dim a ON s.artist_id = a.artist_id
JOIN users_dim u ON f.user_id = u.user_id JOIN time_dim t ON f.start_time = t.start_time"""

KNOWN_USER_EVENTS = f"""SELECT ts, userId, sessionId, itemInSession, page, level, src_file FROM listen_events
WHERE {_UID} IN (SELECT user_id FROM user_dim_prior)"""

NEW_USER_EVENTS = f"""SELECT ts, userId, sessionId, itemInSession, page, level, src_file FROM listen_events e
WHERE NOT EXISTS (SELECT 1 FROM user_dim_prior u WHERE u.user_id = try_cast(e.userId AS INTEGER))"""

# ---------------------------------------------------------------- lookups and play counts

TITLE_PATTERN_SEARCH = """SELECT DISTINCT song_id, title, artist_id, artist_name FROM song_catalog
WHERE title LIKE '%Rain%' ESCAPE '\\'"""

FIND_SONG = """SELECT DISTINCT song_id, artist_id FROM song_catalog
WHERE song_id IS NOT NULL AND title IS NOT NULL AND title LIKE 'Neon%' ESCAPE '\\'
  AND artist_name LIKE 'DJ %' ESCAPE '\\'"""

TOP_SONGS = f"""WITH {FACT_ROWS_CTE}, {SONGS_CTE}, {ARTISTS_CTE}
SELECT s.title, count(*) AS played FROM fact_rows f JOIN songs_dim s ON f.song_id = s.song_id
JOIN artists_dim a ON s.artist_id = a.artist_id
GROUP BY s.title ORDER BY played DESC, s.title ASC LIMIT 10"""

PLAYS_BY_HOUR = f"""WITH {FACT_ROWS_CTE}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, level, count(*) AS plays FROM fact_rows GROUP BY 1, 2"""

PLAYS_BY_WEEKDAY = f"""WITH {FACT_ROWS_CTE}
SELECT CAST(isodow(start_time) - 1 AS INTEGER) AS weekday, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact_rows GROUP BY 1"""

PLAYS_BY_ARTIST = f"""WITH {FACT_ROWS_CTE}
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, min(start_time) AS first_play,
  max(start_time) AS last_play FROM fact_rows GROUP BY 1"""

PLAYS_BY_LOCATION = f"""WITH {FACT_ROWS_CTE}
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact_rows GROUP BY 1"""

PLAYS_BY_USER = f"""WITH {FACT_ROWS_CTE}
SELECT user_id, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
  count(DISTINCT session_id) AS sessions, count(DISTINCT song_id) AS songs, min(start_time) AS first_play,
  max(start_time) AS last_play FROM fact_rows GROUP BY 1"""

DAILY_ACTIVE_USERS = f"""SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, level, count(*) AS plays,
  count(DISTINCT {_UID}) AS users
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND {_UID} IS NOT NULL GROUP BY 1, 2"""

# ---------------------------------------------------------------- session tables and log clean-up

_EXTRACT = "listen_events WHERE artist IS NOT NULL AND artist <> ''"

SONG_IN_SESSION = f"""SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song AS song_title,
  length AS song_length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY {_LATEST}) AS rn FROM {_EXTRACT})
WHERE rn = 1"""

SESSION_PLAYLIST = f"""SELECT sessionId AS session_id, uid AS user_id, itemInSession AS item_in_session, artist,
  song AS song_title, firstName AS user_first, lastName AS user_last FROM (
  SELECT *, {_UID} AS uid, row_number() OVER (PARTITION BY sessionId, {_UID}, itemInSession ORDER BY {_LATEST}) AS rn
  FROM {_EXTRACT} AND {_UID} IS NOT NULL)
WHERE rn = 1"""

SONG_LISTENERS = f"""SELECT song AS song_title, uid AS user_id, firstName AS user_first, lastName AS user_last FROM (
  SELECT *, {_UID} AS uid, row_number() OVER (PARTITION BY song, {_UID} ORDER BY {_LATEST}) AS rn
  FROM {_EXTRACT} AND song IS NOT NULL AND {_UID} IS NOT NULL)
WHERE rn = 1"""

SESSION_ITEM_UPSERT = f"""SELECT {', '.join(_LOG_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY {_LATEST}) AS rn FROM listen_events)
WHERE rn = 1"""

SESSION_SUMMARY = f"""SELECT sessionId AS session_id, {_UID} AS user_id, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays, epoch_ms(min(ts)) AS first_event,
  epoch_ms(max(ts)) AS last_event, CAST(max(ts) - min(ts) AS DOUBLE) / 1000 AS seconds,
  CAST(count(DISTINCT level) AS INTEGER) AS levels
FROM listen_events WHERE {_UID} IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

LATE_FILE_ROWS = """WITH r AS (
  SELECT CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
    CAST(epoch_ms(ts) AS DATE) AS event_date, ts FROM listen_events)
SELECT file_date, count(*) AS rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND event_date < file_date) AS late_rows,
  CAST(coalesce(max(date_diff('day', event_date, file_date)) FILTER (WHERE ts IS NOT NULL AND event_date < file_date), 0)
    AS INTEGER) AS max_days_late,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts
FROM r GROUP BY 1"""

EVENT_LOG_DEDUPE = f"""SELECT {', '.join(_LOG_COLUMNS[:-1])}, min(src_file) AS src_file FROM listen_events
GROUP BY {', '.join(_LOG_COLUMNS[:-1])}"""

# ---------------------------------------------------------------- users merges

_BATCH_FIRST = f"""batch AS (SELECT CAST({_UID} AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
    gender, level, ts, sessionId, itemInSession, src_file FROM listen_events WHERE {_PLAY_USER}),
first_play AS (SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
    itemInSession NULLS FIRST, src_file NULLS FIRST, (level <> 'paid') NULLS FIRST, first_name NULLS FIRST,
    last_name NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) AS rn FROM batch) WHERE rn = 1)"""

USERS_INSERT_IGNORE = f"""WITH {_BATCH_FIRST}
SELECT * FROM user_dim_prior
UNION ALL
SELECT * FROM first_play WHERE user_id NOT IN (SELECT user_id FROM user_dim_prior)"""

USERS_LEVEL_UPSERT = f"""WITH {_BATCH_FIRST},
last_level AS (SELECT user_id, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
    itemInSession DESC NULLS LAST, src_file DESC NULLS LAST, (level = 'paid') DESC NULLS LAST) AS rn FROM batch)
  WHERE rn = 1)
SELECT t.user_id, t.first_name, t.last_name, t.gender, coalesce(l.level, t.level) AS level
FROM user_dim_prior t LEFT JOIN last_level l ON t.user_id = l.user_id
UNION ALL
SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level
FROM first_play f JOIN last_level l ON f.user_id = l.user_id
WHERE f.user_id NOT IN (SELECT user_id FROM user_dim_prior)"""

# ---------------------------------------------------------------- quality

STAR_TABLE_COUNTS = f"""WITH {FACT_ROWS_CTE}, {USERS_CTE}, {SONGS_CTE}, {ARTISTS_CTE}, {TIME_CTE}
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM fact_rows
UNION ALL SELECT 'users', count(*) FROM users_dim
UNION ALL SELECT 'songs', count(*) FROM songs_dim
UNION ALL SELECT 'artists', count(*) FROM artists_dim
UNION ALL SELECT 'time', count(*) FROM time_dim"""

DUPLICATE_ARTIST_TITLES = f"""SELECT artist_name, title, count(title) AS title_count FROM (
  SELECT {_blank_null('artist_name')} AS artist_name, {_blank_null('title')} AS title FROM song_catalog)
GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY title_count"""

MISSING_ARTIST_LOCATIONS = f"""WITH {ARTISTS_CTE}
SELECT (SELECT count(*) FROM artists_dim) AS all_artists,
  count(*) FILTER (WHERE {_blank_null('artist_location')} IS NULL) AS song_rows_without_location,
  count(DISTINCT artist_id) FILTER (WHERE {_blank_null('artist_location')} IS NULL) AS artists_without_location
FROM song_catalog"""

PLAY_MATCH_FUNNEL = """WITH per_title AS (SELECT title, count(*) AS n FROM song_catalog WHERE title IS NOT NULL GROUP BY 1),
j AS (SELECT e.page, p.n FROM listen_events e LEFT JOIN per_title p ON e.page = 'NextSong' AND e.song = p.title)
SELECT count(*) AS all_events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS title_match_rows, count(n) AS matched_plays FROM j"""

FACT_ORPHAN_KEYS = f"""WITH {FACT_CTE}, {SONGS_CTE}, {ARTISTS_CTE}, {USERS_CTE}, {TIME_CTE}
SELECT songplay_id, 'time' AS dimension, strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS key_value FROM fact
  WHERE start_time NOT IN (SELECT start_time FROM time_dim)
UNION ALL SELECT songplay_id, 'songs', song_id FROM fact WHERE song_id NOT IN (SELECT song_id FROM songs_dim)
UNION ALL SELECT songplay_id, 'artists', artist_id FROM fact WHERE artist_id NOT IN (SELECT artist_id FROM artists_dim)
UNION ALL SELECT songplay_id, 'users', CAST(user_id AS VARCHAR) FROM fact
  WHERE user_id NOT IN (SELECT user_id FROM users_dim)"""

CATALOG_DUPLICATE_KEYS = """SELECT song_id, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS variants FROM (
  SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
    duration, year, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL)
GROUP BY song_id HAVING sum(n) > 1"""

CATALOG_REMOVE_DUPLICATES = """SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
  artist_name, song_id, title, duration, year FROM song_catalog WHERE song_id IS NOT NULL
UNION ALL
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
  duration, year FROM song_catalog WHERE song_id IS NULL"""

DURATION_FACTS_BY_YEAR = """SELECT year, max(duration) AS max_duration, min(duration) AS min_duration,
  avg(duration) AS average_duration FROM (
  SELECT DISTINCT song_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL AND title IS NOT NULL)
GROUP BY year"""

TRIP_DURATION_BY_STATION = """SELECT from_station_id, max(tripduration) AS max_tripduration,
  min(tripduration) AS min_tripduration, avg(tripduration) AS average_tripduration
FROM bike_trips GROUP BY from_station_id"""

BIKE_TRIP_SUMMARY = """SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
  avg(tripduration) AS average_tripduration FROM bike_trips GROUP BY bikeid"""

TABLE_HAS_ROWS = """SELECT 'listen_events' AS table_name, EXISTS (SELECT 1 FROM listen_events) AS has_rows
UNION ALL SELECT 'song_catalog', EXISTS (SELECT 1 FROM song_catalog)
UNION ALL SELECT 'landing_files', EXISTS (SELECT 1 FROM landing_files)
UNION ALL SELECT 'user_dim_prior', EXISTS (SELECT 1 FROM user_dim_prior)
UNION ALL SELECT 'bike_trips', EXISTS (SELECT 1 FROM bike_trips)"""

STAR_QUALITY_GATE = f"""WITH {FACT_CTE}, {SONGS_CTE}, {ARTISTS_CTE}, {USERS_CTE}, {TIME_CTE}
SELECT 'songs' AS table_name, 'song_id' AS column_name, count(*) AS entries, count(*) FILTER (WHERE song_id IS NULL) AS null_count FROM songs_dim
UNION ALL SELECT 'songs', 'title', count(*), count(*) FILTER (WHERE title IS NULL) FROM songs_dim
UNION ALL SELECT 'artists', 'artist_id', count(*), count(*) FILTER (WHERE artist_id IS NULL) FROM artists_dim
UNION ALL SELECT 'artists', 'name', count(*), count(*) FILTER (WHERE name IS NULL) FROM artists_dim
UNION ALL SELECT 'users', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM users_dim
UNION ALL SELECT 'time', 'start_time', count(*), count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
UNION ALL SELECT 'songplays', 'songplay_id', count(*), count(*) FILTER (WHERE songplay_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'start_time', count(*), count(*) FILTER (WHERE start_time IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'song_id', count(*), count(*) FILTER (WHERE song_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'artist_id', count(*), count(*) FILTER (WHERE artist_id IS NULL) FROM fact"""

_STAGED_SONGS = f"""staged_songs AS (SELECT {_blank_null('artist_id')} AS artist_id, artist_latitude, artist_longitude,
  {_blank_null('artist_location')} AS artist_location, {_blank_null('artist_name')} AS artist_name,
  {_blank_null('song_id')} AS song_id, {_blank_null('title')} AS title, duration, year FROM song_catalog),
staged_events AS (SELECT {_blank_null('artist')} AS artist, {_blank_null('firstName')} AS firstName,
  {_blank_null('gender')} AS gender, {_blank_null('lastName')} AS lastName, {_blank_null('level')} AS level,
  {_blank_null('page')} AS page, {_blank_null('song')} AS song, ts,
  try_cast({_blank_null('userId')} AS INTEGER) AS user_id FROM listen_events)"""

WAREHOUSE_STAR_BUILD = f"""WITH {_STAGED_SONGS},
sp AS (SELECT e.ts FROM staged_events e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong' AND s.artist_id IS NOT NULL),
u AS (SELECT user_id, firstName, lastName, gender, level FROM staged_events
  WHERE page = 'NextSong' AND firstName IS NOT NULL AND lastName IS NOT NULL),
so AS (SELECT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL AND title IS NOT NULL),
ar AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM staged_songs
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    AND title IN (SELECT song FROM staged_events WHERE page = 'NextSong'))
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM sp
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT * FROM u WHERE user_id IS NOT NULL))
  + (SELECT count(*) FROM u WHERE user_id IS NULL)
UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT * FROM so))
UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT * FROM ar))
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts) FROM staged_events WHERE page = 'NextSong' AND ts IS NOT NULL)"""


# ---------------------------------------------------------------- landing sources


def _files(prefix: str, exts: tuple[str, ...] = (".json",)) -> str:
    ends = " OR ".join(f"ends_with(path, '{e}')" for e in exts)
    return (f"starts_with(path, '{prefix}') AND ({ends}) AND NOT regexp_matches(path, '(^|/)\\.')")


_OBJECT = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"


def _exact(key: str, kind: str) -> str:
    path = f"'$.\"{key}\"'"
    if kind == "string":
        return f"json_extract_string(line, {path})"
    if kind == "double":
        return (f"CASE WHEN json_type(line, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(line, {path}) AS DOUBLE) END")
    return (f"CASE WHEN json_type(line, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(line, {path}) AS {kind.upper()}) END")


def _ci_text(key: str) -> str:
    k = (f"CASE WHEN list_contains(json_keys(line), '{key}') THEN '{key}' "
         f"ELSE list_filter(json_keys(line), lambda x: lower(x) = '{key.lower()}')[1] END")
    return f"json_extract_string(line, '$.\"' || ({k}) || '\"')"


def _convert(text: str, kind: str) -> str:
    t = _blank_null(text)
    if kind == "string":
        return t
    if kind == "double":
        return f"TRY_CAST({t} AS DOUBLE)"
    return f"coalesce(TRY_CAST({t} AS {kind.upper()}), TRY_CAST(TRY_CAST({t} AS DOUBLE) AS {kind.upper()}))"


_SONG_FIELDS = [("num_songs", "integer"), ("artist_id", "string"), ("artist_latitude", "double"),
                ("artist_longitude", "double"), ("artist_location", "string"), ("artist_name", "string"),
                ("song_id", "string"), ("title", "string"), ("duration", "double"), ("year", "integer")]

_LOG_FIELDS = [("artist", "artist", "string"), ("auth", "auth", "string"), ("firstName", "first_name", "string"),
               ("gender", "gender", "string"), ("itemInSession", "item_in_session", "integer"),
               ("lastName", "last_name", "string"), ("length", "length", "double"), ("level", "level", "string"),
               ("location", "location", "string"), ("method", "method", "string"), ("page", "page", "string"),
               ("registration", "registration", "double"), ("sessionId", "session_id", "integer"),
               ("song", "song", "string"), ("status", "status", "integer"), ("ts", "ts", "bigint"),
               ("userAgent", "user_agent", "string"), ("userId", "user_id", "integer")]

_SONG_FILES = f"SELECT path, line_no, line FROM landing_files WHERE {_files('landing/song_data/')}"
_LOG_FILES = f"SELECT path, line_no, line FROM landing_files WHERE {_files('landing/log_data/')}"

SONG_JSON_TREE_READ = f"""SELECT {', '.join(f'{_exact(k, t)} AS {k}' for k, t in _SONG_FIELDS)}, path AS file_path
FROM ({_SONG_FILES}) WHERE {_OBJECT}"""

SONG_FILE_LIST_LOAD = SONG_JSON_TREE_READ

SONG_JSON_STAGE_AUTO = f"""SELECT {', '.join(f'{_convert(_ci_text(k), t)} AS {k}' for k, t in _SONG_FIELDS)},
  path AS file_path
FROM ({_SONG_FILES}) WHERE {_OBJECT}"""

_STAGE_AUTO_COLS = ", ".join(f"{_convert(_ci_text(raw), t)} AS {staged}" for raw, staged, t in _LOG_FIELDS)

LOG_JSON_STAGE_AUTO = f"SELECT {_STAGE_AUTO_COLS} FROM ({_LOG_FILES}) WHERE {_OBJECT}"

LOG_JSON_STAGE_PATHS = f"""SELECT {', '.join(
    f"{_convert(f'json_extract_string(line, {chr(39)}$.{raw}{chr(39)})', t)} AS {staged}"
    for raw, staged, t in _LOG_FIELDS if raw != 'ts')},
  epoch_ms({_convert("json_extract_string(line, '$.ts')", 'bigint')}) AS start_time
FROM ({_LOG_FILES}) WHERE {_OBJECT}"""

_NUMERIC_KEYS = [(raw.lower(), staged, t) for raw, staged, t in _LOG_FIELDS if t != "string"]
_KEY_COLUMN = "CASE " + " ".join(f"WHEN lower(key) = '{low}' THEN '{staged}'" for low, staged, _ in _NUMERIC_KEYS) + " END"
_KEY_BAD = "CASE " + " ".join(
    f"WHEN lower(key) = '{low}' THEN {_convert('txt', t)} IS NULL" for low, _, t in _NUMERIC_KEYS) + " END"

LANDING_LOAD_ERRORS = f"""WITH f AS ({_LOG_FILES}),
entries AS (SELECT path, line_no, line, unnest(CASE WHEN {_OBJECT} THEN json_keys(line) END) AS key FROM f),
vals AS (SELECT *, json_extract_string(line, '$."' || key || '"') AS txt,
  json_extract(line, '$."' || key || '"') AS raw FROM entries)
SELECT path, line_no, NULL::VARCHAR AS column_name, NULL::VARCHAR AS raw_value, 'malformed' AS reason,
  substring(line, 1, 1024) AS line_text FROM f WHERE NOT ({_OBJECT})
UNION ALL
SELECT path, line_no, {_KEY_COLUMN} AS column_name, CAST(raw AS VARCHAR) AS raw_value, 'bad value' AS reason,
  substring(line, 1, 1024) AS line_text
FROM vals WHERE ({_KEY_COLUMN}) IS NOT NULL AND {_blank_null('txt')} IS NOT NULL AND {_KEY_BAD}"""

LOG_JSON_SCHEMA_INFER = f"""WITH entries AS (SELECT line, unnest(CASE WHEN {_OBJECT} THEN json_keys(line) END) AS key FROM ({_LOG_FILES})),
kinds AS (SELECT key, json_type(line, '$."' || key || '"') AS kind FROM entries),
agg AS (SELECT key AS column_name, count(*) AS records, count(*) FILTER (WHERE kind <> 'NULL') AS non_null,
  count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT')) AS n_int, count(*) FILTER (WHERE kind = 'DOUBLE') AS n_frac,
  count(*) FILTER (WHERE kind = 'BOOLEAN') AS n_bool, count(*) FILTER (WHERE kind = 'OBJECT') AS n_obj
  FROM kinds GROUP BY 1)
SELECT column_name, CASE WHEN non_null > 0 AND n_int = non_null THEN 'bigint'
  WHEN non_null > 0 AND n_int + n_frac = non_null THEN 'double'
  WHEN non_null > 0 AND n_bool = non_null THEN 'boolean'
  WHEN non_null > 0 AND n_obj = non_null THEN 'struct' ELSE 'string' END AS data_type, records, non_null
FROM agg"""

LANDING_FILE_MANIFEST = f"""SELECT path, count(*) AS line_count, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes,
  's3://landing-bucket/' || path AS url
FROM landing_files WHERE {_files('landing/log_data/')} GROUP BY path"""

_STORED_STAGED = ", ".join(
    (f"try_cast({_blank_null('userId')} AS INTEGER) AS user_id" if raw == "userId"
     else f"{_blank_null(raw)} AS {staged}" if t == "string" else f"CAST({raw} AS {t.upper()}) AS {staged}")
    for raw, staged, t in _LOG_FIELDS)

LOG_BATCHES_UNION = f"""SELECT DISTINCT * FROM (
  SELECT {_STORED_STAGED} FROM listen_events
  UNION ALL
  SELECT {_STAGE_AUTO_COLS} FROM ({_LOG_FILES}) WHERE {_OBJECT})"""

_DAY_FILE = "'(\\d{4})/(\\d{2})/(\\d{4}-\\d{2}-\\d{2})[^/]*\\.json$'"

LOG_DAY_BACKFILL = f"""SELECT {_STAGE_AUTO_COLS}, CAST(regexp_extract(path, {_DAY_FILE}, 3) AS DATE) AS run_date
FROM ({_LOG_FILES}) WHERE {_OBJECT} AND regexp_matches(path, {_DAY_FILE})"""

STAGING_LOAD_GUARD = f"""WITH counts AS ({WAREHOUSE_STAR_BUILD})
SELECT 1 AS run_no, table_name, CASE WHEN starts_with(table_name, 'staging') THEN 'loaded' ELSE 'filled' END AS action,
  row_count FROM counts
UNION ALL
SELECT 2, table_name, CASE WHEN starts_with(table_name, 'staging') THEN 'skipped' ELSE 'reset' END, row_count
FROM counts"""


# ---------------------------------------------------------------- stored tables

LAKE_STAR_BUILD = SONGPLAYS_FACT

SONGPLAYS_RELATIONAL_LOAD = SONGPLAYS_FACT

SESSION_TABLE_KEYED_WRITE = SONG_IN_SESSION

STAR_UPSERT_MERGE = USERS_LEVEL_UPSERT

DIMENSION_LOAD = f"""WITH {USERS_CTE}, {SONGS_CTE}, {ARTISTS_CTE}, {TIME_CTE}
SELECT 'users' AS table_name, 'replace' AS mode, false AS existed, 0::BIGINT AS rows_before,
  count(*) AS rows_written, count(*) AS rows_after FROM users_dim
UNION ALL SELECT 'songs', 'replace', false, 0, count(*), count(*) FROM songs_dim
UNION ALL SELECT 'artists', 'replace', false, 0, count(*), count(*) FROM artists_dim
UNION ALL SELECT 'time', 'replace', false, 0, count(*), count(*) FROM time_dim"""

FACT_LOAD = f"""WITH {FACT_ROWS_CTE}
SELECT 'songplays' AS table_name, 'replace' AS mode, true AS existed, 0::BIGINT AS rows_before,
  count(*) AS rows_written, count(*) AS rows_after FROM fact_rows"""

# The declared star tables: (table, position, column, type, required).
_DECLARED = [
    ("users", 1, "user_id", "int", True), ("users", 2, "first_name", "string", False),
    ("users", 3, "last_name", "string", False), ("users", 4, "gender", "string", False),
    ("users", 5, "level", "string", False),
    ("songs", 1, "song_id", "string", True), ("songs", 2, "title", "string", True),
    ("songs", 3, "artist_id", "string", False), ("songs", 4, "year", "int", False),
    ("songs", 5, "duration", "double", False),
    ("artists", 1, "artist_id", "string", True), ("artists", 2, "name", "string", True),
    ("artists", 3, "location", "string", False), ("artists", 4, "latitude", "double", False),
    ("artists", 5, "longitude", "double", False),
    ("time", 1, "start_time", "timestamp", True), ("time", 2, "hour", "int", False),
    ("time", 3, "day", "int", False), ("time", 4, "week", "int", False), ("time", 5, "month", "int", False),
    ("time", 6, "year", "int", False), ("time", 7, "weekday", "int", False),
    ("songplays", 1, "songplay_id", "bigint", True), ("songplays", 2, "start_time", "timestamp", True),
    ("songplays", 3, "user_id", "int", True), ("songplays", 4, "level", "string", False),
    ("songplays", 5, "song_id", "string", True), ("songplays", 6, "artist_id", "string", True),
    ("songplays", 7, "session_id", "int", False), ("songplays", 8, "location", "string", False),
    ("songplays", 9, "user_agent", "string", False),
]

STAR_TABLES_RESET = ("SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', {p}, '{c}', '{d}', {str(r).lower()})" for t, p, c, d, r in _DECLARED)
    + ") AS v(table_name, position, column_name, data_type, required)")


def _column_stats(col: str, text: bool) -> str:
    length = f"CAST(max(length({col})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
    return (f"SELECT '{col}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
            f"count(DISTINCT {col}) AS distinct_count, {length} AS max_length FROM listen_events")


_TEXT_LOG = {"artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song",
             "userAgent", "userId", "src_file"}

TABLE_STATISTICS_REFRESH = "\nUNION ALL ".join(_column_stats(c, c in _TEXT_LOG) for c in _LOG_COLUMNS)

EVENT_EXTRACT_CSV = f"""SELECT {', '.join(
    f"NULLIF({c}, '') AS {c}" if c in _TEXT_LOG else c
    for c in ['artist', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level', 'location',
              'sessionId', 'song', 'userId'])}
FROM {_EXTRACT}"""

SESSION_QUERY_TABLES = f"""SELECT 'song_in_session' AS table_name, 'session_id' AS partition_key,
  'item_in_session' AS clustering_key, count(*) AS row_count FROM ({SONG_IN_SESSION})
UNION ALL SELECT 'session_playlist', 'session_id,user_id', 'item_in_session', count(*) FROM ({SESSION_PLAYLIST})
UNION ALL SELECT 'song_listeners', 'song_title', 'user_id', count(*) FROM ({SONG_LISTENERS})"""

_MATCHED_WITH_FILE = f"""matched AS (
  SELECT epoch_ms(e.ts) AS start_time, try_cast(e.userId AS INTEGER) AS user_id, e.level, c.song_id,
    c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent, e.src_file
  FROM listen_events e JOIN song_catalog c ON e.song = c.title AND e.artist = c.artist_name
  WHERE e.page = 'NextSong' AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL AND e.ts IS NOT NULL
    AND try_cast(e.userId AS INTEGER) IS NOT NULL)"""

_NK = "start_time, session_id, user_id, song_id, artist_id"
_NK_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _NK.split(", "))

SONGPLAYS_IDEMPOTENT_APPEND = rf"""WITH {_MATCHED_WITH_FILE},
picked AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {_NK} ORDER BY
    src_file NULLS FIRST, level NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) AS rn FROM matched) WHERE rn = 1),
first_keys AS (SELECT DISTINCT {_NK} FROM matched
  WHERE CAST(regexp_extract(src_file, '(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE) <= DATE '2018-11-30'),
load1 AS (SELECT p.* FROM picked p JOIN first_keys k USING ({_NK})),
load2 AS (SELECT p.* FROM picked p ANTI JOIN first_keys k USING ({_NK})),
n1 AS (SELECT count(*) AS n FROM load1)
SELECT CAST(row_number() OVER (ORDER BY {_NK_ORDER}) AS BIGINT) AS songplay_id,
  start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM load1
UNION ALL
SELECT CAST((SELECT n FROM n1) + row_number() OVER (ORDER BY {_NK_ORDER}) AS BIGINT),
  start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM load2"""

SONGPLAYS_MONTH_REBUILD = f"""WITH {FACT_ROWS_CTE}
SELECT CAST((2018 * 12 + 10) * 1099511627776 + row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT) AS songplay_id,
  *, 2018 AS year, 11 AS month
FROM fact_rows WHERE year(start_time) = 2018 AND month(start_time) = 11"""


ARTIST_DAILY_PLAYS = f"""WITH {FACT_ROWS_CTE},
daily AS (SELECT artist_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays FROM fact_rows GROUP BY ALL)
SELECT d.artist_id, d.play_date, d.plays, CAST((SELECT sum(e.plays) FROM daily e WHERE e.artist_id = d.artist_id
  AND e.play_date BETWEEN d.play_date - 6 AND d.play_date) AS BIGINT) AS plays_7d FROM daily d"""

_USER_PLAYS = f"""user_plays AS (SELECT *, {_UID} AS user_id FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND {_UID} IS NOT NULL)"""
_PLAY_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["ts", "sessionId", "itemInSession", "level", "song", "artist"])

USER_LEVEL_CHANGES = f"""WITH {_USER_PLAYS},
steps AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY {_PLAY_ORDER}) AS from_level FROM user_plays)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY {_PLAY_ORDER}) AS INTEGER) AS change_no,
  epoch_ms(ts) AS changed_at, from_level, level AS to_level, sessionId AS session_id,
  itemInSession AS item_in_session, song, artist FROM steps WHERE from_level <> level"""

SONGPLAYS_SESSION_GAPS = f"""WITH {_USER_PLAYS},
times AS (SELECT DISTINCT sessionId AS session_id, user_id, ts FROM user_plays),
steps AS (SELECT *, lag(ts) OVER (PARTITION BY session_id, user_id ORDER BY ts) AS before FROM times)
SELECT session_id, user_id, count(*) AS plays,
  coalesce(list(ts - before ORDER BY ts) FILTER (WHERE before IS NOT NULL), []) AS gaps_ms, max(ts - before) AS longest_gap_ms,
  epoch_ms(first(before ORDER BY ts - before DESC NULLS LAST, ts)) AS idle_from,
  epoch_ms(first(CASE WHEN before IS NOT NULL THEN ts END ORDER BY ts - before DESC NULLS LAST, ts)) AS idle_to
FROM steps GROUP BY session_id, user_id"""

UNMATCHED_PLAY_CAUSES = f"""WITH {PLAYS_CTE},
pairs AS (SELECT song, artist, count(*) AS plays FROM plays p WHERE NOT EXISTS (
  SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist) GROUP BY song, artist),
records AS (SELECT trim(lower(title), ' \t') AS title, trim(lower(artist_name), ' \t') AS artist_name, song_id FROM song_catalog),
both_alike AS (SELECT title, artist_name, min(song_id) AS song_id FROM records
  WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL)
SELECT p.song, p.artist, p.plays, CASE WHEN p.song IS NULL OR p.artist IS NULL THEN 'missing value'
  WHEN b.title IS NOT NULL THEN 'spelling'
  WHEN trim(lower(p.song), ' \t') IN (SELECT title FROM records WHERE title IS NOT NULL) THEN 'artist'
  ELSE 'unknown title' END AS cause, b.song_id
FROM pairs p LEFT JOIN both_alike b ON b.title = trim(lower(p.song), ' \t') AND b.artist_name = trim(lower(p.artist), ' \t')"""

LISTENER_RETENTION = f"""WITH {_USER_PLAYS},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week FROM user_plays),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners, cohort_size
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL"""

STATION_DAILY_BALANCE = """WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
moves AS (
  SELECT from_station_id AS station_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS gone, 0 AS came FROM trips
  UNION ALL SELECT to_station_id, CAST(end_time AT TIME ZONE 'UTC' AS DATE), 0, 1 FROM trips),
daily AS (SELECT station_id, day, CAST(sum(gone) AS BIGINT) AS departures, CAST(sum(came) AS BIGINT) AS arrivals
  FROM moves WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day) AS BIGINT) AS balance FROM daily"""


def _one_song(name: str, songs: str) -> str:
    """One song per title, artist and duration: the smallest id, then its smallest artist."""
    return f"""{name} AS (SELECT title, artist_name, duration, song_id, min(artist_id) AS artist_id FROM {songs} WHERE song_id IS NOT NULL
  GROUP BY title, artist_name, duration, song_id QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) = 1)"""


# The plays that the landing folder adds to the star of catalogue and log, without their ids.
_DELIVERED_PLAYS = f"""WITH log_objects AS MATERIALIZED (SELECT * FROM ({_LOG_FILES}) WHERE {_OBJECT}),
log AS MATERIALIZED (SELECT {_STAGE_AUTO_COLS}, path, line_no FROM log_objects),
delivered AS MATERIALIZED ({SONG_JSON_STAGE_AUTO}),
known AS (SELECT title, artist_name, duration, song_id, artist_id FROM song_catalog
  UNION ALL SELECT title, artist_name, duration, song_id, artist_id FROM delivered),
{_one_song('one', 'known')}, {_one_song('one_stored', 'song_catalog')},
stored AS (SELECT epoch_ms(ts) AS start_time, sessionId AS session_id, {_UID} AS user_id, song_id, artist_id
  FROM listen_events JOIN one_stored ON song = title AND artist = artist_name AND length = duration
  WHERE page = 'NextSong' AND ts IS NOT NULL AND {_UID} IS NOT NULL),
added AS (SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, path, line_no
  FROM log JOIN one ON song = title AND artist = artist_name AND length = duration
  WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL)
SELECT a.* EXCLUDE (path, line_no) FROM added a WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.start_time = a.start_time
  AND s.session_id IS NOT DISTINCT FROM a.session_id AND s.user_id = a.user_id AND s.song_id = a.song_id AND s.artist_id IS NOT DISTINCT FROM a.artist_id)
QUALIFY row_number() OVER (PARTITION BY start_time, session_id, user_id, song_id, artist_id ORDER BY path, line_no) = 1"""

WAREHOUSE_REMOVED_ROWS = f"""WITH {_STAGED_SONGS},
u AS (SELECT user_id, firstName, lastName, gender, level FROM staged_events
  WHERE page = 'NextSong' AND firstName IS NOT NULL AND lastName IS NOT NULL),
so AS (SELECT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL AND title IS NOT NULL),
ar AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM staged_songs JOIN staged_events ON title = song WHERE page = 'NextSong' AND artist_id IS NOT NULL AND artist_name IS NOT NULL),
counts AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM u) AS rows_before,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM u WHERE user_id IS NOT NULL)) + (SELECT count(*) FROM u WHERE user_id IS NULL) AS rows_after
  UNION ALL SELECT 'songs', (SELECT count(*) FROM so), (SELECT count(*) FROM (SELECT DISTINCT * FROM so))
  UNION ALL SELECT 'artists', (SELECT count(*) FROM ar), (SELECT count(*) FROM (SELECT DISTINCT * FROM ar)))
SELECT table_name, rows_before, rows_before - rows_after AS rows_removed, rows_after FROM counts"""

LAKE_USER_ERASURE = f"""WITH {FACT_ROWS_CTE}, {USERS_CTE}, {SONGS_CTE}, {ARTISTS_CTE},
gone AS (SELECT DISTINCT {_UID} AS uid FROM listen_events WHERE page = 'Cancellation Confirmation' AND {_UID} IS NOT NULL),
times AS (SELECT ts, bool_and(uid IS NOT NULL AND uid IN (SELECT uid FROM gone)) AS erased
  FROM (SELECT ts, {_UID} AS uid FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL) GROUP BY ts),
counts AS (
  SELECT 'songs' AS table_name, count(*) AS rows_before, 0 AS rows_erased FROM songs_dim
  UNION ALL SELECT 'artists', count(*), 0 FROM artists_dim
  UNION ALL SELECT 'users', count(*), count(*) FILTER (user_id IN (SELECT uid FROM gone)) FROM users_dim
  UNION ALL SELECT 'time', count(*), count(*) FILTER (erased) FROM times
  UNION ALL SELECT 'songplays', count(*), count(*) FILTER (user_id IN (SELECT uid FROM gone)) FROM fact_rows)
SELECT table_name, rows_before, CAST(rows_erased AS BIGINT) AS rows_erased, CAST(rows_before - rows_erased AS BIGINT) AS rows_after FROM counts"""

SONGS_PLAYED_TOGETHER = f"""WITH {FACT_ROWS_CTE},
heard AS (SELECT DISTINCT coalesce(session_id, -1) AS session_id, user_id, song_id FROM fact_rows),
shared AS (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions
  FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.user_id = b.user_id AND a.song_id <> b.song_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY song_id ORDER BY shared_sessions DESC, other_song_id) AS INTEGER) AS position FROM shared)
SELECT song_id, position, other_song_id, shared_sessions, song_sessions
FROM ranked JOIN (SELECT song_id, count(*) AS song_sessions FROM heard GROUP BY song_id) USING (song_id) WHERE position <= 10"""

SONG_RECOMMENDATIONS = f"""WITH {FACT_ROWS_CTE}, together AS ({SONGS_PLAYED_TOGETHER}),
known AS (SELECT DISTINCT user_id, song_id FROM fact_rows),
suggested AS (SELECT user_id, other_song_id AS song_id, CAST(sum(shared_sessions) AS BIGINT) AS points,
    first(song_id ORDER BY shared_sessions DESC, song_id) AS because_song_id FROM known JOIN together USING (song_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY points DESC, song_id) AS INTEGER) AS position, song_id, points, because_song_id
FROM suggested ANTI JOIN known USING (user_id, song_id) QUALIFY position <= 10"""

# Counts the running plays at every moment at which a peak can begin.
PEAK_CONCURRENT_PLAYS = """WITH once AS (SELECT DISTINCT * EXCLUDE (src_file) FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1 AND isfinite(length)),
runs AS (SELECT ts, ts + CAST(floor(length) AS BIGINT) * 1000 AS stop, ts // 86400000 AS day FROM once),
moments AS (SELECT day, ts AS moment FROM runs UNION SELECT day, day * 86400000 FROM runs),
counted AS (SELECT m.day, moment, count(r.ts) AS running FROM moments m LEFT JOIN runs r ON r.ts <= moment AND r.stop > moment GROUP BY ALL),
peaks AS (SELECT day, max(running) AS peak, arg_max(moment, (running, -moment)) AS moment FROM counted GROUP BY day)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS play_date, count(*) AS plays, any_value(peak) AS peak, epoch_ms(any_value(moment)) AS peak_at
FROM runs JOIN peaks USING (day) GROUP BY day"""


def reference_sql() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    return {name.lower(): value for name, value in globals().items()
            if name.isupper() and not name.startswith("_") and not name.endswith("_CTE")
            and isinstance(value, str)}
