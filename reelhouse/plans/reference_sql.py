"""Reference SQL (DuckDB dialect) stating what the deterministic queries
return, over views named movies, ratings, rating_updates and tags. The
tests run each statement in DuckDB and compare it with the Spark plan of the
same name. Set DuckDB's TimeZone to UTC before running them.

Each statement is written from the query's definition, independently of the
Spark code: text is trimmed of spaces and checked with a full-match pattern
before a cast, times are built with make_timestamp, and lists are sorted.
"""

from __future__ import annotations


def _int(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"


def _dec(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def utc_timestamp(ts: str) -> str:
    return f"CASE WHEN {ts} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({ts} * 1000000) END"


def parsed_ratings_select(table: str) -> str:
    return (
        f"SELECT {_int('userId')} AS userId, {_int('movieId')} AS movieId, {_dec('rating')} AS rating, "
        f"{_int('\"timestamp\"', 'BIGINT')} AS ts FROM {table}"
    )


_VALID_FILTER = (
    "userId IS NOT NULL AND movieId IS NOT NULL AND ts IS NOT NULL "
    "AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)"
)

VALID_RATINGS_CTE = f"v AS (SELECT * FROM ({parsed_ratings_select('ratings')}) WHERE {_VALID_FILTER})"
VALID_BOTH_CTE = (
    f"v AS (SELECT * FROM ({parsed_ratings_select('ratings')} UNION ALL {parsed_ratings_select('rating_updates')}) WHERE {_VALID_FILTER})"
)

_LABELS = (
    "'Action','Adventure','Animation','Children','Comedy','Crime','Documentary','Drama','Fantasy',"
    "'Film-Noir','Horror','IMAX','Musical','Mystery','Romance','Sci-Fi','Thriller','War','Western'"
)
MOVIE_GENRES_CTE = (
    "mg AS (SELECT DISTINCT movieId, genre FROM ("
    f"SELECT {_int('movieId')} AS movieId, unnest(string_split(genres, '|')) AS genre FROM movies) "
    f"WHERE movieId IS NOT NULL AND genre IN ({_LABELS}))"
)

_FLAGS = [
    ("isAction", "Action"), ("isAdventure", "Adventure"), ("isAnimation", "Animation"), ("isChildren", "Children"),
    ("isComedy", "Comedy"), ("isCrime", "Crime"), ("isDocumentary", "Documentary"), ("isDrama", "Drama"),
    ("isFantasy", "Fantasy"), ("isFilmNoir", "Film-Noir"), ("isHorror", "Horror"), ("isIMAX", "IMAX"),
    ("isMusical", "Musical"), ("isMystery", "Mystery"), ("isRomance", "Romance"), ("isScifi", "Sci-Fi"),
    ("isThriller", "Thriller"), ("isWar", "War"), ("isWestern", "Western"),
]
_TOKEN_FLAGS = ", ".join(f"coalesce(list_contains(string_split(genres, '|'), '{lab}'), false) AS {f}" for f, lab in _FLAGS)
_NEEDLE_FLAGS = ", ".join(f"coalesce(contains(genres, '{f[2:]}'), false) AS {f}" for f, _ in _FLAGS)
_FIRST_PARENTHESES = "regexp_extract(title, '\\((.*?)\\)', 1)"
_YEAR = "TRY_CAST(regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1) AS INTEGER)"


def _calendar(ts: str, lt: str, compat: bool = False) -> str:
    parts = [
        f"CAST(year({lt}) AS INTEGER) AS year", f"CAST(month({lt}) AS INTEGER) AS month",
        f"CAST(day({lt}) AS INTEGER) AS dayOfMonth",
    ]
    if compat:
        ms = f"({utc_timestamp(f'CAST(floor({ts} / 1000.0) AS BIGINT)')})"
        parts += [
            f"CAST(dayofweek({lt}) + 1 AS VARCHAR) AS dayOfWeek", f"CAST(hour({lt}) AS INTEGER) AS hour",
            f"CAST(minute({lt}) AS INTEGER) AS minitue",
            f"CASE WHEN hour({ms}) < 12 THEN 'AM' WHEN hour({ms}) >= 12 THEN 'PM' END AS am_pm",
        ]
    else:
        parts += [
            f"CAST(dayofweek({lt}) + 1 AS INTEGER) AS dayOfWeek", f"CAST(hour({lt}) AS INTEGER) AS hour",
            f"CAST(minute({lt}) AS INTEGER) AS minute",
            f"CASE WHEN hour({lt}) < 12 THEN 'AM' WHEN hour({lt}) >= 12 THEN 'PM' END AS am_pm",
        ]
    return ", ".join(parts)


def fact_select(table: str, payload: str, compat: bool = False) -> str:
    pay = _dec("rating") + " AS rating" if payload == "rating" else "tag"
    return (
        f"WITH r AS (SELECT {_int('userId')} AS userId, {_int('movieId')} AS movieId, {pay}, "
        f"{_int('\"timestamp\"', 'BIGINT')} AS ts FROM {table}), t AS (SELECT *, {utc_timestamp('ts')} AS lt FROM r) "
        f"SELECT userId, movieId, {payload}, {_calendar('ts', 'lt', compat)}, ts FROM t"
    )


def _summary(source: str) -> str:
    return (
        f"WITH r AS (SELECT {_int('movieId')} AS movieId, {_dec('rating')} AS rating, "
        f"{_int('\"timestamp\"', 'BIGINT')} AS ts FROM {source}) "
        "SELECT movieId, avg(rating) AS avg_rating, sum(rating) AS total_rating, "
        "CAST(count(rating) AS INTEGER) AS no_rating, min(ts) AS first_rated_ts, max(ts) AS last_rated_ts "
        "FROM r GROUP BY movieId"
    )


_NORMAL_TAG = "NULLIF(trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')), '')"

MOVIE_RATING_SUMMARY = _summary("ratings")
SUMMARY_OVER_BOTH_DELIVERIES = _summary("(SELECT * FROM ratings UNION ALL SELECT * FROM rating_updates)")

DIM_MOVIES = f"SELECT movieId AS id, title, {_YEAR} AS year, {_TOKEN_FLAGS} FROM movies"
DIM_MOVIES_COMPAT = (
    f"SELECT movieId AS id, title, {_int(_FIRST_PARENTHESES)} AS year, {_NEEDLE_FLAGS} FROM movies"
)
FACT_RATINGS = fact_select("ratings", "rating")
FACT_RATINGS_COMPAT = fact_select("ratings", "rating", compat=True)
FACT_TAGS = fact_select("tags", "tag")
FACT_TAGS_COMPAT = fact_select("tags", "tag", compat=True)

TAG_MOVIE_INDEX = (
    "SELECT t.tag, coalesce(list_sort(list(m.title) FILTER (WHERE m.title IS NOT NULL)), []::VARCHAR[]) AS movies "
    "FROM tags t JOIN movies m ON t.movieId = m.movieId GROUP BY t.tag"
)

TOP_RATED_MOVIES = (
    f"WITH {VALID_RATINGS_CTE}, s AS (SELECT movieId, count(*) AS n, avg(rating) AS a FROM v GROUP BY movieId "
    "HAVING count(*) >= 50), r AS (SELECT *, row_number() OVER (ORDER BY a DESC, n DESC, movieId) AS rk FROM s), "
    f"ti AS (SELECT {_int('movieId')} AS movieId, min(title) AS title FROM movies GROUP BY 1) "
    "SELECT CAST(rk AS INTEGER) AS rank, r.movieId, ti.title, n AS n_ratings, a AS avg_rating "
    "FROM r LEFT JOIN ti ON ti.movieId = r.movieId WHERE rk <= 100 ORDER BY rk"
)

WEIGHTED_RATING_RANKING = (
    f"WITH {VALID_RATINGS_CTE}, c AS (SELECT avg(rating) AS c FROM v) "
    "SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating, "
    "(count(*) * avg(rating) + 100 * any_value(c.c)) / (count(*) + 100) AS score FROM v, c GROUP BY movieId"
)

GENRE_RATING_STATS = (
    f"WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE} "
    "SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT v.movieId) AS n_movies "
    "FROM v JOIN mg ON mg.movieId = v.movieId GROUP BY genre"
)

MONTHLY_RATING_TREND = (
    f"WITH {VALID_RATINGS_CTE}, t AS (SELECT *, {utc_timestamp('ts')} AS lt FROM v) "
    "SELECT CAST(year(lt) AS INTEGER) AS year, CAST(month(lt) AS INTEGER) AS month, count(*) AS n_ratings, "
    "avg(rating) AS avg_rating, count(DISTINCT userId) AS n_users FROM t WHERE lt IS NOT NULL GROUP BY 1, 2"
)

_STARS = [(s / 2, f"r{int(s / 2)}_{int(s * 5) % 10}") for s in range(1, 11)]
RATING_HISTOGRAM = (
    f"WITH {VALID_RATINGS_CTE} SELECT movieId, "
    + ", ".join(f"count(*) FILTER (WHERE rating = {v}) AS {n}" for v, n in _STARS)
    + " FROM v GROUP BY movieId"
)

USER_ACTIVITY_STATS = (
    f"WITH {VALID_RATINGS_CTE}, t AS (SELECT *, {utc_timestamp('ts')} AS lt FROM v) "
    "SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS distinct_movies, avg(rating) AS avg_rating, "
    "min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(lt AS DATE)) AS active_days FROM t GROUP BY userId"
)

MOVIES_PER_RELEASE_YEAR = (
    f"SELECT year, count(DISTINCT movieId) AS n_movies FROM (SELECT {_int('movieId')} AS movieId, {_YEAR} AS year "
    "FROM movies) WHERE movieId IS NOT NULL GROUP BY year"
)

WEEKDAY_HOUR_ACTIVITY = (
    f"WITH {VALID_RATINGS_CTE}, t AS (SELECT *, {utc_timestamp('ts')} AS lt FROM v) "
    "SELECT CAST(dayofweek(lt) + 1 AS INTEGER) AS dayOfWeek, CAST(hour(lt) AS INTEGER) AS hour, "
    "count(*) AS n_ratings, avg(rating) AS avg_rating FROM t WHERE lt IS NOT NULL GROUP BY 1, 2"
)

GENRE_YEAR_CUBE = (
    f"WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}, "
    f"y AS (SELECT movieId, CAST(year({utc_timestamp('ts')}) AS INTEGER) AS year, rating FROM v), "
    "j AS (SELECT genre, year, rating FROM y JOIN mg ON mg.movieId = y.movieId) "
    "SELECT genre, year, 0 AS level, count(*) AS n_ratings, avg(rating) AS avg_rating FROM j GROUP BY genre, year "
    "UNION ALL SELECT genre, NULL, 1, count(*), avg(rating) FROM j GROUP BY genre "
    "UNION ALL SELECT NULL, year, 2, count(*), avg(rating) FROM y GROUP BY year "
    "UNION ALL SELECT NULL, NULL, 3, count(*), avg(rating) FROM y"
)

USER_GENRE_AFFINITY = (
    f"WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}, "
    "ug AS (SELECT userId, genre, count(*) AS n, avg(rating) AS a FROM v JOIN mg ON mg.movieId = v.movieId GROUP BY 1, 2), "
    "um AS (SELECT userId, avg(rating) AS m FROM v GROUP BY 1) "
    "SELECT ug.userId, genre, n AS n_ratings, a AS avg_rating, a - m AS lift FROM ug JOIN um ON ug.userId = um.userId"
)

TOP_MOVIES_PER_GENRE = (
    f"WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}, "
    "s AS (SELECT movieId, count(*) AS n, avg(rating) AS a FROM v GROUP BY movieId HAVING count(*) >= 20), "
    "r AS (SELECT genre, s.movieId, n, a, row_number() OVER (PARTITION BY genre ORDER BY a DESC, n DESC, s.movieId) AS rk "
    "FROM s JOIN mg ON mg.movieId = s.movieId) "
    "SELECT genre, CAST(rk AS INTEGER) AS rank, movieId, n AS n_ratings, a AS avg_rating FROM r WHERE rk <= 10"
)

TRENDING_MOVIES = (
    f"WITH {VALID_BOTH_CTE}, c AS (SELECT movieId, "
    "count(*) FILTER (WHERE ts >= 1798761600 - 2592000 AND ts < 1798761600) AS recent, "
    "count(*) FILTER (WHERE ts >= 1798761600 - 5184000 AND ts < 1798761600 - 2592000) AS previous FROM v GROUP BY movieId), "
    "r AS (SELECT *, recent / (previous + 1) AS growth FROM c WHERE recent >= 10), "
    "k AS (SELECT *, row_number() OVER (ORDER BY growth DESC, recent DESC, movieId) AS rk FROM r) "
    "SELECT CAST(rk AS INTEGER) AS rank, movieId, recent, previous, growth FROM k WHERE rk <= 50 ORDER BY rk"
)

USER_COHORT_RETENTION = (
    f"WITH {VALID_RATINGS_CTE}, t AS (SELECT userId, {utc_timestamp('ts')} AS lt FROM v), "
    "um AS (SELECT DISTINCT userId, year(lt) * 12 + month(lt) - 1 AS m FROM t WHERE lt IS NOT NULL), "
    "c AS (SELECT userId, min(m) AS cohort FROM um GROUP BY 1), sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1) "
    "SELECT CAST(floor(c.cohort / 12) AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month, "
    "CAST(um.m - c.cohort AS INTEGER) AS months_since, count(*) AS active_users, any_value(sz.cohort_size) AS cohort_size "
    "FROM um JOIN c ON um.userId = c.userId JOIN sz ON sz.cohort = c.cohort GROUP BY c.cohort, um.m - c.cohort"
)

RATING_CHANGE_HISTORY = (
    f"WITH {VALID_BOTH_CTE}, w AS (SELECT userId, movieId, "
    "lag(ts) OVER p AS prev_ts, lag(rating) OVER p AS prev_rating, ts, rating, row_number() OVER p AS rn "
    "FROM v WINDOW p AS (PARTITION BY userId, movieId ORDER BY ts, rating)) "
    "SELECT userId, movieId, prev_ts, prev_rating, ts, rating FROM w WHERE rn > 1"
)

RATING_TO_TAG_LAG = (
    f"WITH {VALID_RATINGS_CTE}, fr AS (SELECT userId, movieId, min(ts) AS f FROM v GROUP BY 1, 2), "
    f"tg AS (SELECT {_int('userId')} AS userId, {_int('movieId')} AS movieId, {_int('\"timestamp\"', 'BIGINT')} AS ts, tag FROM tags), "
    "ft AS (SELECT userId, movieId, min(ts) AS f FROM tg WHERE userId IS NOT NULL AND movieId IS NOT NULL "
    "AND ts IS NOT NULL AND tag IS NOT NULL GROUP BY 1, 2) "
    "SELECT fr.userId, fr.movieId, fr.f AS first_rating_ts, ft.f AS first_tag_ts, ft.f - fr.f AS lag_seconds "
    "FROM fr JOIN ft ON fr.userId = ft.userId AND fr.movieId = ft.movieId"
)

USER_RATING_SESSIONS = (
    f"WITH p AS (SELECT userId, ts FROM ({parsed_ratings_select('ratings')} UNION ALL {parsed_ratings_select('rating_updates')}) "
    "WHERE userId IS NOT NULL AND ts IS NOT NULL), "
    "x AS (SELECT userId, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 1800 THEN 1 ELSE 0 END AS nw "
    "FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts)), "
    "y AS (SELECT *, sum(nw) OVER (PARTITION BY userId ORDER BY ts, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM x) "
    "SELECT userId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ratings FROM y GROUP BY userId, sid"
)

GROUPED_STATS = (
    f"WITH r AS ({parsed_ratings_select('ratings')}) SELECT userId, avg(rating) AS avg_rating, sum(rating) AS total_rating, "
    "CAST(count(rating) AS INTEGER) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY userId"
)

_CATALOGUE_IDS = f"(SELECT DISTINCT {_int('movieId')} AS movieId FROM movies)"

ORPHAN_RATINGS = (
    f"WITH r AS ({parsed_ratings_select('ratings')}), cat AS {_CATALOGUE_IDS} "
    "SELECT movieId, count(*) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts FROM r "
    "WHERE movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.movieId = r.movieId) GROUP BY movieId"
)

UNRATED_MOVIES = (
    f"WITH {VALID_RATINGS_CTE}, cat AS (SELECT {_int('movieId')} AS movieId, min(title) AS title FROM movies "
    f"WHERE {_int('movieId')} IS NOT NULL GROUP BY 1) "
    "SELECT movieId, title FROM cat WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.movieId = cat.movieId)"
)

DUPLICATE_MOVIE_IDS = (
    f"SELECT movieId, count(*) AS n_rows, count(DISTINCT title) AS n_titles, count(DISTINCT genres) AS n_genres "
    f"FROM (SELECT {_int('movieId')} AS movieId, title, genres FROM movies) WHERE movieId IS NOT NULL "
    "GROUP BY movieId HAVING count(*) > 1"
)


def _quality(table: str, column: str) -> str:
    c = f'"{column}"'
    if column in ("userId", "movieId"):
        ok = f"{_int(c)} IS NOT NULL"
    elif column == "rating":
        d = _dec(c)
        ok = f"coalesce(({d}) BETWEEN 0.5 AND 5.0 AND ({d}) * 2 = floor(({d}) * 2), false)"
    elif column == "timestamp":
        ok = f"coalesce(({_int(c, 'BIGINT')}) BETWEEN 820454400 AND 1830297600, false)"
    else:
        ok = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> ''"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count({c}) AS n_null, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({ok})) AS n_invalid FROM {table}"
    )


DATA_QUALITY_REPORT = " UNION ALL ".join(
    _quality(t, c)
    for t, cols in [
        ("movies", ["movieId", "title", "genres"]),
        ("ratings", ["userId", "movieId", "rating", "timestamp"]),
        ("rating_updates", ["userId", "movieId", "rating", "timestamp"]),
        ("tags", ["userId", "movieId", "tag", "timestamp"]),
    ]
    for c in cols
)

QUARANTINE_BAD_RATINGS = (
    f"SELECT userId, movieId, rating, \"timestamp\", CASE "
    "WHEN userId = 'userId' AND movieId = 'movieId' AND rating = 'rating' AND \"timestamp\" = 'timestamp' THEN 'header' "
    f"WHEN coalesce(({_int('userId')}) >= 1, false) = false THEN 'bad_user' "
    f"WHEN coalesce(({_int('movieId')}) >= 1, false) = false THEN 'bad_movie' "
    f"WHEN coalesce(({_dec('rating')}) BETWEEN 0.5 AND 5.0 AND ({_dec('rating')}) * 2 = floor(({_dec('rating')}) * 2), false) = false "
    "THEN 'bad_rating' "
    f"WHEN coalesce(({_int('\"timestamp\"', 'BIGINT')}) >= 788918400 "
    f"AND ({_int('\"timestamp\"', 'BIGINT')}) < 1830297600, false) = false THEN 'bad_timestamp' "
    "END AS reason FROM ratings"
)

LATE_RATING_ARRIVALS = (
    f"SELECT userId, movieId, rating, ts, CAST(floor((1782864000 - ts) / 86400) AS BIGINT) AS lateness_days "
    f"FROM ({parsed_ratings_select('rating_updates')}) WHERE ts < 1782864000"
)

DEDUPE_RATING_REPLAYS = (
    "SELECT userId, movieId, rating, \"timestamp\", count(*) AS copies FROM "
    "(SELECT * FROM ratings UNION ALL SELECT * FROM rating_updates) GROUP BY ALL"
)

DUPLICATE_KEYS = "SELECT movieId, userId, count(*) AS count FROM ratings GROUP BY movieId, userId HAVING count(*) > 1"
SORTED_KEY_COUNTS = (
    "SELECT userId, movieId, count(*) AS count FROM ratings GROUP BY userId, movieId "
    "ORDER BY userId NULLS FIRST, movieId NULLS FIRST"
)
DROP_HEADER_ROWS = (
    "SELECT * FROM ratings WHERE NOT (userId IS NOT DISTINCT FROM 'userId' AND movieId IS NOT DISTINCT FROM 'movieId' "
    "AND rating IS NOT DISTINCT FROM 'rating' AND \"timestamp\" IS NOT DISTINCT FROM 'timestamp')"
)
CAST_COLUMNS = parsed_ratings_select("ratings")
PROJECT_COLUMNS = "SELECT movieId AS movie_id, userId AS user_id, tag FROM tags"
PREVIEW = f"SELECT * FROM ({MOVIE_RATING_SUMMARY}) ORDER BY movieId NULLS FIRST LIMIT 20"

_NORMAL_TAGS_CTE = (
    f"nt AS (SELECT {_int('userId')} AS userId, {_int('movieId')} AS movieId, {_NORMAL_TAG} AS tag FROM tags), "
    "n AS (SELECT * FROM nt WHERE tag IS NOT NULL)"
)

TAG_FREQUENCY = (
    f"WITH {_NORMAL_TAGS_CTE} SELECT tag, count(*) AS n_events, count(DISTINCT userId) AS n_users, "
    "count(DISTINCT movieId) AS n_movies FROM n GROUP BY tag"
)

NORMALIZED_TAG_INDEX = (
    f"WITH {_NORMAL_TAGS_CTE}, m AS (SELECT {_int('movieId')} AS movieId, title FROM movies) "
    "SELECT tag, list_sort(list(DISTINCT title)) AS titles, CAST(count(DISTINCT title) AS INTEGER) AS n_titles "
    "FROM n JOIN m ON n.movieId = m.movieId WHERE title IS NOT NULL GROUP BY tag"
)

MOVIE_TAG_PROFILE = (
    f"WITH {_NORMAL_TAGS_CTE}, c AS (SELECT movieId, tag, count(*) AS n_events, count(DISTINCT userId) AS n_users "
    "FROM n WHERE movieId IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY n_events DESC, n_users DESC, tag) AS rk FROM c) "
    "SELECT movieId, CAST(rk AS INTEGER) AS rank, tag, n_events, n_users FROM r WHERE rk <= 5"
)

TAG_CLOUD_BY_GENRE = (
    f"WITH {_NORMAL_TAGS_CTE}, {MOVIE_GENRES_CTE}, c AS (SELECT genre, tag, count(*) AS n_events "
    "FROM n JOIN mg ON mg.movieId = n.movieId GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n_events DESC, tag) AS rk FROM c) "
    "SELECT genre, CAST(rk AS INTEGER) AS rank, tag, n_events FROM r WHERE rk <= 20"
)

HEAVY_HITTER_TAGS = (
    f"WITH {_NORMAL_TAGS_CTE}, c AS (SELECT tag, count(*) AS approx_events FROM n GROUP BY tag) "
    "SELECT * FROM c WHERE approx_events >= 0.01 * (SELECT sum(approx_events) FROM c)"
)

COLLECT_BY_KEY = (
    "SELECT movieId, coalesce(list_sort(list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags, "
    "CAST(count(DISTINCT tag) AS INTEGER) AS n_tags FROM tags GROUP BY movieId"
)

JOIN_MOVIES_TAGS = "SELECT t.movieId, m.title, t.tag FROM tags t JOIN movies m ON t.movieId = m.movieId"
GENRE_FLAGS = f"SELECT movieId, genres, {_TOKEN_FLAGS} FROM movies"
TITLE_YEAR = f"SELECT movieId, title, {_YEAR} AS year FROM movies"
GENRE_EXPLODE = (
    "SELECT movieId, trim(g) AS genre, CAST(pos AS INTEGER) AS position FROM ("
    "SELECT movieId, unnest(string_split(genres, '|')) AS g, generate_subscripts(string_split(genres, '|'), 1) AS pos "
    "FROM movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)') WHERE trim(g) <> ''"
)

CALENDAR_PARTS = (
    f"WITH r AS (SELECT {_int('\"timestamp\"', 'BIGINT')} AS ts FROM tags), "
    "t AS (SELECT ts, CASE WHEN ts BETWEEN -62135596800 AND 253402300799 "
    "THEN timezone('America/New_York', to_timestamp(ts)) END AS lt FROM r) "
    "SELECT ts, CAST(year(lt) AS INTEGER) AS year, CAST(month(lt) AS INTEGER) AS month, "
    "CAST(day(lt) AS INTEGER) AS dayOfMonth, CAST(dayofweek(lt) + 1 AS INTEGER) AS dayOfWeek, "
    "CAST(hour(lt) AS INTEGER) AS hour, CAST(minute(lt) AS INTEGER) AS minute FROM t"
)

AM_PM = (
    f"WITH r AS (SELECT {_int('\"timestamp\"', 'BIGINT')} AS ts FROM ratings), t AS (SELECT ts, {utc_timestamp('ts')} AS lt FROM r) "
    "SELECT ts, CASE WHEN hour(lt) < 12 THEN 'AM' WHEN hour(lt) >= 12 THEN 'PM' END AS am_pm FROM t"
)

BASELINE_MOVIE_BIAS = (
    f"WITH {VALID_RATINGS_CTE}, c AS (SELECT avg(rating) AS mu FROM v) "
    "SELECT movieId, count(*) AS n_ratings, sum(rating - c.mu) / (count(*) + 25) AS bias, "
    "any_value(c.mu) + sum(rating - c.mu) / (count(*) + 25) AS predicted FROM v, c GROUP BY movieId"
)

BASELINE_HOLDOUT_RMSE = (
    f"WITH {VALID_BOTH_CTE}, tr AS (SELECT * FROM v WHERE ts < 1782864000), te AS (SELECT * FROM v WHERE ts >= 1782864000), "
    "g AS (SELECT avg(rating) AS mu FROM tr), "
    "bm AS (SELECT movieId, sum(rating - g.mu) / (count(*) + 25) AS b FROM tr, g GROUP BY movieId), "
    "bu AS (SELECT tr.userId, sum(tr.rating - g.mu - coalesce(bm.b, 0)) / (count(*) + 10) AS b "
    "FROM tr CROSS JOIN g LEFT JOIN bm ON bm.movieId = tr.movieId GROUP BY tr.userId), "
    "p AS (SELECT te.rating, least(greatest(g.mu + coalesce(bm.b, 0) + coalesce(bu.b, 0), 0.5), 5.0) AS pred "
    "FROM te CROSS JOIN g LEFT JOIN bm ON bm.movieId = te.movieId LEFT JOIN bu ON bu.userId = te.userId) "
    "SELECT (SELECT count(*) FROM tr) AS n_train, count(*) AS n_test, sqrt(avg((pred - rating) * (pred - rating))) AS rmse, "
    "avg(abs(pred - rating)) AS mae FROM p"
)

MOVIE_COPAIR_COUNTS = (
    f"WITH {VALID_RATINGS_CTE}, l AS (SELECT DISTINCT userId, movieId FROM v WHERE rating >= 4.0), "
    "u AS (SELECT userId FROM l GROUP BY userId HAVING count(*) <= 1000), "
    "k AS (SELECT l.* FROM l JOIN u ON l.userId = u.userId) "
    "SELECT a.movieId AS movieA, b.movieId AS movieB, count(*) AS co_users FROM k a JOIN k b "
    "ON a.userId = b.userId AND a.movieId < b.movieId GROUP BY 1, 2 HAVING count(*) >= 20"
)

ITEM_COSINE_SIMILARITY = (
    f"WITH {VALID_RATINGS_CTE}, lt AS (SELECT userId, movieId, rating FROM (SELECT *, row_number() OVER "
    "(PARTITION BY userId, movieId ORDER BY ts DESC, rating DESC) AS rn FROM v) WHERE rn = 1), "
    "u AS (SELECT userId FROM lt GROUP BY userId HAVING count(*) <= 1000), "
    "k AS (SELECT lt.* FROM lt JOIN u ON lt.userId = u.userId) "
    "SELECT a.movieId AS movieA, b.movieId AS movieB, count(*) AS common_users, "
    "sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS similarity "
    "FROM k a JOIN k b ON a.userId = b.userId AND a.movieId < b.movieId GROUP BY 1, 2 HAVING count(*) >= 20"
)

UPSERT_LATEST_RATINGS = (
    f"WITH {VALID_BOTH_CTE} SELECT userId, movieId, rating, ts FROM (SELECT *, row_number() OVER "
    "(PARTITION BY userId, movieId ORDER BY ts DESC, rating DESC) AS rn FROM v) WHERE rn = 1"
)

WAREHOUSE_BUILD = (
    "SELECT 'dim_movies' AS table_name, (SELECT count(*) FROM movies) AS row_count "
    "UNION ALL SELECT 'fact_ratings', (SELECT count(*) FROM ratings) "
    "UNION ALL SELECT 'fact_tags', (SELECT count(*) FROM tags) "
    f"UNION ALL SELECT 'movie_rating_summary', (SELECT count(*) FROM ({MOVIE_RATING_SUMMARY})) "
    f"UNION ALL SELECT 'tag_movie_index', (SELECT count(*) FROM ({TAG_MOVIE_INDEX}))"
)

# Query name -> statement, for every query whose result SQL states exactly.
BY_QUERY = {
    "movie_rating_summary": MOVIE_RATING_SUMMARY,
    "dim_movies": DIM_MOVIES,
    "dim_movies_compat": DIM_MOVIES_COMPAT,
    "fact_ratings": FACT_RATINGS,
    "fact_ratings_compat": FACT_RATINGS_COMPAT,
    "fact_tags": FACT_TAGS,
    "fact_tags_compat": FACT_TAGS_COMPAT,
    "tag_movie_index": TAG_MOVIE_INDEX,
    "warehouse_build": WAREHOUSE_BUILD,
    "top_rated_movies": TOP_RATED_MOVIES,
    "weighted_rating_ranking": WEIGHTED_RATING_RANKING,
    "genre_rating_stats": GENRE_RATING_STATS,
    "monthly_rating_trend": MONTHLY_RATING_TREND,
    "rating_histogram": RATING_HISTOGRAM,
    "user_activity_stats": USER_ACTIVITY_STATS,
    "movies_per_release_year": MOVIES_PER_RELEASE_YEAR,
    "weekday_hour_activity": WEEKDAY_HOUR_ACTIVITY,
    "genre_year_cube": GENRE_YEAR_CUBE,
    "user_genre_affinity": USER_GENRE_AFFINITY,
    "top_movies_per_genre": TOP_MOVIES_PER_GENRE,
    "trending_movies": TRENDING_MOVIES,
    "user_cohort_retention": USER_COHORT_RETENTION,
    "rating_change_history": RATING_CHANGE_HISTORY,
    "rating_to_tag_lag": RATING_TO_TAG_LAG,
    "user_rating_sessions": USER_RATING_SESSIONS,
    "grouped_stats": GROUPED_STATS,
    "orphan_ratings": ORPHAN_RATINGS,
    "unrated_movies": UNRATED_MOVIES,
    "duplicate_movie_ids": DUPLICATE_MOVIE_IDS,
    "data_quality_report": DATA_QUALITY_REPORT,
    "quarantine_bad_ratings": QUARANTINE_BAD_RATINGS,
    "late_rating_arrivals": LATE_RATING_ARRIVALS,
    "dedupe_rating_replays": DEDUPE_RATING_REPLAYS,
    "duplicate_keys": DUPLICATE_KEYS,
    "sorted_key_counts": SORTED_KEY_COUNTS,
    "drop_header_rows": DROP_HEADER_ROWS,
    "cast_columns": CAST_COLUMNS,
    "project_columns": PROJECT_COLUMNS,
    "preview": PREVIEW,
}
