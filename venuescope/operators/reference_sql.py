"""Reference statements of the queries in plain SQL (DuckDB dialect).

Each constant states what one query returns, written row by row over the five
source tables (``users``, ``venues``, ``checkins``, ``ratings``,
``socialgraph``) and independently of the Spark plans: repeated edges are
expanded instead of weighted, geohashes are built from strings of bits instead
of Morton codes, percentiles use the SQL discrete quantile, and positions use
plain window functions. The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
PREFIX_KM = "[20000.0, 5003.53, 625.441, 123.264, 19.545, 3.803, 0.61, 0.118, 0.019, 0.00371, 0.0006]"
AS_OF = "TIMESTAMP '2024-02-01 12:00:00'"
WINDOW_START = "TIMESTAMP '2012-01-01 00:00:00'"
WINDOW_END = "TIMESTAMP '2013-01-01 00:00:00'"

_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?$"


def parsed_time(col: str) -> str:
    """SQL for the check-in time text read as a UTC timestamp, NULL when malformed."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_matches({t}, '{_TIME_SHAPE}') AND substr({t}, 1, 4) <> '0000' "
        f"AND try_strptime(substr({t}, 1, 10), '%Y-%m-%d') IS NOT NULL "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS TIMESTAMP) + to_microseconds("
        f"CASE WHEN length({t}) > 10 THEN CAST(round((CAST(substr({t}, 12, 2) AS BIGINT) * 3600 "
        f"+ CAST(substr({t}, 15, 2) AS BIGINT) * 60 + CAST(substr({t}, 18) AS DECIMAL(18, 6))) "
        f"* 1000000) AS BIGINT) ELSE 0 END) END)"
    )


def _axis_bits(value: str, offset: int, span: int) -> str:
    q = (f"CAST(floor(least(greatest(({value} + {offset}) / {span} * 1073741824.0, 0), 1073741823)) "
         f"AS BIGINT)")
    return f"lpad(bin({q}), 30, '0')"


def point_bits(lat: str, lon: str) -> str:
    """SQL for the 60 geohash bits of a point as text, longitude first; NULL without a point."""
    xb, yb = _axis_bits(lon, 180, 360), _axis_bits(lat, 90, 180)
    inter = (f"array_to_string(list_transform(range(1, 31), lambda i: "
             f"substr({xb}, i::INT, 1) || substr({yb}, i::INT, 1)), '')")
    return (f"(CASE WHEN {lat} IS NULL OR {lon} IS NULL OR isnan({lat}) OR isnan({lon}) "
            f"THEN NULL ELSE {inter} END)")


def cell_of_bits(bits: str, chars: int = 4) -> str:
    """SQL for the geohash text of the first ``chars`` characters of a bit string."""
    return (f"array_to_string(list_transform(range(0, {chars}), lambda k: substr('{GEOHASH_ALPHABET}', "
            f"1 + list_sum(list_transform(range(0, 5), lambda j: CAST(substr({bits}, (5 * k + j + 1)::INT, 1) "
            f"AS INT) * (1 << (4 - j)::INT)))::INT, 1)), '')")


def cell(lat: str, lon: str) -> str:
    return cell_of_bits(point_bits(lat, lon))


def km_of_bits(a: str, b: str) -> str:
    """SQL for the prefix-table distance between two points given as bit strings."""
    ladder = " ".join(f"WHEN left({a}, {5 * k}) = left({b}, {5 * k}) THEN {k}" for k in range(10, 0, -1))
    return f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE {PREFIX_KM}[1 + (CASE {ladder} ELSE 0 END)] END)"


_PR = "pr AS (SELECT user_id, venue_id, avg(rating) AS r FROM ratings GROUP BY user_id, venue_id)"
_PROF = "prof AS (SELECT id FROM users WHERE id IN (SELECT user_id FROM checkins))"
_UV = (
    "uv AS (SELECT c.user_id, c.venue_id, count(*) AS n, max(" + parsed_time("c.created_at") + ") AS last, "
    "any_value(pr.r) AS r FROM checkins c LEFT JOIN pr ON pr.user_id = c.user_id AND pr.venue_id = c.venue_id "
    "WHERE c.venue_id IS NOT NULL AND c.user_id IN (SELECT id FROM prof) GROUP BY c.user_id, c.venue_id)"
)
_ACTIVE = ("active AS (SELECT u.id AS user_id, count(*) AS total_chk FROM users u "
           "JOIN checkins c ON c.user_id = u.id GROUP BY u.id)")
_FRIEND_COUNT = (
    "fc AS (SELECT a.user_id, CAST(count(DISTINCT s.second_user_id) AS INTEGER) AS n, count(s.first_user_id) AS e "
    "FROM active a LEFT JOIN socialgraph s ON s.first_user_id = a.user_id GROUP BY a.user_id), "
    "connected AS (SELECT user_id FROM (SELECT user_id, row_number() OVER (ORDER BY "
    "CASE WHEN e = 0 THEN NULL ELSE n END DESC NULLS LAST, user_id) AS pos FROM fc) WHERE pos <= 10)"
)
_TOP_ACTIVE = ("cohort AS (SELECT user_id FROM (SELECT user_id, row_number() OVER "
               "(ORDER BY total_chk DESC, user_id) AS pos FROM active) WHERE pos <= 10)")

PAIR_RATINGS = "SELECT user_id, venue_id, avg(rating) AS rating FROM ratings GROUP BY user_id, venue_id"

FRIEND_SETS = (
    "SELECT first_user_id, coalesce(list_sort(list(DISTINCT second_user_id) "
    "FILTER (WHERE second_user_id IS NOT NULL)), []::BIGINT[]) AS friends "
    "FROM socialgraph GROUP BY first_user_id"
)

CHECKINS_WITH_RATING = (
    f"WITH {_PR} SELECT c.id, c.user_id, c.venue_id, pr.r AS rating FROM checkins c "
    "LEFT JOIN pr ON pr.user_id = c.user_id AND pr.venue_id = c.venue_id"
)

USER_CHECKIN_TOTAL = "SELECT id, user_id, count(*) OVER (PARTITION BY user_id) AS total_chk FROM checkins"

USER_VENUE_TOTAL = ("SELECT id, user_id, venue_id, count(*) OVER (PARTITION BY user_id, venue_id) "
                    "AS total_venue_chk FROM checkins")

CHECKIN_SEQUENCE = (
    "SELECT id, user_id, t AS created_at, CAST(row_number() OVER (PARTITION BY user_id "
    "ORDER BY t ASC NULLS FIRST, id) AS INTEGER) AS checkin_seq "
    f"FROM (SELECT id, user_id, {parsed_time('created_at')} AS t FROM checkins)"
)

CONFORM_CHECKINS = (
    "SELECT id, user_id, venue_id, latitude AS c_latitude, longitude AS c_longitude, "
    f"{parsed_time('created_at')} AS created_at FROM checkins"
)

CHECKINS_WITH_VENUE = (
    "SELECT c.id, c.user_id, c.venue_id, c.latitude AS c_latitude, c.longitude AS c_longitude, "
    "v.latitude, v.longitude FROM checkins c LEFT JOIN venues v ON v.id = c.venue_id"
)

GEO_TAG = f"SELECT id, latitude, longitude, {cell('latitude', 'longitude')} AS gh4 FROM users"

VENUE_CELLS = f"SELECT id, latitude, longitude, {cell('latitude', 'longitude')} AS gh4 FROM venues"

_BITS = (
    "bits AS (SELECT c.*, v.latitude AS v_lat, v.longitude AS v_lon, "
    f"{point_bits('v.latitude', 'v.longitude')} AS vb, {point_bits('c.latitude', 'c.longitude')} AS cb "
    "FROM checkins c LEFT JOIN venues v ON v.id = c.venue_id)"
)

CHECKIN_OFFSET = f"WITH {_BITS} SELECT id, venue_id, {km_of_bits('vb', 'cb')} AS dst FROM bits"

GEO_SQL = (f"WITH {_BITS} SELECT id, {cell_of_bits('cb')} AS c_gh4, "
           f"{km_of_bits('vb', 'cb')} AS dst FROM bits")

STREAMING_CHECKIN_ENRICHMENT = (
    f"WITH {_BITS} SELECT id, user_id, venue_id, v_lat AS latitude, v_lon AS longitude, "
    f"latitude AS c_latitude, longitude AS c_longitude, {km_of_bits('vb', 'cb')} AS dst, "
    f"{cell_of_bits('vb')} AS v_gh4, {parsed_time('created_at')} AS created_at FROM bits"
)

ENRICHED_CHECKINS = (
    f"WITH {_BITS}, e AS (SELECT *, {parsed_time('created_at')} AS t FROM bits) "
    "SELECT id, user_id, venue_id, v_lat AS latitude, v_lon AS longitude, latitude AS c_latitude, "
    f"longitude AS c_longitude, {km_of_bits('vb', 'cb')} AS dst, {cell_of_bits('vb')} AS v_gh4, "
    "t AS created_at, count(*) OVER (PARTITION BY user_id) AS total_chk, "
    "CAST(row_number() OVER (PARTITION BY user_id ORDER BY t ASC NULLS FIRST, id) AS INTEGER) AS checkin_seq, "
    "count(*) OVER (PARTITION BY user_id, venue_id) AS total_venue_chk FROM e"
)

ACTIVE_USERS = (
    "SELECT u.id, any_value(u.latitude) AS u_latitude, any_value(u.longitude) AS u_longitude, "
    "count(*) AS total_chk FROM users u JOIN checkins c ON c.user_id = u.id GROUP BY u.id"
)

USERS_WITH_FRIENDS = (
    f"WITH {_ACTIVE}, fs AS ({FRIEND_SETS}) SELECT a.user_id AS id, a.total_chk, fs.friends "
    "FROM active a LEFT JOIN fs ON fs.first_user_id = a.user_id"
)

FRIEND_EDGES = (
    f"WITH {_ACTIVE} SELECT s.first_user_id, s.second_user_id, a.total_chk AS friend_total_chk "
    "FROM socialgraph s JOIN active a ON a.user_id = s.second_user_id"
)

USER_VENUE_SUMMARY = (
    f"WITH {_PR}, {_PROF}, {_UV} SELECT user_id, venue_id, last AS last_visit, r AS rating, n AS visits FROM uv"
)

FRIEND_VENUE_STATS = (
    f"WITH {_PR}, {_PROF}, {_UV} SELECT s.first_user_id AS user_id, g.venue_id, avg(g.r) AS friend_rating, "
    "sum(g.n) AS friend_visits, count(*) AS friend_edges FROM socialgraph s "
    "JOIN prof p ON p.id = s.first_user_id JOIN uv g ON g.user_id = s.second_user_id "
    "GROUP BY s.first_user_id, g.venue_id"
)

_EDGES = ("edges AS (SELECT DISTINCT s.first_user_id AS user_id, s.second_user_id AS friend_id "
          "FROM socialgraph s WHERE s.first_user_id IN (SELECT id FROM prof) "
          "AND s.second_user_id IN (SELECT id FROM prof))")

SHARED_VENUES = (
    f"WITH {_PR}, {_PROF}, {_UV}, {_EDGES} SELECT e.user_id, e.friend_id, g.venue_id, "
    "u.r AS user_rating, g.r AS friend_rating, g.n AS friend_visits FROM edges e "
    "JOIN uv g ON g.user_id = e.friend_id JOIN uv u ON u.user_id = e.user_id AND u.venue_id = g.venue_id"
)

_RATED_INTERACTIONS = (
    "ri AS (SELECT c.user_id, c.venue_id, any_value(pr.r) AS rating FROM checkins c "
    "JOIN pr ON pr.user_id = c.user_id AND pr.venue_id = c.venue_id "
    "WHERE pr.r IS NOT NULL GROUP BY c.user_id, c.venue_id)"
)

NORMALIZE_SCORES = (
    f"WITH {_PR}, {_RATED_INTERACTIONS} SELECT user_id, venue_id, rating, "
    "CASE WHEN max(rating) OVER (PARTITION BY user_id) = 0 THEN NULL "
    "ELSE rating / max(rating) OVER (PARTITION BY user_id) END AS relative FROM ri"
)

INTERACTIONS = (
    f"WITH {_PR} SELECT c.user_id, c.venue_id, {cell('any_value(v.latitude)', 'any_value(v.longitude)')} AS v_gh4, "
    "count(*) AS total_venue_chk, any_value(pr.r) AS rating FROM checkins c "
    "LEFT JOIN venues v ON v.id = c.venue_id "
    "LEFT JOIN pr ON pr.user_id = c.user_id AND pr.venue_id = c.venue_id GROUP BY c.user_id, c.venue_id"
)

CHECKINS_ROLLUP = (
    f"WITH {_PR}, {_BITS} SELECT b.user_id, count(*) AS total_chk, count(DISTINCT b.venue_id) AS distinct_chk, "
    f"quantile_disc({km_of_bits('b.vb', 'b.cb')}, 0.5) AS median_dst, quantile_disc(pr.r, 0.5) AS median_rating, "
    "quantile_disc(pr.r, 0.95) AS p95_rating FROM bits b "
    "LEFT JOIN pr ON pr.user_id = b.user_id AND pr.venue_id = b.venue_id GROUP BY b.user_id"
)

STREAMING_ACTIVITY_COUNTS = ("SELECT user_id, count(*) AS total_chk, count(DISTINCT venue_id) AS distinct_chk "
                             "FROM checkins GROUP BY user_id")

_MISSING = "({c} IS NULL OR isnan({c}))"


def _missing(c: str) -> str:
    return _MISSING.format(c=c)


SOURCE_VALIDATION = (
    "SELECT 'checkins' AS table_name, rule, rows FROM (SELECT "
    "count(*) - count(DISTINCT id) AS repeated_id, "
    "count(*) FILTER (WHERE user_id IS NULL) AS null_user, "
    "count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)) AS unknown_user, "
    "count(*) FILTER (WHERE venue_id IS NULL) AS null_venue, "
    "count(*) FILTER (WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT id FROM venues)) AS unknown_venue, "
    f"count(*) FILTER (WHERE {_missing('latitude')} OR {_missing('longitude')}) AS no_position, "
    f"count(*) FILTER (WHERE {parsed_time('created_at')} IS NULL) AS bad_time FROM checkins) "
    "UNPIVOT (rows FOR rule IN (repeated_id, null_user, unknown_user, null_venue, unknown_venue, "
    "no_position, bad_time)) "
    "UNION ALL SELECT 'ratings', rule, rows FROM (SELECT "
    "count(*) FILTER (WHERE rating IS NULL) AS null_rating, "
    "count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM users)) AS unknown_user, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, venue_id FROM ratings)) AS repeated_pair "
    "FROM ratings) UNPIVOT (rows FOR rule IN (null_rating, unknown_user, repeated_pair)) "
    "UNION ALL SELECT 'socialgraph', rule, rows FROM (SELECT "
    "count(*) FILTER (WHERE second_user_id IS NULL) AS null_friend, "
    "count(*) FILTER (WHERE first_user_id = second_user_id) AS self_loop, "
    "count(*) FILTER (WHERE second_user_id IS NOT NULL AND second_user_id NOT IN (SELECT id FROM users)) "
    "AS unknown_friend, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT first_user_id, second_user_id FROM socialgraph)) "
    "AS repeated_edge FROM socialgraph) "
    "UNPIVOT (rows FOR rule IN (null_friend, self_loop, unknown_friend, repeated_edge)) "
    "UNION ALL SELECT 'users', 'no_home', count(*) FILTER (WHERE "
    f"{_missing('latitude')} OR {_missing('longitude')}) FROM users "
    "UNION ALL SELECT 'venues', 'no_position', count(*) FILTER (WHERE "
    f"{_missing('latitude')} OR {_missing('longitude')}) FROM venues"
)

PROFILES_BY_ACTIVITY = (
    f"WITH {_ACTIVE} SELECT user_id, total_chk, CAST(row_number() OVER "
    "(ORDER BY total_chk DESC, user_id) AS INTEGER) AS position FROM active"
)

TOP_ACTIVE_USERS = f"SELECT * FROM ({PROFILES_BY_ACTIVITY}) WHERE position <= 10"

RESULT_PAGE = f"SELECT * FROM ({PROFILES_BY_ACTIVITY}) WHERE position BETWEEN 11 AND 20"

TOP_CONNECTED_USERS = (
    f"WITH {_ACTIVE}, fc AS (SELECT a.user_id, CASE WHEN count(s.first_user_id) = 0 THEN NULL ELSE "
    "CAST(count(DISTINCT s.second_user_id) AS INTEGER) END AS friend_count FROM active a "
    "LEFT JOIN socialgraph s ON s.first_user_id = a.user_id GROUP BY a.user_id) "
    "SELECT * FROM (SELECT user_id, friend_count, CAST(row_number() OVER (ORDER BY friend_count DESC NULLS LAST, "
    "user_id) AS INTEGER) AS position FROM fc) WHERE position <= 10"
)

RANK_PER_USER = (
    f"WITH {_PR}, {_PROF}, {_UV} SELECT * FROM (SELECT user_id, venue_id, r AS rating, CAST(row_number() "
    "OVER (PARTITION BY user_id ORDER BY r DESC, venue_id) AS INTEGER) AS rank FROM uv WHERE r IS NOT NULL) "
    "WHERE rank <= 5"
)

_FRIEND_SCORES = (
    "contrib AS (SELECT s.first_user_id AS user_id, g.venue_id, g.r FROM socialgraph s "
    "JOIN prof p ON p.id = s.first_user_id JOIN uv g ON g.user_id = s.second_user_id WHERE g.r IS NOT NULL), "
    "f AS (SELECT user_id, venue_id, avg(r) AS f FROM contrib GROUP BY user_id, venue_id), "
    "scored AS (SELECT f.user_id, f.venue_id, CASE WHEN o.r IS NULL THEN f.f "
    "WHEN round(o.r, 9) >= round(f.f, 9) THEN o.r + f.f ELSE (o.r + f.f) / 2 END AS score "
    "FROM f LEFT JOIN uv o ON o.user_id = f.user_id AND o.venue_id = f.venue_id), "
    "ranked AS (SELECT user_id, venue_id, score, CAST(row_number() OVER (PARTITION BY user_id "
    "ORDER BY round(score, 9) DESC, venue_id) AS INTEGER) AS rank FROM scored)"
)

FRIEND_RECOMMENDATIONS = f"WITH {_PR}, {_PROF}, {_UV}, {_FRIEND_SCORES} SELECT * FROM ranked"

FRIEND_RECOMMENDATIONS_TOP10 = f"{FRIEND_RECOMMENDATIONS} WHERE rank <= 10"

TOP_ACTIVE_FRIEND_RECOMMENDATIONS = (
    f"WITH {_PR}, {_PROF}, {_UV}, {_ACTIVE}, {_TOP_ACTIVE}, {_FRIEND_SCORES} "
    "SELECT * FROM ranked WHERE user_id IN (SELECT user_id FROM cohort)"
)


def _next_place(weight: str, require: str) -> str:
    return (
        f"np AS (SELECT user_id, venue_id, {weight} * exp(floor((epoch_us(last) - epoch_us({AS_OF})) "
        f"/ 86400000000.0) / 3000.0) AS raw FROM uv WHERE last IS NOT NULL {require}), "
        "npn AS (SELECT user_id, venue_id, CASE WHEN max(raw) OVER (PARTITION BY user_id) = 0 THEN NULL "
        "ELSE raw / max(raw) OVER (PARTITION BY user_id) END AS score FROM np), "
        "npr AS (SELECT user_id, venue_id, score, CAST(row_number() OVER (PARTITION BY user_id "
        "ORDER BY round(score, 9) DESC NULLS LAST, venue_id) AS INTEGER) AS rank FROM npn)"
    )


NEXT_PLACE = f"WITH {_PR}, {_PROF}, {_UV}, {_next_place('r', 'AND r IS NOT NULL')} SELECT * FROM npr"

NEXT_PLACE_BY_VISITS = f"WITH {_PR}, {_PROF}, {_UV}, {_next_place('n', '')} SELECT * FROM npr"

TOP_ACTIVE_NEXT_PLACE = (
    f"WITH {_PR}, {_PROF}, {_UV}, {_ACTIVE}, {_TOP_ACTIVE}, {_next_place('r', 'AND r IS NOT NULL')} "
    "SELECT * FROM npr WHERE user_id IN (SELECT user_id FROM cohort)"
)


def _closeness(per_checkin: bool) -> str:
    if per_checkin:
        terms = (
            "terms AS (SELECT e.user_id, e.friend_id, 1 - abs(u.r - g.r) AS t FROM edges e "
            "JOIN checkins c ON c.user_id = e.friend_id AND c.venue_id IS NOT NULL "
            "JOIN uv g ON g.user_id = c.user_id AND g.venue_id = c.venue_id "
            "JOIN uv u ON u.user_id = e.user_id AND u.venue_id = c.venue_id "
            "WHERE u.r IS NOT NULL AND g.r IS NOT NULL)"
        )
    else:
        terms = (
            "terms AS (SELECT e.user_id, e.friend_id, 1 - abs(u.r - g.r) AS t FROM edges e "
            "JOIN uv g ON g.user_id = e.friend_id JOIN uv u ON u.user_id = e.user_id AND u.venue_id = g.venue_id "
            "WHERE u.r IS NOT NULL AND g.r IS NOT NULL)"
        )
    return (
        f"{terms}, cs AS (SELECT e.user_id, e.friend_id, coalesce(sum(t.t), 0.0) AS score FROM edges e "
        "LEFT JOIN terms t ON t.user_id = e.user_id AND t.friend_id = e.friend_id "
        "GROUP BY e.user_id, e.friend_id), "
        "csr AS (SELECT user_id, friend_id, score, CAST(row_number() OVER (PARTITION BY user_id "
        "ORDER BY round(score, 9) DESC, friend_id) AS INTEGER) AS rank FROM cs)"
    )


FRIEND_CLOSENESS = f"WITH {_PR}, {_PROF}, {_UV}, {_EDGES}, {_closeness(True)} SELECT * FROM csr"

FRIEND_CLOSENESS_PER_VENUE = f"WITH {_PR}, {_PROF}, {_UV}, {_EDGES}, {_closeness(False)} SELECT * FROM csr"

TOP_CONNECTED_FRIEND_CLOSENESS = (
    f"WITH {_PR}, {_PROF}, {_UV}, {_EDGES}, {_ACTIVE}, {_FRIEND_COUNT}, {_closeness(True)} "
    "SELECT * FROM csr WHERE user_id IN (SELECT user_id FROM connected)"
)

_POINTS = (
    "pts AS (SELECT c.user_id, c.id, c.venue_id, t AS created_at, v.latitude, v.longitude, "
    "u.latitude AS u_latitude, u.longitude AS u_longitude, CAST(row_number() OVER (PARTITION BY c.user_id "
    "ORDER BY t ASC NULLS FIRST, c.id) AS INTEGER) AS checkin_seq "
    f"FROM (SELECT *, {parsed_time('created_at')} AS t FROM checkins) c "
    "JOIN users u ON u.id = c.user_id LEFT JOIN venues v ON v.id = c.venue_id)"
)

_TRAJECTORY_COLUMNS = ("user_id, checkin_seq, created_at, venue_id, latitude, longitude, "
                       "prev_latitude, prev_longitude, u_latitude, u_longitude")

_TRAJ = (
    "traj AS (SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude "
    "FROM pts WINDOW w AS (PARTITION BY user_id ORDER BY checkin_seq))"
)

USER_TRAJECTORY = f"WITH {_POINTS}, {_TRAJ} SELECT {_TRAJECTORY_COLUMNS} FROM traj"

TOP_CONNECTED_TRAJECTORY = (
    f"WITH {_POINTS}, {_TRAJ}, {_ACTIVE}, {_FRIEND_COUNT} SELECT {_TRAJECTORY_COLUMNS} FROM traj "
    "WHERE user_id IN (SELECT user_id FROM connected)"
)

USER_TRAJECTORY_WINDOW = (
    f"WITH {_POINTS}, kept AS (SELECT * FROM pts WHERE created_at >= {WINDOW_START} "
    f"AND created_at < {WINDOW_END}), traj AS (SELECT *, lag(latitude) OVER w AS prev_latitude, "
    "lag(longitude) OVER w AS prev_longitude FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY checkin_seq)) "
    f"SELECT {_TRAJECTORY_COLUMNS} FROM traj"
)

TRAVEL_DISTANCE = (
    f"WITH {_POINTS}, {_TRAJ}, seg AS (SELECT user_id, "
    f"{km_of_bits(point_bits('prev_latitude', 'prev_longitude'), point_bits('latitude', 'longitude'))} AS km "
    "FROM traj) SELECT user_id, count(km) AS segments, quantile_disc(km, 0.5) AS median_travel_km "
    "FROM seg GROUP BY user_id"
)

_SPLIT = (
    "split AS (SELECT user_id, venue_id, rating, CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || "
    "venue_id), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split FROM ri)"
)

TRAIN_TEST_SPLIT = f"WITH {_PR}, {_RATED_INTERACTIONS}, {_SPLIT} SELECT * FROM split"

RATING_RMSE = (
    f"WITH {_PR}, {_RATED_INTERACTIONS}, {_SPLIT}, vm AS (SELECT venue_id, avg(rating) AS p FROM split "
    "WHERE split = 'train' GROUP BY venue_id) SELECT count(*) AS rows, sqrt(avg((s.rating - vm.p) ^ 2)) AS rmse "
    "FROM split s JOIN vm ON vm.venue_id = s.venue_id WHERE s.split = 'test'"
)

NEARBY_BY_MEAN_RATING = (
    f"WITH {_PR}, vis AS (SELECT c.user_id, c.venue_id, any_value(pr.r) AS r FROM checkins c "
    "LEFT JOIN pr ON pr.user_id = c.user_id AND pr.venue_id = c.venue_id GROUP BY c.user_id, c.venue_id), "
    "vs AS (SELECT venue_id, avg(r) AS rating FROM vis WHERE user_id IS NOT NULL AND r IS NOT NULL "
    "AND venue_id IS NOT NULL GROUP BY venue_id), "
    "top AS (SELECT * FROM vs ORDER BY rating DESC, venue_id LIMIT 100), "
    f"cand AS (SELECT t.venue_id, t.rating, {cell('v.latitude', 'v.longitude')} AS v_gh4 FROM top t "
    "JOIN venues v ON v.id = t.venue_id), "
    f"homes AS (SELECT u.id AS user_id, {cell('u.latitude', 'u.longitude')} AS u_gh4 FROM users u "
    "WHERE u.id IN (SELECT user_id FROM checkins)) "
    "SELECT h.user_id, c.venue_id, c.rating, c.v_gh4, h.u_gh4, CAST(row_number() OVER (PARTITION BY h.user_id "
    "ORDER BY c.rating DESC, c.venue_id) AS INTEGER) AS rank FROM homes h JOIN cand c ON c.v_gh4 = h.u_gh4"
)

# Statement per query name.
FRIEND_SUGGESTIONS = """
WITH edges AS (
  SELECT DISTINCT first_user_id AS a, second_user_id AS b FROM socialgraph
  WHERE first_user_id <> second_user_id AND first_user_id IN (SELECT id FROM users) AND second_user_id IN (SELECT id FROM users)
), common AS (
  SELECT x.a AS user_id, y.b AS suggested_id, count(DISTINCT x.b) AS common_friends
  FROM edges x JOIN edges y ON x.b = y.a WHERE x.a <> y.b AND (x.a, y.b) NOT IN (SELECT (a, b) FROM edges) GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, suggested_id) AS INTEGER) AS rank FROM common
"""

VENUE_TRANSITIONS = (
    "WITH once AS (SELECT DISTINCT id, user_id, venue_id, " + parsed_time("created_at") + " AS t FROM checkins), "
    "steps AS (SELECT user_id, lag(venue_id) OVER (PARTITION BY user_id ORDER BY t, id) AS from_venue_id, "
    "venue_id AS to_venue_id FROM once WHERE user_id IS NOT NULL AND venue_id IS NOT NULL AND t IS NOT NULL), "
    "pairs AS (SELECT from_venue_id, to_venue_id, count(*) AS moves, count(DISTINCT user_id) AS movers "
    "FROM steps WHERE from_venue_id <> to_venue_id GROUP BY from_venue_id, to_venue_id) "
    "SELECT from_venue_id, to_venue_id, moves, movers, moves / sum(moves) OVER (PARTITION BY from_venue_id) AS share, "
    "row_number() OVER (PARTITION BY from_venue_id ORDER BY moves DESC, to_venue_id) AS rank FROM pairs"
)

NEW_USER_RECOMMENDATIONS = (
    "WITH seen AS (SELECT venue_id, count(DISTINCT user_id) AS visitors FROM checkins WHERE user_id IS NOT NULL GROUP BY venue_id), "
    "best AS (SELECT * FROM (SELECT v.id AS venue_id, " + cell("v.latitude", "v.longitude") + " AS gh4, visitors, "
    "row_number() OVER (PARTITION BY " + cell("v.latitude", "v.longitude") + " ORDER BY visitors DESC, v.id) AS rank "
    "FROM venues v JOIN seen ON seen.venue_id = v.id WHERE " + point_bits("v.latitude", "v.longitude") + " IS NOT NULL) WHERE rank <= 10), "
    "new AS (SELECT id AS user_id, " + cell("latitude", "longitude") + " AS gh4 FROM users "
    "WHERE " + point_bits("latitude", "longitude") + " IS NOT NULL AND id NOT IN (SELECT user_id FROM checkins WHERE user_id IS NOT NULL)) "
    "SELECT new.user_id, best.venue_id, gh4, best.visitors, best.rank FROM new JOIN best USING (gh4)"
)

REFERENCE_SQL = {
    "pair_ratings": PAIR_RATINGS,
    "friend_sets": FRIEND_SETS,
    "checkins_with_rating": CHECKINS_WITH_RATING,
    "user_checkin_total": USER_CHECKIN_TOTAL,
    "user_venue_total": USER_VENUE_TOTAL,
    "checkin_sequence": CHECKIN_SEQUENCE,
    "conform_checkins": CONFORM_CHECKINS,
    "checkins_with_venue": CHECKINS_WITH_VENUE,
    "geo_tag": GEO_TAG,
    "venue_cells": VENUE_CELLS,
    "checkin_offset": CHECKIN_OFFSET,
    "geo_sql": GEO_SQL,
    "streaming_checkin_enrichment": STREAMING_CHECKIN_ENRICHMENT,
    "enriched_checkins": ENRICHED_CHECKINS,
    "active_users": ACTIVE_USERS,
    "users_with_friends": USERS_WITH_FRIENDS,
    "friend_edges": FRIEND_EDGES,
    "user_venue_summary": USER_VENUE_SUMMARY,
    "friend_venue_stats": FRIEND_VENUE_STATS,
    "shared_venues": SHARED_VENUES,
    "normalize_scores": NORMALIZE_SCORES,
    "interactions": INTERACTIONS,
    "checkins_rollup": CHECKINS_ROLLUP,
    "streaming_activity_counts": STREAMING_ACTIVITY_COUNTS,
    "source_validation": SOURCE_VALIDATION,
    "profiles_by_activity": PROFILES_BY_ACTIVITY,
    "top_active_users": TOP_ACTIVE_USERS,
    "result_page": RESULT_PAGE,
    "top_connected_users": TOP_CONNECTED_USERS,
    "rank_per_user": RANK_PER_USER,
    "friend_recommendations": FRIEND_RECOMMENDATIONS,
    "friend_recommendations_top10": FRIEND_RECOMMENDATIONS_TOP10,
    "friend_recommendations_from_profiles": FRIEND_RECOMMENDATIONS,
    "top_active_friend_recommendations": TOP_ACTIVE_FRIEND_RECOMMENDATIONS,
    "next_place": NEXT_PLACE,
    "next_place_by_visits": NEXT_PLACE_BY_VISITS,
    "top_active_next_place": TOP_ACTIVE_NEXT_PLACE,
    "friend_suggestions": FRIEND_SUGGESTIONS,
    "friend_closeness": FRIEND_CLOSENESS,
    "friend_closeness_per_venue": FRIEND_CLOSENESS_PER_VENUE,
    "top_connected_friend_closeness": TOP_CONNECTED_FRIEND_CLOSENESS,
    "user_trajectory": USER_TRAJECTORY,
    "top_connected_trajectory": TOP_CONNECTED_TRAJECTORY,
    "user_trajectory_window": USER_TRAJECTORY_WINDOW,
    "travel_distance": TRAVEL_DISTANCE,
    "train_test_split": TRAIN_TEST_SPLIT,
    "rating_rmse": RATING_RMSE,
    "venue_transitions": VENUE_TRANSITIONS,
    "new_user_recommendations": NEW_USER_RECOMMENDATIONS,
    "nearby_by_mean_rating": NEARBY_BY_MEAN_RATING,
}
