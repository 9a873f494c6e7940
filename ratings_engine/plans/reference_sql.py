"""Reference SQL for the named queries, written in the plain direct form.

These statements state what each query returns without any of the rewrites
the Spark plans use (radix selection of the holdout, moment-based sweeps,
histogram-based box statistics): windows rank whole strata, sweeps cross
every test row with every penalty.  They run on DuckDB over the four input
tables registered as views under their own names, and the tests compare
each Spark query with its statement.
"""

from __future__ import annotations

# Valid ratings: 0.5 to 5 stars in half-star steps.
_SCALE = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Text of a valid half-star rating (digits, optional decimal part, value on the scale).
_HALF_STAR_TEXT = r"0*(?:[1-5](?:\.0+)?|[0-4]\.50*)"

_USABLE = f"""
usable AS (
  SELECT user_id, movie_id, rating, rated_at, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IN {_SCALE}) WHERE rn = 1)"""

_PARSED_LINES = rf"""
cleaned AS (
  SELECT batch, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r\z', '') AS t
  FROM rating_lines),
fielded AS (
  SELECT *, string_split(t, '::') AS parts FROM cleaned),
typed AS (
  SELECT batch, line_no, line, t, len(parts) AS nf,
         trim(parts[1], ' ' || chr(9)) AS f1, trim(parts[2], ' ' || chr(9)) AS f2,
         trim(parts[3], ' ' || chr(9)) AS f3, trim(parts[4], ' ' || chr(9)) AS f4
  FROM fielded),
valued AS (
  SELECT *,
         CASE WHEN regexp_full_match(f1, '[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS mid,
         CASE WHEN regexp_full_match(f3, '{_HALF_STAR_TEXT}') THEN CAST(f3 AS DOUBLE) END AS r,
         CASE WHEN regexp_full_match(f4, '[0-9]+') AND TRY_CAST(f4 AS BIGINT) <= 9223372036854
              THEN to_timestamp(CAST(f4 AS BIGINT)) END AS ts
  FROM typed),
parsed AS (
  SELECT batch, line_no, line, uid AS user_id, mid AS movie_id, r AS rating, ts AS rated_at,
         CASE WHEN trim(t, ' ' || chr(9)) = '' THEN 'blank line'
              WHEN lower(f1) = 'userid' THEN 'header line'
              WHEN nf <> 4 THEN 'expected 4 fields, found ' || CAST(nf AS VARCHAR)
              WHEN coalesce(uid >= 1, false) = false THEN 'bad user_id'
              WHEN coalesce(mid >= 1, false) = false THEN 'bad movie_id'
              WHEN r IS NULL THEN 'bad rating'
              WHEN ts IS NULL THEN 'bad rated_at' END AS reason
  FROM valued),
ingested AS (
  SELECT batch, line_no, user_id, movie_id, rating, rated_at FROM parsed WHERE reason IS NULL)"""

_PARSED_MOVIE_LINES = r"""
mclean AS (
  SELECT batch, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r\z', '') AS t
  FROM movie_lines),
mcut AS (
  SELECT *, strpos(t, '::') AS p1 FROM mclean),
mrest AS (
  SELECT *, CASE WHEN p1 = 0 THEN t ELSE substr(t, 1, p1 - 1) END AS f1,
            CASE WHEN p1 = 0 THEN NULL ELSE substr(t, p1 + 2) END AS rest
  FROM mcut),
mcut2 AS (
  SELECT *, strpos(rest, '::') AS p2 FROM mrest),
movie_parsed AS (
  SELECT batch, line_no,
         CASE WHEN regexp_full_match(trim(f1, ' ' || chr(9)), '[0-9]+')
              THEN TRY_CAST(trim(f1, ' ' || chr(9)) AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS title,
         CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
  FROM mcut2),
latest_lines AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY batch DESC, line_no DESC) AS rn
    FROM movie_parsed WHERE movie_id IS NOT NULL) WHERE rn = 1)"""

_LINE_RATINGS = """
line_ratings AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC, batch DESC, line_no DESC) AS rn
    FROM ingested) WHERE rn = 1)"""

# The split, models and sweeps over a CTE named `base` (user_id, movie_id, rating, rated_at).
_SPLIT = """
quants AS (
  SELECT quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qs FROM base),
breaks AS (
  SELECT DISTINCT unnest(qs) AS b FROM quants),
keyed AS (
  SELECT user_id, movie_id, rating, rated_at,
         CAST(greatest(1, (SELECT count(*) FROM breaks WHERE b < base.rating)) AS BIGINT) AS stratum,
         md5(concat_ws(':', '1', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))) AS draw
  FROM base),
drawn AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY draw, user_id, movie_id) AS pos,
            count(*) OVER (PARTITION BY stratum) AS n_rows
  FROM keyed),
split AS (
  SELECT user_id, movie_id, rating, rated_at, stratum, pos <= (n_rows + 9) // 10 AS is_holdout
  FROM drawn),
kept AS (
  SELECT * FROM split WHERE NOT is_holdout),
sets AS (
  SELECT s.*, s.is_holdout
              AND s.user_id IN (SELECT user_id FROM kept)
              AND s.movie_id IN (SELECT movie_id FROM kept) AS is_test
  FROM split s),
train AS (SELECT user_id, movie_id, rating FROM sets WHERE NOT is_test),
test AS (SELECT user_id, movie_id, rating FROM sets WHERE is_test),
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train),
b_i AS (
  SELECT movie_id, avg(rating - mu) AS b_i, sum(rating - mu) AS s, count(*) AS n_i
  FROM train, mu GROUP BY movie_id),
b_u AS (
  SELECT t.user_id, avg(t.rating - mu - b_i) AS b_u, count(*) AS n_u
  FROM train t JOIN b_i USING (movie_id), mu GROUP BY t.user_id),
lams AS (SELECT CAST(range AS DOUBLE) * 0.25 AS lam FROM range(41)),
item_sweep AS (
  SELECT l.lam,
         CASE WHEN bool_and(bi.movie_id IS NOT NULL)
              THEN sqrt(avg(power(t.rating - mu - bi.s / (bi.n_i + l.lam), 2))) END AS rmse
  FROM lams l CROSS JOIN test t LEFT JOIN b_i bi ON bi.movie_id = t.movie_id, mu
  GROUP BY l.lam),
bi_l AS (
  SELECT l.lam, movie_id, sum(rating - mu) / (count(*) + l.lam) AS bi
  FROM lams l, train, mu GROUP BY l.lam, movie_id),
bu_l AS (
  SELECT l.lam, t.user_id, sum(t.rating - mu - x.bi) / (count(*) + l.lam) AS bu
  FROM lams l CROSS JOIN train t JOIN bi_l x ON x.lam = l.lam AND x.movie_id = t.movie_id, mu
  GROUP BY l.lam, t.user_id),
joint_sweep AS (
  SELECT l.lam,
         CASE WHEN bool_and(x.bi IS NOT NULL AND y.bu IS NOT NULL)
              THEN sqrt(avg(power(t.rating - mu - x.bi - y.bu, 2))) END AS rmse
  FROM lams l CROSS JOIN test t
       LEFT JOIN bi_l x ON x.lam = l.lam AND x.movie_id = t.movie_id
       LEFT JOIN bu_l y ON y.lam = l.lam AND y.user_id = t.user_id, mu
  GROUP BY l.lam),
best AS (
  SELECT 'movie' AS sweep,
         (SELECT min(lam) FROM item_sweep
          WHERE rmse <= (SELECT min(rmse) FROM item_sweep) * (1 + 1e-12)) AS lam,
         (SELECT min(rmse) FROM item_sweep) AS rmse
  UNION ALL
  SELECT 'movie_user',
         (SELECT min(lam) FROM joint_sweep
          WHERE rmse <= (SELECT min(rmse) FROM joint_sweep) * (1 + 1e-12)),
         (SELECT min(rmse) FROM joint_sweep)),
reg_i AS (
  SELECT movie_id, sum(rating - mu) / (count(*) + (SELECT lam FROM best WHERE sweep = 'movie')) AS movie_effect,
         count(*) AS n_ratings
  FROM train, mu GROUP BY movie_id),
joint_lam AS (SELECT lam FROM best WHERE sweep = 'movie_user'),
reg_ij AS (
  SELECT movie_id, sum(rating - mu) / (count(*) + (SELECT lam FROM joint_lam)) AS bi
  FROM train, mu GROUP BY movie_id),
reg_u AS (
  SELECT t.user_id, sum(t.rating - mu - bi) / (count(*) + (SELECT lam FROM joint_lam)) AS user_effect,
         count(*) AS n_ratings
  FROM train t JOIN reg_ij USING (movie_id), mu GROUP BY t.user_id),
baseline AS (
  SELECT 1 AS step, 'Average of all ratings' AS method,
         (SELECT sqrt(avg(power(rating - mu, 2))) FROM test, mu) AS rmse
  UNION ALL
  SELECT 2, 'Movie Effects Model',
         (SELECT CASE WHEN bool_and(b_i IS NOT NULL) THEN sqrt(avg(power(t.rating - mu - b_i, 2))) END
          FROM test t LEFT JOIN b_i USING (movie_id), mu)
  UNION ALL
  SELECT 3, 'Movie and User Effects Model',
         (SELECT CASE WHEN bool_and(b_i IS NOT NULL AND b_u IS NOT NULL)
                      THEN sqrt(avg(power(t.rating - mu - b_i - b_u, 2))) END
          FROM test t LEFT JOIN b_i USING (movie_id) LEFT JOIN b_u USING (user_id), mu))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


_ON_USABLE = _with(_USABLE, "\nbase AS (SELECT user_id, movie_id, rating, rated_at FROM usable)", _SPLIT)
_ON_LINES = _with(_PARSED_LINES, _LINE_RATINGS, "\nbase AS (SELECT * FROM line_ratings)", _SPLIT)

INGEST_RATING_LINES_SQL = _with(_PARSED_LINES) + "SELECT * FROM ingested"

RATING_LINE_REJECTS_SQL = _with(_PARSED_LINES) + \
    "SELECT batch, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"

INGEST_MOVIE_LINES_SQL = _with(_PARSED_MOVIE_LINES) + \
    "SELECT batch, line_no, movie_id, title, genres FROM movie_parsed"

UPSERT_MOVIE_CATALOGUE_SQL = _with(_PARSED_MOVIE_LINES) + """
SELECT coalesce(l.movie_id, m.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres
FROM movies m FULL OUTER JOIN latest_lines l ON m.movie_id = l.movie_id"""

UPSERT_RATING_LINES_SQL = _with(_USABLE, _PARSED_LINES) + """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, src DESC, batch DESC, line_no DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, rated_at, 0 AS src, '' AS batch, 0 AS line_no FROM usable
        UNION ALL
        SELECT user_id, movie_id, rating, rated_at, 1, batch, line_no FROM ingested))
WHERE rn = 1"""

CLEAN_MOVIE_RATINGS_SQL = _with(_USABLE) + "SELECT * FROM usable"

INVALID_MOVIE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM movie_ratings
WHERE rating IS NULL OR rating NOT IN {_SCALE}"""

ENRICH_RATINGS_SQL = _with(_USABLE) + """
SELECT u.user_id, u.movie_id, u.rating, u.rated_at, m.title, m.genres
FROM usable u LEFT JOIN movies m USING (movie_id)"""

UNMATCHED_RATED_MOVIES_SQL = _with(_USABLE) + """
SELECT movie_id, count(*) AS n_ratings FROM usable
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

ENTITY_COUNTS_SQL = _with(_USABLE) + \
    "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM usable"

RATING_MATRIX_DENSITY_SQL = _with(_USABLE) + """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
       CASE WHEN count(*) > 0
            THEN count(*) / (CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT movie_id)) END AS density
FROM usable"""

SAMPLE_USERS_SQL = _with(_USABLE) + """
SELECT user_id FROM (SELECT DISTINCT user_id FROM usable)
ORDER BY md5('1:' || CAST(user_id AS VARCHAR)), user_id LIMIT 100"""

SPARSITY_SAMPLE_SQL = _with(_USABLE) + """
, users AS (
  SELECT user_id FROM (SELECT DISTINCT user_id FROM usable)
  ORDER BY md5('1:' || CAST(user_id AS VARCHAR)), user_id LIMIT 100),
their AS (SELECT DISTINCT movie_id FROM usable WHERE user_id IN (SELECT user_id FROM users)),
picked AS (
  SELECT movie_id FROM their ORDER BY md5('1:' || CAST(movie_id AS VARCHAR)), movie_id LIMIT 100)
SELECT u.user_id, p.movie_id,
       EXISTS (SELECT 1 FROM usable r WHERE r.user_id = u.user_id AND r.movie_id = p.movie_id) AS rated
FROM users u CROSS JOIN picked p"""

PRESENCE_PIVOT_SQL = _with(_USABLE) + "SELECT user_id, " + ", ".join(
    f"max(CASE WHEN movie_id = {k} THEN 1 END) AS movie_{k}" for k in range(1, 11)) + \
    " FROM usable WHERE movie_id BETWEEN 1 AND 10 GROUP BY user_id"

RATING_HISTOGRAM_SQL = _with(_USABLE) + """
SELECT rating, count(*) AS n_ratings, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM usable GROUP BY rating"""

ITEM_FREQUENCY_SQL = _with(_USABLE) + "SELECT movie_id, count(*) AS n_ratings FROM usable GROUP BY movie_id"

MOVIE_RATING_STATS_SQL = _with(_USABLE) + \
    "SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY movie_id"

USER_ACTIVITY_SQL = _with(_USABLE) + \
    "SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY user_id"

ATTACH_ITEM_COUNTS_SQL = _with(_USABLE) + """
SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY movie_id) AS n_ratings FROM usable"""

_POPULAR = """
popular AS (
  SELECT u.user_id, u.movie_id, u.rating, c.n AS n_ratings, m.title
  FROM usable u JOIN (SELECT movie_id, count(*) AS n FROM usable GROUP BY movie_id) c USING (movie_id)
       LEFT JOIN movies m USING (movie_id)
  WHERE (c.n >= 320 OR c.n = 41) AND u.movie_id <> 2085)"""

FILTER_BY_POPULARITY_SQL = _with(_USABLE, _POPULAR) + "SELECT * FROM popular"

RATING_BOX_STATS_SQL = _with(_USABLE, _POPULAR) + """
, q AS (
  SELECT title, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM popular GROUP BY title)
SELECT q.title, q.n,
       min(p.rating) FILTER (WHERE p.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       q.q1, q.median, q.q3,
       max(p.rating) FILTER (WHERE p.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       count(*) FILTER (WHERE p.rating < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR p.rating > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN popular p ON p.title IS NOT DISTINCT FROM q.title
GROUP BY q.title, q.n, q.q1, q.median, q.q3"""

DISTINCT_TITLES_SQL = _with(_USABLE) + """
SELECT r.movie_id, m.title FROM (SELECT DISTINCT movie_id FROM usable) r LEFT JOIN movies m USING (movie_id)"""

RATING_STRATA_SQL = _with(_USABLE, "\nbase AS (SELECT * FROM usable)", _SPLIT) + """
, bounds AS (
  SELECT b AS lo, lead(b) OVER (ORDER BY b) AS hi, row_number() OVER (ORDER BY b) AS stratum,
         count(*) OVER () AS k
  FROM breaks)
SELECT s.stratum, lo, CASE WHEN k = 1 THEN lo ELSE hi END AS hi,
       count(*) AS n_rows, (count(*) + 9) // 10 AS n_holdout
FROM keyed s JOIN bounds b ON b.stratum = s.stratum
GROUP BY s.stratum, k, lo, hi"""

STRATIFIED_SPLIT_SQL = _ON_USABLE + "SELECT user_id, movie_id, rating, stratum, is_holdout FROM split"

WARM_HOLDOUT_ROWS_SQL = _ON_USABLE + """
SELECT user_id, movie_id, rating FROM split
WHERE is_holdout AND user_id IN (SELECT user_id FROM kept) AND movie_id IN (SELECT movie_id FROM kept)"""

COLD_HOLDOUT_ROWS_SQL = _ON_USABLE + """
SELECT user_id, movie_id, rating, user_id NOT IN (SELECT user_id FROM kept) AS cold_user,
       movie_id NOT IN (SELECT movie_id FROM kept) AS cold_movie
FROM split
WHERE is_holdout
  AND (user_id NOT IN (SELECT user_id FROM kept) OR movie_id NOT IN (SELECT movie_id FROM kept))"""

WARM_START_SPLIT_SQL = _ON_USABLE + "SELECT user_id, movie_id, rating, rated_at, is_test FROM sets"

SPLIT_SUMMARY_SQL = _ON_USABLE + """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (WHERE is_holdout) AS n_holdout, count(*) FILTER (WHERE is_test) AS n_test,
       count(*) FILTER (WHERE NOT is_test) AS n_train,
       count(*) FILTER (WHERE is_holdout) - count(*) FILTER (WHERE is_test) AS n_moved
FROM sets"""

GLOBAL_MEAN_SQL = _ON_USABLE + "SELECT mu, n_train FROM mu"

ITEM_RESIDUAL_STATS_SQL = _ON_USABLE + "SELECT movie_id, s AS residual_sum, n_i AS n_ratings FROM b_i"

ITEM_EFFECTS_SQL = _ON_USABLE + "SELECT movie_id, b_i AS movie_effect, n_i AS n_ratings FROM b_i"

ITEM_EFFECT_RANGE_SQL = _ON_USABLE + \
    "SELECT min(b_i) AS min_effect, max(b_i) AS max_effect, count(*) AS n_movies FROM b_i"

EFFECT_HISTOGRAM_SQL = _ON_USABLE + """
, r AS (SELECT min(b_i) AS lo, max(b_i) AS hi, count(*) AS n, (max(b_i) - min(b_i)) / 9 AS w FROM b_i),
binned AS (SELECT CAST(ceil(b_i / w - 0.5) AS BIGINT) AS bin FROM b_i, r WHERE w > 0),
counts AS (SELECT bin, count(*) AS n_movies FROM binned GROUP BY bin),
every_bin AS (SELECT range AS bin FROM range((SELECT min(bin) FROM counts), (SELECT max(bin) FROM counts) + 1))
SELECT e.bin, (e.bin - 0.5) * w AS lo, (e.bin + 0.5) * w AS hi, coalesce(c.n_movies, 0) AS n_movies
FROM every_bin e LEFT JOIN counts c USING (bin), r
UNION ALL
SELECT 0, lo, hi, n FROM r WHERE n > 0 AND w = 0"""

USER_EFFECTS_SQL = _ON_USABLE + "SELECT user_id, b_u AS user_effect, n_u AS n_ratings FROM b_u"

ATTACH_EFFECTS_SQL = _ON_USABLE + """
SELECT t.user_id, t.movie_id, t.rating, b_i AS movie_effect, b_u AS user_effect
FROM test t LEFT JOIN b_i USING (movie_id) LEFT JOIN b_u USING (user_id)"""

PREDICT_GLOBAL_MEAN_SQL = _ON_USABLE + "SELECT user_id, movie_id, rating, mu AS prediction FROM test, mu"

PREDICT_ITEM_SQL = _ON_USABLE + """
SELECT t.user_id, t.movie_id, t.rating, mu + b_i AS prediction FROM test t LEFT JOIN b_i USING (movie_id), mu"""

PREDICT_ITEM_USER_SQL = _ON_USABLE + """
SELECT t.user_id, t.movie_id, t.rating, mu + b_i + b_u AS prediction
FROM test t LEFT JOIN b_i USING (movie_id) LEFT JOIN b_u USING (user_id), mu"""

SCORE_PREDICTIONS_SQL = _ON_USABLE + """
SELECT CASE WHEN count(*) > 0 AND bool_and(b_i IS NOT NULL AND b_u IS NOT NULL)
            THEN sqrt(avg(power(t.rating - mu - b_i - b_u, 2))) END AS rmse,
       count(*) AS n, count(*) FILTER (WHERE b_i IS NULL OR b_u IS NULL) AS n_unscored
FROM test t LEFT JOIN b_i USING (movie_id) LEFT JOIN b_u USING (user_id), mu"""

ITEM_EFFECTS_WITH_TITLES_SQL = _ON_USABLE + """
SELECT b.movie_id, m.title, b.b_i AS movie_effect, b.n_i AS n_ratings FROM b_i b LEFT JOIN movies m USING (movie_id)"""


def _ranked(effects: str, direction: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY round(e.movie_effect, 9) {direction}, e.movie_id) AS INTEGER) AS place,
       e.movie_id, m.title, e.movie_effect, e.n_ratings
FROM (SELECT movie_id, movie_effect, n_ratings FROM {effects}
      ORDER BY round(movie_effect, 9) {direction}, movie_id LIMIT 5) e
LEFT JOIN movies m USING (movie_id)"""


_RAW_EFFECTS = "(SELECT movie_id, b_i AS movie_effect, n_i AS n_ratings FROM b_i)"

BEST_ITEMS_SQL = _ON_USABLE + _ranked(_RAW_EFFECTS, "DESC")
WORST_ITEMS_SQL = _ON_USABLE + _ranked(_RAW_EFFECTS, "ASC")
BEST_ITEMS_REGULARIZED_SQL = _ON_USABLE + _ranked("reg_i", "DESC")
WORST_ITEMS_REGULARIZED_SQL = _ON_USABLE + _ranked("reg_i", "ASC")

BASELINE_LEADERBOARD_SQL = _ON_USABLE + "SELECT CAST(step AS BIGINT) AS step, method, rmse FROM baseline"

_LEADERBOARD = """
SELECT CAST(step AS BIGINT) AS step, method, rmse FROM baseline
UNION ALL
SELECT 4, 'Regularized Movie Effects and Regularized User Effects', rmse FROM best WHERE sweep = 'movie_user'"""

MODEL_LEADERBOARD_SQL = _ON_USABLE + _LEADERBOARD
END_TO_END_REPORT_SQL = _ON_LINES + _LEADERBOARD

PREPARE_RATING_SETS_SQL = _with(_PARSED_LINES, _LINE_RATINGS, "\nbase AS (SELECT * FROM line_ratings)",
                                _SPLIT, _PARSED_MOVIE_LINES) + """
SELECT s.user_id, s.movie_id, s.rating, s.rated_at, l.title, l.genres, s.is_test
FROM sets s LEFT JOIN latest_lines l USING (movie_id)"""

SWEEP_ITEM_LAMBDA_SQL = _ON_USABLE + "SELECT lam, rmse FROM item_sweep"
SWEEP_JOINT_LAMBDA_SQL = _ON_USABLE + "SELECT lam, rmse FROM joint_sweep"
BEST_LAMBDAS_SQL = _ON_USABLE + "SELECT sweep, lam, rmse FROM best"

REGULARIZED_ITEM_EFFECTS_SQL = _ON_USABLE + """
SELECT movie_id, movie_effect, n_ratings, (SELECT lam FROM best WHERE sweep = 'movie') AS lam FROM reg_i"""

REGULARIZED_USER_EFFECTS_SQL = _ON_USABLE + """
SELECT user_id, user_effect, n_ratings, (SELECT lam FROM joint_lam) AS lam FROM reg_u"""

PREDICT_REGULARIZED_SQL = _ON_USABLE + """
SELECT t.user_id, t.movie_id, t.rating, mu + movie_effect AS prediction
FROM test t LEFT JOIN reg_i USING (movie_id), mu"""

FINAL_MODEL_PREDICTIONS_SQL = _ON_USABLE + """
SELECT t.user_id, t.movie_id, t.rating, bi AS movie_effect, user_effect, mu + bi + user_effect AS prediction
FROM test t LEFT JOIN reg_ij USING (movie_id) LEFT JOIN reg_u USING (user_id), mu"""

SHRINKAGE_COMPARISON_SQL = _ON_USABLE + """
SELECT b.movie_id, b.b_i AS original, r.movie_effect AS regularized, b.n_i AS n_ratings,
       sqrt(b.n_i) AS size
FROM b_i b JOIN reg_i r USING (movie_id)"""

REFRESH_RATING_STORE_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres
FROM ({UPSERT_RATING_LINES_SQL}) r LEFT JOIN ({UPSERT_MOVIE_CATALOGUE_SQL}) m USING (movie_id)"""

_GENRES = """
named AS (
  SELECT movie_id, list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '')) AS names FROM movies),
genres AS (
  SELECT movie_id, unnest(CASE WHEN len(names) > 0 THEN names ELSE [''] END) AS genre FROM named)"""

GENRE_RATING_STATS_SQL = _with(_USABLE, _GENRES) + """
SELECT coalesce(genre, '') AS genre, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM usable LEFT JOIN genres USING (movie_id) GROUP BY ALL"""

HOLDOUT_COVERAGE_SQL = _ON_USABLE + """
SELECT stratum, count(*) AS n_rows, count(*) FILTER (is_holdout) AS n_holdout, count(*) FILTER (is_test) AS n_test,
       count(*) FILTER (is_holdout AND NOT is_test) AS n_moved,
       count(*) FILTER (is_holdout) / count(*) AS holdout_share, count(*) FILTER (is_test) / count(*) AS test_share
FROM sets GROUP BY stratum"""

USER_EFFECT_HISTOGRAM_SQL = _ON_USABLE + """
, x AS (SELECT round(b_u, 12) AS x FROM b_u),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 9 AS w FROM x),
counts AS (SELECT CAST(ceil(x / w - 0.5) AS BIGINT) AS bin, count(*) AS n_users FROM x, r WHERE w > 0 GROUP BY bin),
every_bin AS (SELECT range AS bin FROM range((SELECT min(bin) FROM counts), (SELECT max(bin) FROM counts) + 1))
SELECT bin, (bin - 0.5) * w AS lo, (bin + 0.5) * w AS hi, coalesce(n_users, 0) AS n_users
FROM every_bin LEFT JOIN counts USING (bin), r
UNION ALL
SELECT 0, lo, hi, n FROM r WHERE n > 0 AND w = 0"""

SCORE_ARRIVING_RATINGS_SQL = _with(_PARSED_LINES, _USABLE, "\nbase AS (SELECT user_id, movie_id, rating, rated_at FROM usable)",
                                   _SPLIT) + """
, scored AS (
  SELECT i.batch, i.rating, mu + bi + user_effect AS prediction, mu
  FROM ingested i LEFT JOIN reg_ij USING (movie_id) LEFT JOIN reg_u USING (user_id), mu)
SELECT b.batch, count(rating) AS n_ratings, count(prediction) AS n_scored, sqrt(avg(power(rating - prediction, 2))) AS rmse,
       sqrt(avg(power(rating - mu, 2)) FILTER (prediction IS NOT NULL)) AS mean_rmse
FROM (SELECT DISTINCT batch FROM rating_lines) b LEFT JOIN scored USING (batch) GROUP BY b.batch"""

# Errors of rows predicted from other folds, refitted for every fold and penalty. Needs a CTE `dealt` (user_id,
# movie_id, rating, fold) and a CTE `fitting` (held, fold): the folds that each predicted fold is fitted on.
_FOLD_ERRORS = """
fit_rows AS (SELECT held, user_id, movie_id, rating FROM dealt JOIN fitting USING (fold)),
fold_mu AS (SELECT held, avg(rating) AS mu FROM fit_rows GROUP BY held),
fold_i AS (
  SELECT held, lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i
  FROM fit_rows JOIN fold_mu USING (held), lams GROUP BY held, lam, movie_id),
fold_u AS (
  SELECT held, lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
  FROM fit_rows JOIN fold_mu USING (held) JOIN fold_i USING (held, movie_id) GROUP BY held, lam, user_id),
fold_rows AS MATERIALIZED (
  SELECT held, lam, user_id, rating - mu AS plain, b_i
  FROM (SELECT user_id, movie_id, rating, fold AS held FROM dealt) JOIN fold_mu USING (held) JOIN fold_i USING (held, movie_id)),
fold_errors AS MATERIALIZED (
  SELECT held, lam, power(plain - b_i - b_u, 2) AS error, power(plain, 2) AS mean_error
  FROM fold_rows JOIN fold_u USING (held, lam, user_id))"""

CROSS_VALIDATE_PENALTY_SQL = _ON_USABLE + """
, dealt AS MATERIALIZED (
  SELECT *, CAST('0x' || md5(concat_ws(':', '1', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR)))[25:] AS BIGINT) % 10 AS fold
  FROM train),
fitting AS (SELECT h.range AS held, f.range AS fold FROM range(10) h, range(10) f WHERE h.range <> f.range),""" + _FOLD_ERRORS + """
, cv AS MATERIALIZED (SELECT lam, sqrt(avg(error)) AS cv_rmse FROM fold_errors GROUP BY lam)
SELECT lam, cv_rmse, j.rmse AS test_rmse,
       coalesce(lam = (SELECT min(lam) FROM cv WHERE cv_rmse <= (SELECT min(cv_rmse) FROM cv) * (1 + 1e-12)), false) AS is_chosen
FROM lams LEFT JOIN cv USING (lam) LEFT JOIN joint_sweep j USING (lam)"""

BACKTEST_FINAL_MODEL_SQL = _with(_USABLE) + """
, lams AS (SELECT CAST(range AS DOUBLE) * 0.25 AS lam FROM range(41)),
dealt AS MATERIALIZED (SELECT user_id, movie_id, rating, year(rated_at) AS fold FROM usable),
years AS (SELECT fold, count(*) AS n_ratings FROM dealt GROUP BY fold),
fitting AS (SELECT h.fold AS held, f.fold FROM years h, years f WHERE f.fold < h.fold),""" + _FOLD_ERRORS + """
, earlier AS MATERIALIZED (
  SELECT y.fold, e.lam, sqrt(avg(error)) AS rmse FROM years y JOIN fold_errors e ON e.held < y.fold GROUP BY y.fold, e.lam),
chosen AS (
  SELECT fold, min(lam) AS lam FROM earlier JOIN (SELECT fold, min(rmse) AS least FROM earlier GROUP BY fold) USING (fold)
  WHERE rmse <= least * (1 + 1e-12) GROUP BY fold)
SELECT CAST(y.fold AS INTEGER) AS year, y.n_ratings, count(e.error) AS n_scored, coalesce(any_value(c.lam), 0) AS lam,
       sqrt(avg(e.error)) AS rmse, sqrt(avg(e.mean_error)) AS mean_rmse
FROM years y LEFT JOIN chosen c USING (fold) LEFT JOIN fold_errors e ON e.held = y.fold AND e.lam = coalesce(c.lam, 0)
WHERE y.fold > (SELECT min(fold) FROM years) GROUP BY y.fold, y.n_ratings"""

RECOMMEND_MOVIES_SQL = _ON_USABLE + """
, ranked AS (
  SELECT u.user_id, i.movie_id, bi, row_number() OVER (PARTITION BY u.user_id ORDER BY round(bi, 9) DESC, i.movie_id) AS place
  FROM (SELECT DISTINCT user_id FROM usable) u CROSS JOIN reg_ij i ANTI JOIN usable r ON r.user_id = u.user_id AND r.movie_id = i.movie_id)
SELECT user_id, CAST(place AS INTEGER) AS place, movie_id, title, mu + bi + user_effect AS prediction
FROM ranked LEFT JOIN movies USING (movie_id) LEFT JOIN reg_u USING (user_id), mu
WHERE place <= 5 AND (SELECT lam FROM joint_lam) IS NOT NULL"""

EVALUATE_RECOMMENDATIONS_SQL = _ON_USABLE + """
, scores AS (
  SELECT 'Number of ratings' AS method, movie_id, CAST(n_i AS DOUBLE) AS score FROM b_i
  UNION ALL SELECT 'Movie Effects Model', movie_id, b_i FROM b_i
  UNION ALL SELECT 'Regularized Movie Effects and Regularized User Effects', movie_id, bi FROM reg_ij),
lists AS (
  SELECT method, user_id, movie_id
  FROM (SELECT DISTINCT user_id FROM test) u CROSS JOIN scores s ANTI JOIN train t ON t.user_id = u.user_id AND t.movie_id = s.movie_id
  QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 9) DESC, movie_id) <= 5),
liked AS (SELECT user_id, movie_id FROM test, mu WHERE rating > mu),
sizes AS (SELECT method, count(*) AS n_listed, count(k.user_id) AS n_hits FROM lists LEFT JOIN liked k USING (user_id, movie_id) GROUP BY method)
SELECT method, (SELECT count(DISTINCT user_id) FROM test) AS n_users, (SELECT count(*) FROM liked) AS n_liked,
       coalesce(n_hits, 0) AS n_hits, n_hits / n_listed AS precision,
       CASE WHEN (SELECT count(*) FROM liked) > 0 THEN coalesce(n_hits, 0) / (SELECT count(*) FROM liked) END AS recall
FROM (SELECT DISTINCT method FROM scores) LEFT JOIN sizes USING (method)"""

MERGE_DOUBLE_LISTINGS_SQL = _with(_USABLE, r"""
keyed AS (
  SELECT movie_id, trim(regexp_replace(nfc_normalize(lower(title)),
    '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS key FROM movies),
listed AS (
  SELECT movie_id, min(movie_id) OVER (PARTITION BY key) AS first_id FROM keyed WHERE key <> '')""") + """
SELECT user_id, coalesce(first_id, movie_id) AS movie_id, rating, rated_at, movie_id AS old_movie_id
FROM usable u LEFT JOIN listed USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, coalesce(first_id, u.movie_id)
                           ORDER BY rated_at DESC, loaded_at DESC, rating DESC, u.movie_id) = 1"""

# Streams end in the same state as their batch counterparts.
SIMILAR_MOVIES_SQL = _with(_USABLE) + """
, centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM usable),
norms AS (SELECT movie_id, sum(d * d) AS q FROM centred GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common, sum(a.d * b.d) AS products
  FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (
  SELECT p.*, products / sqrt(x.q * y.q) * n_common / (n_common + 10) AS similarity
  FROM pairs p JOIN norms x ON x.movie_id = p.movie_id JOIN norms y ON y.movie_id = similar_movie_id WHERE x.q > 0 AND y.q > 0),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id) AS place
  FROM scored WHERE round(similarity, 9) > 0)
SELECT p.movie_id, CAST(place AS INTEGER) AS place, similar_movie_id, title, n_common, similarity
FROM placed p LEFT JOIN movies m ON m.movie_id = similar_movie_id WHERE place <= 5"""

GENRE_TASTE_PREDICTIONS_SQL = _with(_USABLE, "\nbase AS (SELECT user_id, movie_id, rating, rated_at FROM usable)", _SPLIT, _GENRES) + """
, based AS (
  SELECT s.user_id, s.movie_id, s.rating, is_test, mu + bi + user_effect AS b
  FROM sets s LEFT JOIN reg_ij USING (movie_id) LEFT JOIN reg_u USING (user_id), mu),
with_genre AS (SELECT based.*, coalesce(genre, '') AS genre FROM based LEFT JOIN genres USING (movie_id)),
sums AS (SELECT user_id, genre, sum(rating - b) AS s, count(*) AS n FROM with_genre WHERE NOT is_test GROUP BY ALL),
tried AS (
  SELECT t.user_id, t.movie_id, t.rating, t.b, k / 4.0::DOUBLE AS lam, t.b + avg(coalesce(s / (n + k / 4.0::DOUBLE), 0)) AS prediction
  FROM with_genre t LEFT JOIN sums USING (user_id, genre), range(41) r(k) WHERE is_test
  GROUP BY t.user_id, t.movie_id, t.rating, t.b, k),
curve AS (SELECT lam, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM tried GROUP BY lam)
SELECT user_id, movie_id, rating, b AS base_prediction, prediction, lam FROM tried
WHERE lam = (SELECT min(lam) FROM curve WHERE rmse <= (SELECT min(rmse) FROM curve) * (1 + 1e-12))"""

STREAM_INGEST_RATING_LINES_SQL = INGEST_RATING_LINES_SQL
STREAM_LATEST_RATINGS_SQL = CLEAN_MOVIE_RATINGS_SQL
STREAM_MOVIE_RATING_COUNTS_SQL = MOVIE_RATING_STATS_SQL
STREAM_UPSERT_MOVIE_CATALOGUE_SQL = UPSERT_MOVIE_CATALOGUE_SQL
