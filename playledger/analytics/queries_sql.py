"""What the listening reports return, stated in plain DuckDB SQL over the stored star. The tests compare the two."""

MONTH = "date_trunc('month', timestamp_id)::DATE"

LISTENING_HISTORY_SQL = """
SELECT listener_id, timestamp_id, track_id, track_name, popularity, album_id, title AS album_title, release_date,
    track_count, artist_id, name AS artist_name, url AS artist_url,
    (timestamp_id::DATE - release_date)::INT AS album_age_days
FROM stored_plays LEFT JOIN stored_albums USING (album_id) LEFT JOIN stored_artists USING (artist_id)"""

PLAYS_ROLLUP_SQL = f"""
SELECT CASE grouping(month, artist_id, album_id) WHEN 0 THEN 'album' WHEN 1 THEN 'artist' WHEN 3 THEN 'month'
        ELSE 'all' END AS level,
    month, artist_id, album_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
    avg(popularity) AS mean_popularity
FROM (SELECT *, {MONTH} AS month FROM stored_plays) GROUP BY ROLLUP (month, artist_id, album_id) HAVING plays > 0"""

YEAR_IN_REVIEW_SQL = """
WITH dated AS (SELECT *, year(timestamp_id)::INT AS year, timestamp_id::DATE AS day FROM stored_plays),
counted AS (
    SELECT *, count(track_id) OVER (PARTITION BY listener_id, year, track_id) AS track_plays,
        count(artist_id) OVER (PARTITION BY listener_id, year, artist_id) AS artist_plays,
        count(*) OVER (PARTITION BY listener_id, day) AS day_plays
    FROM dated
)
SELECT listener_id, year, count(*) AS plays, count(DISTINCT day) AS active_days, count(DISTINCT track_id) AS tracks,
    count(DISTINCT album_id) AS albums, count(DISTINCT artist_id) AS artists,
    first(track_id ORDER BY track_plays DESC, track_id) AS top_track_id,
    first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id,
    first(name ORDER BY artist_plays DESC, artist_id) AS top_artist_name,
    first(day ORDER BY day_plays DESC, day) AS busiest_date, max(day_plays) AS busiest_date_plays
FROM counted LEFT JOIN stored_artists USING (artist_id) GROUP BY ALL"""

TOP_ARTISTS_PER_LISTENER_SQL = """
SELECT listener_id, (row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_id))::INT AS rank,
    artist_id, name AS artist_name, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM stored_plays LEFT JOIN stored_artists USING (artist_id)
WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id, name QUALIFY rank <= 10"""

TOP_ALBUMS_BY_MONTH_SQL = f"""
WITH counts AS (
    SELECT {MONTH} AS month, album_id, count(DISTINCT listener_id) AS listeners, count(*) AS plays
    FROM stored_plays WHERE album_id IS NOT NULL GROUP BY ALL
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY listeners DESC, plays DESC, album_id))::INT AS rank,
    album_id, title, release_date, listeners, plays
FROM counts LEFT JOIN stored_albums USING (album_id) QUALIFY rank <= 20"""

WEEKLY_TRACK_CHART_SQL = """
WITH counts AS (
    SELECT date_trunc('week', timestamp_id)::DATE AS week_start, track_id, count(*) AS plays
    FROM stored_plays WHERE track_id IS NOT NULL GROUP BY ALL
),
chart AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id))::INT AS rank
    FROM counts QUALIFY rank <= 50
)
SELECT c.week_start, c.rank, c.track_id, c.plays,
    min(past.rank) FILTER (past.week_start = c.week_start - 7) AS previous_rank,
    count(*) AS weeks_on_chart, min(past.rank) AS best_rank
FROM chart c JOIN chart past ON past.track_id = c.track_id AND past.week_start <= c.week_start GROUP BY ALL"""

FORGOTTEN_FAVOURITES_SQL = """
WITH tracks AS (
    SELECT listener_id, track_id, count(*) AS plays, max(timestamp_id) AS last_played,
        ((max(last_played) OVER (PARTITION BY listener_id))::DATE - last_played::DATE)::INT AS days_silent
    FROM stored_plays GROUP BY listener_id, track_id
)
SELECT listener_id, (row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_id))::INT AS rank,
    track_id, plays, last_played, days_silent
FROM tracks WHERE track_id IS NOT NULL AND plays >= 5 AND days_silent >= 60 QUALIFY rank <= 10"""

LISTENING_CLOCK_SQL = """
SELECT listener_id, isodow(timestamp_id)::INT AS weekday, hour(timestamp_id)::INT AS hour, count(*) AS plays,
    count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM stored_plays GROUP BY 1, 2, 3"""

DAILY_LISTENING_TREND_SQL = """
WITH days AS (SELECT listener_id, timestamp_id::DATE AS play_date, count(*) AS n FROM stored_plays GROUP BY ALL),
calendar AS (
    SELECT listener_id, unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY))::DATE AS play_date
    FROM days GROUP BY listener_id
)
SELECT listener_id, play_date, coalesce(n, 0) AS plays, avg(plays) OVER (w ROWS 6 PRECEDING) AS mean_7d,
    (sum(plays) OVER w)::BIGINT AS running_plays
FROM calendar LEFT JOIN days USING (listener_id, play_date) WINDOW w AS (PARTITION BY listener_id ORDER BY play_date)"""

LISTENING_STREAKS_SQL = """
WITH days AS (
    SELECT DISTINCT listener_id, timestamp_id::DATE AS day,
        day - (dense_rank() OVER (PARTITION BY listener_id ORDER BY day))::INT AS streak
    FROM stored_plays
),
streaks AS (
    SELECT listener_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
    FROM days GROUP BY listener_id, streak
)
SELECT listener_id, count(*) AS streaks, max(days) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    max(IF(last_day >= (SELECT max(timestamp_id)::DATE - 1 FROM stored_plays), days, 0)) AS current_days
FROM streaks GROUP BY listener_id"""

LISTENING_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(timestamp_id >= lag(timestamp_id) OVER w + INTERVAL 30 MINUTE, true) AS starts
    FROM stored_plays WINDOW w AS (PARTITION BY listener_id ORDER BY timestamp_id)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY listener_id ORDER BY timestamp_id))::INT AS session_number
    FROM marked
)
SELECT listener_id, session_number, min(timestamp_id) AS started_at, max(timestamp_id) AS ended_at, count(*) AS plays,
    count(DISTINCT artist_id) AS artists, first(track_id ORDER BY timestamp_id) AS first_track_id
FROM numbered GROUP BY ALL"""

TRACKS_ON_REPEAT_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY timestamp_id)
        - row_number() OVER (PARTITION BY listener_id, track_id ORDER BY timestamp_id) AS run
    FROM stored_plays
)
SELECT listener_id, min(timestamp_id) AS started_at, max(timestamp_id) AS ended_at, track_id, count(*) AS plays
FROM runs WHERE track_id IS NOT NULL GROUP BY listener_id, track_id, run HAVING plays >= 3"""

LISTENER_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT listener_id, min({MONTH}) OVER (PARTITION BY listener_id) AS cohort_month,
        date_diff('month', cohort_month, {MONTH}) AS months_since,
        date_diff('month', cohort_month, max({MONTH}) OVER ()) AS months_until_latest
    FROM stored_plays
),
grid AS (
    SELECT cohort_month, unnest(generate_series(0, max(months_until_latest))) AS months_since,
        count(DISTINCT listener_id) AS cohort_size
    FROM active GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(listener_id) AS active_listeners,
    count(listener_id) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, months_since) GROUP BY 1, 2, 3"""

MONTHLY_DISCOVERY_SQL = f"""
WITH marked AS (
    SELECT listener_id, artist_id, {MONTH} AS month,
        month = min(month) OVER (PARTITION BY listener_id, artist_id) AS is_new
    FROM stored_plays WHERE artist_id IS NOT NULL
)
SELECT listener_id, month, count(*) AS plays, count(DISTINCT artist_id) AS artists,
    count(DISTINCT artist_id) FILTER (is_new) AS new_artists, avg(is_new::INT) AS discovery_share
FROM marked GROUP BY ALL"""

TASTE_DIVERSITY_AND_DRIFT_SQL = f"""
WITH tastes AS (
    SELECT listener_id, {MONTH} AS month, artist_id, count(*) / sum(count(*)) OVER w AS share,
        count(*) / sqrt(sum(count(*) * count(*)) OVER w) AS unit
    FROM stored_plays WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3 WINDOW w AS (PARTITION BY listener_id, month)
),
earlier AS (SELECT listener_id, (month + INTERVAL 1 MONTH)::DATE AS month, artist_id, unit AS unit_before FROM tastes)
SELECT listener_id, month, count(*) AS artists, sum(share * log2(1 / share)) AS entropy_bits,
    IF(any_value(has_previous), coalesce(sum(unit * unit_before), 0), NULL) AS similarity_to_previous
FROM tastes LEFT JOIN earlier USING (listener_id, month, artist_id)
LEFT JOIN (SELECT DISTINCT listener_id, month, true AS has_previous FROM earlier) USING (listener_id, month)
GROUP BY listener_id, month"""

RELEASE_DECADE_MIX_SQL = """
SELECT listener_id, (floor(year(release_date) / 10) * 10)::INT AS decade, count(*) AS plays,
    count(DISTINCT album_id) AS albums, count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM stored_plays LEFT JOIN stored_albums USING (album_id) GROUP BY 1, 2"""

POPULARITY_PROFILE_SQL = """
SELECT listener_id, count(*) AS scored_plays, avg(popularity) AS mean_popularity,
    median(popularity::DOUBLE) AS median_popularity, percent_rank() OVER (ORDER BY median_popularity) AS mainstream_rank
FROM stored_plays WHERE popularity IS NOT NULL GROUP BY listener_id"""

TRACK_POPULARITY_TREND_SQL = """
WITH scores AS (
    SELECT track_id, timestamp_id::DATE - DATE '1970-01-01' AS day, max(popularity)::INT AS score
    FROM stored_plays WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY ALL
)
SELECT track_id, count(*) AS days, arg_min(score, day) AS first_score, arg_max(score, day) AS last_score,
    regr_slope(score, day) AS slope_per_day
FROM scores GROUP BY track_id HAVING days >= 2"""

ALBUM_COMPLETION_SQL = """
WITH progress AS (
    SELECT album_id, title, track_count, listener_id, least(count(DISTINCT track_id) / track_count, 1) AS completion
    FROM stored_plays JOIN stored_albums USING (album_id) WHERE track_id IS NOT NULL AND track_count > 0
    GROUP BY album_id, title, track_count, listener_id
)
SELECT album_id, title, track_count, count(*) AS listeners, count(*) FILTER (completion = 1) AS complete_listeners,
    avg(completion) AS mean_completion
FROM progress GROUP BY ALL"""

NEW_RELEASE_UPTAKE_SQL = """
WITH early AS (
    SELECT album_id, listener_id, ((timestamp_id::DATE - release_date) // 7)::INT AS week
    FROM stored_plays JOIN stored_albums USING (album_id)
    WHERE release_date >= (SELECT min(timestamp_id)::DATE FROM stored_plays)
        AND timestamp_id::DATE - release_date BETWEEN 0 AND 55
)
SELECT album_id, release_week, count(*) FILTER (week = release_week) AS plays,
    count(DISTINCT listener_id) FILTER (week = release_week) AS listeners,
    count(DISTINCT listener_id) FILTER (week <= release_week) AS listeners_so_far
FROM (SELECT DISTINCT album_id, week AS release_week FROM early) JOIN early USING (album_id) GROUP BY ALL"""

LISTENING_TIME_AND_SKIPS_SQL = f"""
WITH answers AS (SELECT IF(json_valid(body), body, NULL) AS body FROM raw_responses),
tracks AS (SELECT unnest(json_extract(body, '$.items[*].track')) AS t FROM answers),
durations AS (
    SELECT t ->> 'id' AS track_id, max(TRY_CAST(t ->> 'duration_ms' AS INT))::BIGINT * 1000 AS whole FROM tracks
    WHERE json_type(t, 'id') = 'VARCHAR' AND json_type(t, 'duration_ms') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL HAVING whole > 0
),
pauses AS (
    SELECT *, epoch_us(lead(timestamp_id) OVER (PARTITION BY listener_id ORDER BY timestamp_id))
        - epoch_us(timestamp_id) AS pause
    FROM stored_plays
)
SELECT listener_id, {MONTH} AS month, count(*) AS plays, count(whole) AS timed_plays,
    count(*) FILTER (2 * pause < whole) AS skipped_plays,
    coalesce(sum(least(pause, whole)) FILTER (whole IS NOT NULL), 0) / 1e6 AS seconds_heard,
    skipped_plays / nullif(timed_plays, 0) AS skip_rate
FROM pauses LEFT JOIN durations USING (track_id) GROUP BY listener_id, month"""
