"""DuckDB SQL equivalents of the queries in ``videos``."""

from tallymill.plans.parsing_sql import (
    VIDEO_RECORDS,
    LATEST_VIDEOS,
    count,
    parse_decimal_sql,
)

LONG_ENOUGH_LINES = f"SELECT line_id, crawl_date, value FROM {VIDEO_RECORDS}"

GUARDED_MEASURES = f"""
SELECT line_id, video_id, guard_ok, guarded_age AS age, guarded_views AS views, view_rate, guarded_rating AS rating
FROM {VIDEO_RECORDS}"""

GUARDED_VIEWS = f"SELECT line_id, age, views FROM ({GUARDED_MEASURES})"

VIEW_RATES = f"SELECT line_id, view_rate FROM ({GUARDED_MEASURES})"

GUARDED_RATINGS = f"SELECT line_id, rating FROM ({GUARDED_MEASURES})"

UPLOADS_BY_CATEGORY = (
    f"SELECT category, count(*) AS uploads FROM {VIDEO_RECORDS} GROUP BY category"
)

UPLOADS_BY_UPLOADER = (
    f"SELECT uploader, count(*) AS uploads FROM {VIDEO_RECORDS} GROUP BY uploader"
)

AVG_VIEWS_BY_CATEGORY = f"SELECT category, avg(guarded_views) AS avg_views FROM {VIDEO_RECORDS} GROUP BY category"

MOST_VIEWED_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY avg_views DESC, category))::INT AS rank, *
FROM ({AVG_VIEWS_BY_CATEGORY}) QUALIFY rank <= 5"""

GUARD_EFFECT = f"""
SELECT category, count(*) AS records, count(*) FILTER (guarded_views <> numeric_views) AS differing,
       avg(guarded_views) AS guarded_avg, avg(numeric_views) AS numeric_avg
FROM (SELECT *, if({parse_decimal_sql("f[3]")} IS NULL, 0, coalesce({parse_decimal_sql("f[6]")}, 0)) AS numeric_views FROM {VIDEO_RECORDS})
GROUP BY category"""

RATINGS_BY_CATEGORY = f"""
SELECT category, count(*) AS records, count(guarded_rating) AS rated, avg(guarded_rating) AS avg_rating,
       sum(guarded_rating * weight) / nullif(sum(weight) FILTER (guarded_rating IS NOT NULL), 0) AS weighted_rating
FROM (SELECT *, coalesce({count("f[8]")}, 0) AS weight FROM {VIDEO_RECORDS})
GROUP BY category"""

CRAWL_ROLLUP = f"""
SELECT ['crawl_category', 'crawl', 'category', 'total'][grouping(crawl_date, r.category) + 1] AS level,
       coalesce(crawl_date::TEXT, 'all') AS crawl, coalesce(r.category, 'all') AS category, count(*) AS records,
       count(DISTINCT video_id) AS videos, count(DISTINCT uploader) AS uploaders, avg(guarded_views) AS avg_views
FROM {VIDEO_RECORDS} r GROUP BY CUBE (crawl_date, r.category) HAVING count(*) > 0"""

VIEW_GROWTH = f"""
SELECT video_id, crawl_date, lag(crawl_date) OVER w AS previous_crawl, views, views - lag(views) OVER w AS gained,
       gained / (crawl_date - previous_crawl) AS gained_per_day
FROM (SELECT video_id, crawl_date, arg_max(counted_views, line_id) AS views
      FROM {VIDEO_RECORDS} WHERE counted_views IS NOT NULL GROUP BY video_id, crawl_date)
WINDOW w AS (PARTITION BY video_id ORDER BY crawl_date)
QUALIFY previous_crawl IS NOT NULL"""

FASTEST_VIDEOS = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY view_rate DESC, video_id))::INT AS rank,
       video_id, uploader, view_rate
FROM {LATEST_VIDEOS} WHERE view_rate IS NOT NULL AND {parse_decimal_sql("f[6]")} IS NOT NULL QUALIFY rank <= 5"""

BUSIEST_UPLOADERS_PER_CATEGORY = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY videos DESC, uploader))::INT AS rank,
       uploader, videos, videos / sum(videos) OVER (PARTITION BY category) AS share
FROM (SELECT category, uploader, count(*) AS videos FROM {LATEST_VIDEOS} GROUP BY category, uploader)
QUALIFY rank <= 5"""

UPLOADER_PROFILES = f"""
SELECT uploader, count(*) AS videos, count(DISTINCT category) AS categories,
       first(category ORDER BY in_category DESC, category) AS main_category,
       sum(counted_views)::BIGINT AS total_views, avg(counted_views) AS avg_views,
       first(video_id ORDER BY counted_views DESC, video_id) FILTER (counted_views IS NOT NULL) AS top_video_id
FROM (SELECT *, count(*) OVER (PARTITION BY uploader, category) AS in_category FROM {LATEST_VIDEOS})
GROUP BY uploader"""

VIEW_CONCENTRATION = f"""
SELECT category, count(*) AS videos, avg(views) AS avg_views, median(views::DOUBLE) AS median_views,
       sum(views) FILTER (place <= ceil(size / 100)) / nullif(sum(views), 0) AS top_percent_share,
       min(place) FILTER (total > 0 AND 2 * so_far >= total) AS videos_for_half
FROM (SELECT category, counted_views AS views, row_number() OVER w AS place, sum(counted_views) OVER w AS so_far,
             count(*) OVER (PARTITION BY category) AS size, sum(counted_views) OVER (PARTITION BY category) AS total
      FROM {LATEST_VIDEOS} WHERE counted_views IS NOT NULL
      WINDOW w AS (PARTITION BY category ORDER BY counted_views DESC, video_id))
GROUP BY category"""

TYPED_VIDEOS = f"""
SELECT line_id, crawl_date, video_id, uploader, {parse_decimal_sql("f[3]")} AS age, category, {parse_decimal_sql("f[5]")} AS length,
       {parse_decimal_sql("f[6]")} AS views, {parse_decimal_sql("f[7]")} AS rating, f[8:] AS extra, len(f)::INT AS n_fields
FROM {VIDEO_RECORDS}"""

CURRENT_VIDEOS = f"""
SELECT video_id, uploader, category, counted_views AS views, first_crawl, crawl_date AS last_crawl
FROM {LATEST_VIDEOS} JOIN (SELECT video_id, min(crawl_date) AS first_crawl FROM {VIDEO_RECORDS} GROUP BY 1) USING (video_id)"""

UPLOADS_BY_CATEGORY_JOB = f"""
SELECT category, uploads, if(place <= 5, place, NULL)::INT AS top_rank
FROM (SELECT *, row_number() OVER (ORDER BY uploads DESC, category) AS place FROM ({UPLOADS_BY_CATEGORY}))"""

TOP_UPLOADERS_JOB = f"""
SELECT (row_number() OVER (ORDER BY uploads DESC, uploader))::INT AS rank, *
FROM ({UPLOADS_BY_UPLOADER}) QUALIFY rank <= 5"""

AVG_VIEWS_JOB = f"""
SELECT rank, category, avg_views, uploads AS records
FROM ({MOST_VIEWED_CATEGORIES}) JOIN ({UPLOADS_BY_CATEGORY}) USING (category)"""

VIRAL_CATEGORIES_JOB = f"""
SELECT category, avg_views, with_rate, avg_view_rate, if(place <= 5 AND with_rate > 0, place, NULL)::INT AS top_rank
FROM (SELECT category, avg(guarded_views) AS avg_views, count(view_rate) AS with_rate, avg(view_rate) AS avg_view_rate,
             row_number() OVER (ORDER BY avg(view_rate) DESC NULLS LAST, category) AS place
      FROM {VIDEO_RECORDS} GROUP BY category)"""

ALL_REPORTS_JOB = f"""
WITH records AS {VIDEO_RECORDS},
figures (report, label, metric) AS (
    SELECT 'category_uploads', category, count(*)::DOUBLE FROM records GROUP BY category
    UNION ALL SELECT 'uploader_uploads', uploader, count(*) FROM records GROUP BY uploader
    UNION ALL SELECT 'avg_views', category, avg(guarded_views) FROM records GROUP BY category
    UNION ALL SELECT 'view_rate', category, avg(view_rate) FROM records WHERE guarded_age <> 0 GROUP BY category)
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY metric DESC, label))::INT AS rank, label, metric
FROM figures QUALIFY rank <= 5"""

STREAMED_CATEGORY_VIEWS = f"""
SELECT category, uploads, means.avg_views, rank AS top_rank
FROM ({UPLOADS_BY_CATEGORY}) JOIN ({AVG_VIEWS_BY_CATEGORY}) means USING (category)
LEFT JOIN ({MOST_VIEWED_CATEGORIES}) USING (category)"""

STREAMED_UPLOADERS = f"""
SELECT uploader, videos, if(place <= 5, place, NULL)::INT AS top_rank
FROM (SELECT uploader, count(*) AS videos, row_number() OVER (ORDER BY count(*) DESC, uploader) AS place
      FROM {LATEST_VIDEOS} GROUP BY uploader)"""

PUBLISHED_CRAWL_REPORTS = f"""
SELECT crawl_date, (row_number() OVER (crawl ORDER BY count(*) DESC, uploader))::INT AS rank, uploader,
       count(*) AS uploads, count(*) OVER crawl AS published_lines,
       (sum(count(*)) OVER crawl)::BIGINT AS published_uploads
FROM {VIDEO_RECORDS} GROUP BY crawl_date, uploader WINDOW crawl AS (PARTITION BY crawl_date) QUALIFY rank <= 5"""
