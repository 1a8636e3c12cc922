"""DuckDB SQL equivalents of the queries in ``links``."""

from tallymill.plans.parsing_sql import LATEST_VIDEOS

_GRAPH_CTES = f"""
videos AS MATERIALIZED {LATEST_VIDEOS},
links AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT video_id AS src, uploader, category, unnest(f[10:]) AS dst FROM videos)
    WHERE dst NOT IN ('', src)),
edges AS MATERIALIZED (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS fan_out
    FROM links WHERE dst IN (SELECT video_id FROM videos))"""

INLINKS = f"""
WITH {_GRAPH_CTES},
linked AS (SELECT dst, count(*) AS inlinks, count(DISTINCT uploader) AS uploaders FROM links GROUP BY dst)
SELECT coalesce(video_id, dst) AS video_id, coalesce(inlinks, 0) AS inlinks,
       coalesce(uploaders, 0) AS linking_uploaders, line_id IS NOT NULL AS crawled, category
FROM videos FULL JOIN linked ON video_id = dst"""

CATEGORY_FLOWS = f"""
WITH {_GRAPH_CTES}
SELECT l.category AS from_category, v.category AS to_category, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY l.category) AS share
FROM links l JOIN videos v ON v.video_id = l.dst GROUP BY l.category, v.category"""

_PAGERANK_ITERATION_TEMPLATE = """
scores_{next} AS MATERIALIZED (
    SELECT video_id, 0.15 / count(*) OVER () + 0.85 * (coalesce(incoming, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores_{last} WHERE video_id NOT IN (SELECT src FROM edges)
           ) / count(*) OVER ()) AS score
    FROM videos LEFT JOIN (
        SELECT dst, sum(score / fan_out) AS incoming FROM edges JOIN scores_{last} ON video_id = src GROUP BY dst
    ) ON video_id = dst)"""

PAGERANK = f"""
WITH {_GRAPH_CTES},
scores_0 AS (SELECT video_id, 1 / count(*) OVER () AS score FROM videos),
{",".join(_PAGERANK_ITERATION_TEMPLATE.format(last=i, next=i + 1) for i in range(20))}
FROM scores_20"""

TRIANGLES = f"""
WITH {_GRAPH_CTES},
both_ways AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
rising AS (FROM both_ways WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS video_id
    FROM rising a JOIN rising b ON b.src = a.dst JOIN rising c ON c.src = a.src AND c.dst = b.dst)
SELECT video_id, coalesce(degree, 0) AS neighbours, coalesce(found, 0) AS triangles,
       2 * triangles / nullif(neighbours * (neighbours - 1), 0) AS clustering
FROM videos
LEFT JOIN (SELECT src AS video_id, count(*) AS degree FROM both_ways GROUP BY src) USING (video_id)
LEFT JOIN (SELECT video_id, count(*) AS found FROM corners GROUP BY video_id) USING (video_id)"""

SUGGESTIONS = f"""
WITH {_GRAPH_CTES},
inlinks AS (SELECT dst, count(*) AS linking FROM edges GROUP BY dst),
pairs AS (
    SELECT a.dst AS video_id, b.dst AS suggested_id, count(*) AS together
    FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL),
scored AS (
    SELECT pairs.*, together / (a.linking + b.linking - together) AS similarity
    FROM pairs JOIN inlinks a ON a.dst = video_id JOIN inlinks b ON b.dst = suggested_id
    WHERE NOT EXISTS (FROM edges WHERE edges.src = video_id AND edges.dst = suggested_id))
SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, suggested_id))::INT AS rank,
       suggested_id, together, similarity
FROM scored QUALIFY rank <= 5"""
