"""DuckDB SQL equivalents of the queries in ``users``."""

from tallymill.plans.parsing_sql import (
    attribute,
    parse_integer_sql,
    latest_users_sql,
    user_records_sql,
    parse_xml_rows_sql,
)

_CODE_POINT = """coalesce(
    try_cast(regexp_extract(piece, '^&#([0-9]+);$', 1) AS INT),
    try_cast('0x' || nullif(regexp_extract(piece, '^&#x([0-9a-fA-F]+);$', 1), '') AS INT))"""


def _decode_attribute_sql(name: str) -> str:
    return f"""array_to_string(list_transform(regexp_extract_all({attribute(name)}, '&[^&;]*;|&|[^&]+'), lambda piece:
        CASE WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
             WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
             WHEN {_CODE_POINT} IN (9, 10, 13) OR {_CODE_POINT} BETWEEN 32 AND 55295
                  OR {_CODE_POINT} BETWEEN 57344 AND 65533 OR {_CODE_POINT} BETWEEN 65536 AND 1114111
             THEN chr({_CODE_POINT})
             ELSE piece END), '')"""


def _top_distinct_reputations_sql(users: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY reputation DESC))::INT AS rank, reputation, max(user_id) AS user_id
    FROM {users} GROUP BY reputation QUALIFY rank <= 10"""


def _leaderboard_sql(table: str) -> str:
    return f"""(
        SELECT user_id, (row_number() OVER (ORDER BY reputation DESC, user_id))::INT AS place
        FROM {latest_users_sql(table)} ORDER BY 2 LIMIT 10)"""


def _user_profiles_sql(table: str) -> str:
    return f"""(
        SELECT user_id, reputation, {attribute("DisplayName")} AS name, {attribute("Location")} AS place
        FROM {latest_users_sql(table)})"""


ALL_ATTRIBUTES = f"""
SELECT line_id, attr_name, arg_max(text, place) AS attr_value
FROM (SELECT line_id, unnest(names) AS attr_name, unnest(texts) AS text, generate_subscripts(names, 1) AS place
      FROM {parse_xml_rows_sql("user_lines")} WHERE is_row)
GROUP BY line_id, attr_name"""

TOP_REPUTATIONS = _top_distinct_reputations_sql(user_records_sql("user_lines"))

REPUTATION_RANKS = f"""
SELECT user_id, reputation, rank() OVER w AS rank, dense_rank() OVER w AS distinct_rank,
       (rank() OVER (ORDER BY reputation) - 1) / count(*) OVER () AS share_below
FROM {latest_users_sql("user_lines")} WINDOW w AS (ORDER BY reputation DESC)"""

TOP_REPUTATIONS_PER_LOCATION = f"""
SELECT place AS location, (row_number() OVER (PARTITION BY place ORDER BY reputation DESC))::INT AS rank,
       reputation, max(user_id) AS user_id, count(*) AS tied_users
FROM {_user_profiles_sql("user_lines")} WHERE place <> '' GROUP BY place, reputation QUALIFY rank <= 10"""

TYPED_USERS = rf"""
SELECT line_id, user_id, reputation, {_decode_attribute_sql("DisplayName")} AS display_name, {_decode_attribute_sql("Location")} AS location,
       {_decode_attribute_sql("AboutMe")} AS about_me,
       CASE WHEN regexp_full_match(created, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}') AND created >= '0001'
            THEN try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g')::DATE END AS created_on
FROM (SELECT *, {attribute("CreationDate")} AS created FROM {user_records_sql("user_lines")})"""

USER_CELLS = f"""
SELECT user_id AS row_key, 'info' AS family, qualifier, {parse_integer_sql("text")} AS value
FROM (SELECT user_id, unnest(['rep', 'views', 'up', 'down', 'age']) AS qualifier,
             unnest([{", ".join(map(attribute, ["Reputation", "Views", "UpVotes", "DownVotes", "Age"]))}]) AS text
      FROM {latest_users_sql("user_lines")})
WHERE value IS NOT NULL"""

TOP_TEN_USERS_JOB = f"""
WITH written AS (
    SELECT reputation AS row_key, 'info' AS family, unnest(['id', 'rep']) AS qualifier,
           unnest([user_id, reputation]) AS value, rank
    FROM ({TOP_REPUTATIONS}))
FROM written
UNION ALL BY NAME FROM prior_top_cells ANTI JOIN written USING (row_key, family, qualifier)"""

DUMP_CHANGES = f"""
SELECT user_id,
       CASE WHEN o.reputation IS NULL THEN 'added' WHEN n.reputation IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.reputation AS old_reputation, n.reputation AS new_reputation, n.reputation - o.reputation AS gain
FROM {_user_profiles_sql("old_user_lines")} o FULL JOIN {_user_profiles_sql("user_lines")} n USING (user_id)
WHERE o.reputation IS DISTINCT FROM n.reputation OR o.name IS DISTINCT FROM n.name
   OR o.place IS DISTINCT FROM n.place"""

LEADERBOARD_MOVES = f"""
SELECT user_id, o.place AS old_rank, n.place AS new_rank,
       CASE WHEN o.place IS NULL THEN 'entered' WHEN n.place IS NULL THEN 'left' ELSE 'stayed' END AS move, reputation
FROM {_leaderboard_sql("old_user_lines")} o FULL JOIN {_leaderboard_sql("user_lines")} n USING (user_id)
LEFT JOIN {latest_users_sql("user_lines")} USING (user_id)"""

STREAMED_TOP_REPUTATIONS = _top_distinct_reputations_sql(
    f"""(
    SELECT user_id, coalesce(n.reputation, o.reputation) AS reputation
    FROM {latest_users_sql("old_user_lines")} o FULL JOIN {latest_users_sql("user_lines")} n USING (user_id))"""
)

STREAMED_DUMP_CHANGES = (
    f"SELECT user_id, change, old_reputation, new_reputation FROM ({DUMP_CHANGES})"
)
