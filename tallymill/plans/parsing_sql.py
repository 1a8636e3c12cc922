"""DuckDB SQL fragments that implement the parsing rules, shared by the other ``*_sql`` modules."""


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def count(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,15}}') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal_sql(expr: str) -> str:
    pattern = r" *[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]{1,2})? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def passes_guard_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, '(?s)[0-9].+')"


def parse_date_sql(expr: str) -> str:
    iso_date = f"{expr}[1:4] || '-' || {expr}[5:6] || '-' || {expr}[7:8]"
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001' THEN try_cast({iso_date} AS DATE) END"


def halving_average_sql(values: str) -> str:
    return f"list_reduce(CAST({values} AS DOUBLE[]), lambda state, x: (state + x) / 2)"


def attribute(name: str) -> str:
    """Return SQL for the last value of an XML attribute, using the columns from ``parse_xml_rows_sql``."""
    return f"list_reverse(texts)[list_position(list_reverse(names), '{name}')]"


def parse_xml_rows_sql(table: str) -> str:
    return rf"""(
        SELECT line_id,
               regexp_full_match(value, '[\s\v]*<row([\s\v]+\w+="[^"]*")*[\s\v]*/>[\s\v]*') AS is_row,
               regexp_extract_all(value, '(\w+)="([^"]*)"', 1) AS names,
               regexp_extract_all(value, '(\w+)="([^"]*)"', 2) AS texts
        FROM {table})"""


def user_records_sql(table: str) -> str:
    return f"""(
        FROM (SELECT *, {parse_integer_sql(attribute("Id"))} AS user_id, {parse_integer_sql(attribute("Reputation"))} AS reputation
              FROM {parse_xml_rows_sql(table)})
        WHERE is_row AND user_id IS NOT NULL AND reputation IS NOT NULL)"""


def latest_users_sql(table: str) -> str:
    return f"(FROM {user_records_sql(table)} QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id))"


def sales(cells: str, order_by: str = "version DESC") -> str:
    return f"""(
        SELECT row_key, split_part(row_key, '#', 1) AS sale_date, split_part(row_key, '#', 2) AS store,
               {parse_integer_sql("value")} AS amount
        FROM (FROM {cells} WHERE family = 'cf' AND qualifier = 'sales'
              QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY {order_by}) = 1)
        WHERE sale_date <> '' AND amount IS NOT NULL)"""


VIDEO_RECORDS = f"""(
    SELECT *, f[1] AS video_id, f[2] AS uploader, f[4] AS category,
           {passes_guard_sql("f[3]")} AND {passes_guard_sql("f[6]")} AS guard_ok,
           if(guard_ok, coalesce({parse_decimal_sql("f[3]")}, 0), 0) AS guarded_age,
           if(guard_ok, coalesce({parse_decimal_sql("f[6]")}, 0), 0) AS guarded_views,
           guarded_views / nullif(guarded_age, 0) AS view_rate,
           if({passes_guard_sql("f[7]")}, {parse_decimal_sql("f[7]")}, NULL) AS guarded_rating,
           {count("f[6]")} AS counted_views
    FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM video_lines)
    WHERE len(f) >= 6)"""

LATEST_VIDEOS = f"""(
    FROM {VIDEO_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY crawl_date DESC, line_id DESC) = 1)"""
