"""DuckDB SQL equivalent of the query in ``quarantine``."""

from tallymill.plans.parsing_sql import (
    VIDEO_RECORDS,
    attribute,
    parse_integer_sql,
    parse_xml_rows_sql,
)

REJECTED_ROWS = f"""
FROM (
    SELECT 'video_lines' AS source, line_id::TEXT AS item, 'too_few_fields' AS reason
    FROM video_lines ANTI JOIN {VIDEO_RECORDS} USING (line_id)
    UNION ALL
    SELECT 'user_lines', line_id::TEXT,
           CASE WHEN NOT is_row THEN 'not_a_row'
                WHEN {parse_integer_sql(attribute("Id"))} IS NULL THEN 'bad_id'
                WHEN {parse_integer_sql(attribute("Reputation"))} IS NULL THEN 'bad_reputation' END
    FROM {parse_xml_rows_sql("user_lines")}
    UNION ALL
    SELECT 'sales_cells', row_key,
           CASE WHEN row_key = '' OR starts_with(row_key, '#') THEN 'empty_date'
                WHEN amounts IS NULL THEN 'no_sales'
                WHEN {parse_integer_sql("amounts[1]")} IS NULL THEN 'bad_sales' END
    FROM (SELECT row_key, list(value ORDER BY version DESC) FILTER (qualifier = 'sales') AS amounts
          FROM sales_cells WHERE family = 'cf' GROUP BY row_key))
WHERE reason IS NOT NULL"""
