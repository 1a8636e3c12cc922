"""DuckDB SQL equivalents of the queries in ``sales``."""

from tallymill.plans.parsing_sql import halving_average_sql, parse_date_sql, sales

_SALES = sales("sales_cells")
_DAY = parse_date_sql("split_part(row_key, '#', 1)")
_DATED_SALES = f"(SELECT *, {_DAY} AS day FROM {_SALES} WHERE day IS NOT NULL)"
_CELLS_AND_PUTS = "(FROM sales_cells UNION ALL BY NAME FROM sales_puts)"
_LATEST_WRITE_ORDER = "version DESC, put_id DESC NULLS LAST"

RECEIPT_ROWS = """
SELECT row_key,
       first(value ORDER BY version DESC) FILTER (qualifier = 'sales') AS sales,
       first(value ORDER BY version DESC) FILTER (qualifier = 'units') AS units,
       first(value ORDER BY version DESC) FILTER (qualifier = 'note') AS note,
       count(DISTINCT qualifier) AS qualifiers, max(version) AS newest_version
FROM sales_cells WHERE family = 'cf' GROUP BY row_key"""

SALES = f"SELECT row_key, sale_date, amount FROM {_SALES}"

TOTALS_BY_DATE = (
    f"SELECT sale_date, sum(amount)::BIGINT AS total FROM {_SALES} GROUP BY sale_date"
)

RESTATEMENTS = f"""
SELECT day AS sale_date, coalesce(sum(closing), 0)::BIGINT AS closing_total,
       coalesce(sum(present), 0)::BIGINT AS current_total, count(*) FILTER (closing IS NULL) AS added,
       count(*) FILTER (present IS NULL) AS voided, count(*) FILTER (closing <> present) AS corrected
FROM (SELECT {_DAY} AS day, c.amount AS closing, p.amount AS present
      FROM {sales(f"(FROM sales_cells WHERE version < epoch_ms({_DAY} + 1))")} c FULL JOIN {_SALES} p USING (row_key))
WHERE day IS NOT NULL GROUP BY day"""

CALENDAR_ROLLUP = f"""
SELECT level, period_start, count(*) AS receipts, sum(amount)::BIGINT AS total,
       coalesce(sum(amount) FILTER (amount < 0), 0)::BIGINT AS refunds,
       (sum(sum(amount)) OVER (PARTITION BY level ORDER BY period_start))::BIGINT AS running_total
FROM (SELECT *, date_trunc(level, day)::DATE AS period_start
      FROM (SELECT *, unnest(['day', 'month', 'year']) AS level FROM {_DATED_SALES}))
GROUP BY level, period_start"""

BEST_STORES_PER_DATE = f"""
SELECT sale_date, (row_number() OVER (PARTITION BY sale_date ORDER BY sum(amount) DESC, store))::INT AS rank,
       store, sum(amount)::BIGINT AS total, count(*) AS receipts
FROM {_SALES} WHERE store <> '' GROUP BY sale_date, store QUALIFY rank <= 5"""

SMOOTHED_STORE_TOTALS = f"""
SELECT *, {halving_average_sql("list(total) OVER (PARTITION BY store ORDER BY sale_date)")} AS smoothed
FROM (SELECT store, day AS sale_date, sum(amount)::BIGINT AS total
      FROM {_DATED_SALES} WHERE store <> '' GROUP BY store, day)"""

SALES_BY_DATE_JOB = f"""
WITH written AS (
    SELECT sale_date AS row_key, 'cf' AS family, 'sum' AS qualifier, total AS value FROM ({TOTALS_BY_DATE}))
FROM written
UNION ALL BY NAME FROM prior_day_cells ANTI JOIN written USING (row_key, family, qualifier)"""

MERGED_CELLS = f"""
SELECT row_key, family, qualifier, version, value,
       CASE WHEN count(put_id) OVER cell = count(*) OVER cell THEN 'inserted'
            WHEN put_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM {_CELLS_AND_PUTS}
WINDOW cell AS (PARTITION BY row_key, family, qualifier)
QUALIFY row_number() OVER (cell ORDER BY {_LATEST_WRITE_ORDER}) = 1"""

UPDATED_TOTALS = f"""
SELECT sale_date, total AS old_total, new_total, sale_date IN (
           SELECT split_part(row_key, '#', 1) FROM sales_puts WHERE family = 'cf' AND qualifier = 'sales') AS touched
FROM ({TOTALS_BY_DATE})
FULL JOIN (SELECT sale_date, sum(amount)::BIGINT AS new_total
           FROM {sales(_CELLS_AND_PUTS, _LATEST_WRITE_ORDER)} GROUP BY sale_date) USING (sale_date)"""

STREAMED_DAILY_SALES = f"""
SELECT sale_date, sum(amount)::BIGINT AS total, count(*) AS receipts FROM {_SALES} GROUP BY sale_date"""

MERGED_AND_SUMMED = f"""
SELECT sale_date, coalesce(new_total, value) AS total, new_total IS NOT NULL AS refreshed
FROM (SELECT sale_date, sum(amount)::BIGINT AS new_total
      FROM {sales(_CELLS_AND_PUTS, _LATEST_WRITE_ORDER)} GROUP BY sale_date)
FULL JOIN (SELECT row_key AS sale_date, value FROM prior_day_cells WHERE family = 'cf' AND qualifier = 'sum')
USING (sale_date)"""

OUTLIERS = f"""
SELECT row_key, store, amount, store_median,
       median(abs(amount - store_median)) OVER (PARTITION BY store) AS store_spread
FROM (SELECT *, median(amount::DOUBLE) OVER (PARTITION BY store) AS store_median FROM {_SALES})
QUALIFY abs(amount - store_median) > 20 * greatest(store_spread, 1)"""
