"""DuckDB building blocks for the DuckDB statements of the jobs.

The statements read views named after the tables (``report_lines``,
``item_aliases``, ``forecast_exclusions``, ``report_files``, ``report_cells``).
``rnd(x, d)`` is written ``round_even(CAST(x AS DOUBLE) * 10^d, 0) / 10^d``, the
half-to-even rounding of the scaled double.
"""

from __future__ import annotations


def rnd(expr: str, places: int) -> str:
    """DuckDB spelling of the double half-to-even rounding to ``places``."""
    scale = f"{float(10**places)!r}"
    if places == 0:
        return f"CAST(round_even(CAST({expr} AS DOUBLE), 0) AS DOUBLE)"
    return f"(CAST(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) AS DOUBLE) / {scale})"


KEPT_LINES = """
kept AS (
    SELECT l.line_id, l.loaded_at, l.sale_date,
           COALESCE(a.item_desc, l.item_desc) AS item_desc,
           l.pack_text, l.n_case, l.n_piece, l.amount, l.department
    FROM report_lines l
    LEFT JOIN item_aliases a ON l.item_desc = a.alias_desc
    WHERE l.sale_date IS NOT NULL AND l.amount IS NOT NULL
      AND COALESCE(regexp_matches(l.pack_text, '[0-9]'), false)
),
imputed AS (
    SELECT line_id, loaded_at, sale_date, item_desc, n_case,
           COALESCE(n_piece, TRY_CAST(regexp_extract(pack_text, '([0-9]+)', 1) AS INTEGER) * n_case) AS n_piece,
           amount, department,
           TRY_CAST(regexp_extract(pack_text, '([0-9]+)', 1) AS INTEGER) AS pcs_per_case
    FROM kept
)"""

DICTIONARY = """
firsts AS (
    SELECT item_desc, line_id, loaded_at FROM (
        SELECT item_desc, line_id, loaded_at,
               row_number() OVER (PARTITION BY item_desc ORDER BY line_id, loaded_at) AS rn
        FROM imputed) WHERE rn = 1
),
dict AS (
    SELECT item_desc, 'S-' || CAST(row_number() OVER (ORDER BY line_id, loaded_at, item_desc) AS VARCHAR) AS item
    FROM firsts
),
clean AS (
    SELECT i.line_id, i.loaded_at, i.sale_date, i.item_desc, i.n_case, i.n_piece, i.amount,
           i.department, i.pcs_per_case, d.item
    FROM imputed i LEFT JOIN dict d ON i.item_desc IS NOT DISTINCT FROM d.item_desc
)"""

PANEL = """
totals AS (
    SELECT item, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           CAST(COALESCE(SUM(n_piece), 0) AS DOUBLE) AS demand, SUM(amount) AS amount
    FROM clean
    WHERE sale_date >= DATE '2019-01-01' AND sale_date < DATE '2024-01-01'
    GROUP BY 1, 2
),
spine AS (
    SELECT d.item, CAST(m.month AS DATE) AS month
    FROM dict d
    JOIN (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)) AS month) m
      ON true
),
panel AS (
    SELECT s.item, s.month, COALESCE(t.demand, 0.0) AS demand,
           CAST(COALESCE(t.amount, 0) AS DECIMAL(28, 2)) AS amount
    FROM spine s LEFT JOIN totals t ON s.item = t.item AND s.month = t.month
)"""

FORECAST_PANEL = """
excluded AS (
    SELECT DISTINCT d.item FROM dict d JOIN forecast_exclusions x ON d.item_desc = x.item_desc
),
fpanel AS (
    SELECT * FROM panel WHERE item NOT IN (SELECT item FROM excluded)
)"""


def with_ctes(*parts: str, recursive: bool = False) -> str:
    """``WITH`` clause made of the given CTE fragments (``WITH RECURSIVE`` when asked)."""
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",".join(p.strip().rstrip(",") for p in parts)


CLEAN_CTES = with_ctes(KEPT_LINES, DICTIONARY)
PANEL_CTES = with_ctes(KEPT_LINES, DICTIONARY, PANEL)
FORECAST_CTES = with_ctes(KEPT_LINES, DICTIONARY, PANEL, FORECAST_PANEL)
