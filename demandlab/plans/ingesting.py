"""Jobs that read the uploaded workbook reports (``report_files`` and ``report_cells``, or the files in ``report_workbooks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import ingest as IG
from demandlab.plans.common import inputs
from demandlab.session import scratch_path
from demandlab.sources import workbooks


def _sources(spark: SparkSession, data_dir: str):
    src = inputs(spark, data_dir)
    return src, src.table("report_files"), src.table("report_cells")


def decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(workbook_id, row_idx, cells, problem)``: sheet rows of every uploaded file, and why a file has none."""
    files = inputs(spark, data_dir).table("report_workbooks")
    rows = workbooks.decode_workbooks(files.select(F.col("workbook_id").cast("string").alias("path"), "content"))
    return rows.select(F.col("file").cast("long").alias("workbook_id"), "row_idx", "cells", "problem")


def locate_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and column of each uploaded sheet, found by the anchor cell DATE."""
    _, _, cells = _sources(spark, data_dir)
    return IG.locate_headers(cells)


_HEADERS_CTE = """
hdr_probe AS (
    SELECT file_id, row_idx, list_position(cells, 'DATE') AS pos FROM report_cells WHERE row_idx < 12
),
hdr_found AS (
    SELECT file_id, min(row_idx) AS header_row, arg_min(pos, row_idx) AS pos
    FROM hdr_probe WHERE pos IS NOT NULL AND pos > 0 GROUP BY file_id
),
headers AS (
    SELECT f.file_id, CAST(h.header_row AS INTEGER) AS header_row, CAST(h.pos - 1 AS INTEGER) AS header_col
    FROM (SELECT DISTINCT file_id FROM report_cells) f LEFT JOIN hdr_found h ON f.file_id = h.file_id
),
hdr_cells AS (
    SELECT c.file_id, any_value(c.cells) AS hdr
    FROM report_cells c JOIN headers h ON c.file_id = h.file_id AND c.row_idx = h.header_row
    GROUP BY c.file_id
),
layout AS (
    SELECT r.file_id, r.file_name, h.header_row, h.header_col,
           CAST(list_position(c.hdr, 'ITEM DESCRIPTION') - 1 AS INTEGER) AS item_col,
           CAST(list_position(c.hdr, 'DEPARTMENT') - 1 AS INTEGER) AS department_col,
           CASE WHEN h.header_row IS NULL THEN 'no_date_header'
                WHEN COALESCE(list_position(c.hdr, 'ITEM DESCRIPTION'), 0) = 0 THEN 'no_item_header'
                WHEN COALESCE(list_position(c.hdr, 'DEPARTMENT'), 0) = 0 THEN 'no_department_header'
           END AS reason
    FROM report_files r LEFT JOIN headers h ON r.file_id = h.file_id LEFT JOIN hdr_cells c ON r.file_id = c.file_id
)"""

LOCATE_REPORT_HEADERS_SQL = "WITH" + _HEADERS_CTE + "\nSELECT file_id, header_row, header_col FROM headers"


def unreadable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that cannot be read, with the first missing header as reason."""
    _, files, cells = _sources(spark, data_dir)
    return IG.unreadable_reports(files, cells)


UNREADABLE_REPORTS_SQL = "WITH" + _HEADERS_CTE + "\nSELECT file_id, file_name, reason FROM layout WHERE reason IS NOT NULL"

_NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"

_CANDIDATES_CTE = """
picked AS (
    SELECT c.file_id, c.row_idx,
           c.cells[l.header_col + 1] AS d_txt, c.cells[l.item_col + 1] AS item_desc, c.cells[l.item_col + 2] AS pack_text,
           c.cells[l.department_col - 2] AS c_txt, c.cells[l.department_col - 1] AS p_txt, c.cells[l.department_col] AS a_txt
    FROM report_cells c JOIN layout l ON c.file_id = l.file_id
    WHERE l.reason IS NULL AND c.row_idx > l.header_row
),
typed AS (
    SELECT file_id, row_idx, d_txt, c_txt, p_txt,
           -- try_strptime skips blanks around a date, but a date cell counts as written
           CASE WHEN NOT regexp_matches(d_txt, '^[[:space:]]|[[:space:]]$') THEN
               COALESCE(CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE),
                        CAST(try_strptime(d_txt, '%Y-%m-%d %H:%M:%S') AS DATE),
                        CAST(try_strptime(d_txt, '%m/%d/%Y') AS DATE),
                        CASE WHEN regexp_full_match(d_txt, '[0-9]+') AND TRY_CAST(d_txt AS INTEGER) <= 2958465
                             THEN CAST(DATE '1899-12-30' + TRY_CAST(d_txt AS INTEGER) AS DATE) END)
           END AS sale_date,
           item_desc, pack_text,
           CASE WHEN regexp_full_match(replace(c_txt, ',', ''), '{number}') THEN TRY_CAST(replace(c_txt, ',', '') AS DOUBLE) END AS n_case,
           CASE WHEN regexp_full_match(replace(p_txt, ',', ''), '{number}') THEN TRY_CAST(replace(p_txt, ',', '') AS DOUBLE) END AS n_piece,
           CASE WHEN regexp_full_match(replace(a_txt, ',', ''), '{number}') THEN TRY_CAST(replace(a_txt, ',', '') AS DECIMAL(18, 2)) END AS amount
    FROM picked WHERE d_txt IS NOT NULL AND a_txt IS NOT NULL
),
candidates AS (
    SELECT file_id, row_idx, sale_date, item_desc, pack_text, n_case, n_piece, amount,
           (sale_date IS NOT NULL AND (c_txt IS NULL OR n_case IS NOT NULL)
            AND (p_txt IS NULL OR n_piece IS NOT NULL) AND amount IS NOT NULL) AS valid
    FROM typed
)""".replace("{number}", _NUMBER)


def extract_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed date, description, pack, case, piece and amount cells below each readable header."""
    _, files, cells = _sources(spark, data_dir)
    return IG.extract_rows(cells, IG.header_layout(files, cells))


EXTRACT_REPORT_ROWS_SQL = (
    "WITH"
    + _HEADERS_CTE
    + ","
    + _CANDIDATES_CTE
    + "\nSELECT file_id, row_idx, sale_date, item_desc, pack_text, n_case, n_piece, amount, valid FROM candidates"
)


def ingest_workbook_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, typed sales lines with item ids from the latest upload of every workbook file.

    Writes ``clean_sales``, ``item_dictionary`` and ``quarantine`` (damaged and unreadable files, and rows with
    bad cells, each with a reason) under ``out_dir``, by default a new folder in the shared checkpoint folder,
    and returns the first.
    """
    out_dir = out_dir or scratch_path(spark, "workbooks")
    src = inputs(spark, data_dir)
    IG.write_outputs(IG.ingest_workbooks(src.table("report_workbooks"), src.aliases), out_dir)
    return spark.read.parquet(f"{out_dir}/clean_sales")


def latest_report_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload that replaces all earlier ones per file name, with the upload count."""
    _, files, _ = _sources(spark, data_dir)
    return IG.latest_uploads(files)


_LATEST_CTE = """
latest AS (
    SELECT file_name, arg_max(file_id, (uploaded_at, file_id)) AS file_id, max(uploaded_at) AS uploaded_at,
           COUNT(*) AS uploads
    FROM report_files GROUP BY file_name
)"""

LATEST_REPORT_UPLOADS_SQL = "WITH" + _LATEST_CTE + "\nSELECT file_name, file_id, uploaded_at, uploads FROM latest"


def ingest_sales_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, typed sales lines with item ids from the latest readable upload of every report.

    Writes ``clean_sales``, ``item_dictionary``, ``unreadable_reports`` and ``quarantined_rows``
    under ``out_dir`` (by default a new folder in the shared checkpoint folder) and returns the first.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    src, files, cells = _sources(spark, data_dir)
    IG.write_outputs(IG.ingest_reports(files, cells, src.aliases), out_dir)
    return spark.read.parquet(f"{out_dir}/clean_sales")


INGEST_SALES_REPORTS_SQL = (
    "WITH"
    + _HEADERS_CTE
    + ","
    + _CANDIDATES_CTE
    + ","
    + _LATEST_CTE
    + """,
kept AS (
    SELECT c.file_id, l.file_name, c.row_idx, c.sale_date, COALESCE(a.item_desc, c.item_desc) AS item_desc,
           TRY_CAST(regexp_extract(c.pack_text, '([0-9]+)', 1) AS INTEGER) AS pcs_per_case,
           c.n_case, c.n_piece, c.amount
    FROM candidates c
    JOIN latest l ON c.file_id = l.file_id
    LEFT JOIN item_aliases a ON c.item_desc = a.alias_desc
    WHERE c.valid AND COALESCE(regexp_matches(c.pack_text, '[0-9]'), false)
),
firsts AS (
    SELECT item_desc, file_name, row_idx FROM (
        SELECT item_desc, file_name, row_idx,
               row_number() OVER (PARTITION BY item_desc ORDER BY file_name, row_idx) AS rn FROM kept) WHERE rn = 1
),
dict AS (
    SELECT item_desc, 'S-' || CAST(row_number() OVER (ORDER BY file_name, row_idx, item_desc) AS VARCHAR) AS item
    FROM firsts
)
SELECT k.file_id, k.row_idx, k.sale_date, k.item_desc, k.pcs_per_case, k.n_case,
       COALESCE(k.n_piece, k.pcs_per_case * k.n_case) AS n_piece, k.amount, d.item
FROM kept k LEFT JOIN dict d ON k.item_desc IS NOT DISTINCT FROM d.item_desc"""
)


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ingested report's own total beside the sum of the lines that ingestion kept of it."""
    _, files, cells = _sources(spark, data_dir)
    return IG.reconcile_totals(files, cells)


RECONCILE_REPORT_TOTALS_SQL = (
    "WITH"
    + _HEADERS_CTE
    + ","
    + _CANDIDATES_CTE
    + ","
    + _LATEST_CTE
    + """,
ingested AS (
    SELECT file_id, SUM(amount) AS total FROM candidates
    WHERE valid AND COALESCE(regexp_matches(pack_text, '[0-9]'), false) GROUP BY file_id
),
total_rows AS (
    SELECT file_id, arg_max(COALESCE(a_txt, 'none'), row_idx) AS a_txt FROM picked WHERE item_desc = 'TOTAL' GROUP BY file_id
),
stated AS (
    SELECT file_id, CASE WHEN regexp_full_match(replace(a_txt, ',', ''), '{number}')
                         THEN TRY_CAST(replace(a_txt, ',', '') AS DECIMAL(18, 2)) END AS total FROM total_rows
)
SELECT l.file_id, l.file_name, f.branch, s.total AS stated_total,
       CAST(COALESCE(i.total, 0) AS DECIMAL(28, 2)) AS ingested_total,
       CAST(s.total - COALESCE(i.total, 0) AS DECIMAL(28, 2)) AS difference
FROM latest l JOIN layout y ON l.file_id = y.file_id AND y.reason IS NULL JOIN report_files f ON l.file_id = f.file_id
LEFT JOIN stated s ON l.file_id = s.file_id LEFT JOIN ingested i ON l.file_id = i.file_id""".replace("{number}", _NUMBER)
)
