"""Cleaning jobs over the exported sales lines (``report_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import clean as C
from demandlab.plans.common import inputs
from demandlab.plans.sql_fragments import CLEAN_CTES
from demandlab.session import scratch_path
from demandlab.sources.files import write_stage

LINE_COLUMNS = "line_id, loaded_at, sale_date, item_desc, pack_text, n_case, n_piece, amount, department"


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported lines that have both a sale date and an amount, unchanged."""
    return C.drop_incomplete(inputs(spark, data_dir).lines)


DROP_INCOMPLETE_LINES_SQL = f"""
SELECT {LINE_COLUMNS} FROM report_lines WHERE sale_date IS NOT NULL AND amount IS NOT NULL
"""


def apply_item_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported line with known misspelt descriptions replaced by the canonical name."""
    src = inputs(spark, data_dir)
    return C.apply_aliases(src.lines, src.aliases)


APPLY_ITEM_ALIASES_SQL = """
SELECT l.line_id, l.loaded_at, l.sale_date, COALESCE(a.item_desc, l.item_desc) AS item_desc,
       l.pack_text, l.n_case, l.n_piece, l.amount, l.department
FROM report_lines l LEFT JOIN item_aliases a ON l.item_desc = a.alias_desc
"""


def parse_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces per case for every distinct pack text."""
    return C.pack_sizes(inputs(spark, data_dir).lines)


PARSE_PACK_SIZE_SQL = """
SELECT pack_text, TRY_CAST(regexp_extract(pack_text, '([0-9]+)', 1) AS INTEGER) AS pcs_per_case
FROM (SELECT DISTINCT pack_text FROM report_lines WHERE pack_text IS NOT NULL)
"""


def impute_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of complete lines, imputed from cases times pack size when not typed."""
    lines = C.parse_pack_size(C.drop_incomplete(inputs(spark, data_dir).lines))
    return C.impute_pieces(lines, out="pieces").select(
        "line_id", "loaded_at", "n_case", "n_piece", "pcs_per_case", "pieces"
    )


IMPUTE_PIECES_SQL = """
SELECT line_id, loaded_at, n_case, n_piece, pcs_per_case, COALESCE(n_piece, pcs_per_case * n_case) AS pieces
FROM (SELECT *, TRY_CAST(regexp_extract(pack_text, '([0-9]+)', 1) AS INTEGER) AS pcs_per_case
      FROM report_lines WHERE sale_date IS NOT NULL AND amount IS NOT NULL)
"""


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids ``S-<n>`` for the descriptions of kept lines, in order of first appearance."""
    return C.item_dictionary(inputs(spark, data_dir).kept())


ITEM_DICTIONARY_SQL = CLEAN_CTES + "\nSELECT item_desc, item FROM dict"


def clean_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept exported lines, aliased, with pack size, imputed pieces and item id.

    Writes ``clean_lines``, ``item_dictionary`` and ``rejected_lines`` (every other line with the
    rule it breaks) under ``out_dir``, by default a new folder in the shared checkpoint folder,
    and returns the first.
    """
    out_dir = out_dir or scratch_path(spark, "clean")
    src = inputs(spark, data_dir)
    clean, dictionary = src.clean()
    write_stage(dictionary, f"{out_dir}/item_dictionary")
    write_stage(clean, f"{out_dir}/clean_lines")
    write_stage(C.rejected_lines(src.lines), f"{out_dir}/rejected_lines")
    return spark.read.parquet(f"{out_dir}/clean_lines")


CLEAN_REPORT_LINES_SQL = (
    CLEAN_CTES
    + """
SELECT line_id, loaded_at, sale_date, item_desc, n_case, n_piece, amount, department, pcs_per_case, item
FROM clean"""
)


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines per description as written, most frequent first, to spot misspellings."""
    return C.item_frequencies(inputs(spark, data_dir).lines)


ITEM_FREQUENCIES_SQL = """
SELECT item_desc, n, CAST(row_number() OVER (ORDER BY n DESC, item_desc) AS INTEGER) AS rank
FROM (SELECT item_desc, COUNT(*) AS n FROM report_lines
      WHERE sale_date IS NOT NULL AND amount IS NOT NULL AND item_desc IS NOT NULL GROUP BY item_desc)
"""


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded version of every line id, uncleaned."""
    return C.current_lines(inputs(spark, data_dir).lines)


CURRENT_LINES_SQL = f"""
SELECT {LINE_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM report_lines
) WHERE rn = 1
"""

_REASON = """CASE WHEN sale_date IS NULL THEN 'missing_date'
     WHEN amount IS NULL THEN 'missing_amount'
     WHEN COALESCE(regexp_matches(pack_text, '[0-9]'), false) THEN 'kept'
     ELSE 'pack_without_digits' END"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cleaning drops or quarantines, with the first rule they break."""
    return C.rejected_lines(inputs(spark, data_dir).lines)


REJECTED_LINES_SQL = f"""
SELECT * FROM (SELECT {LINE_COLUMNS}, {_REASON} AS reason FROM report_lines) WHERE reason <> 'kept'
"""


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of exported lines per cleaning outcome."""
    return C.line_quality_report(inputs(spark, data_dir).lines)


LINE_QUALITY_REPORT_SQL = f"""
WITH o AS (SELECT {_REASON} AS outcome FROM report_lines),
     n AS (SELECT COUNT(*) AS total FROM report_lines),
     k AS (SELECT * FROM (VALUES ('kept'), ('missing_date'), ('missing_amount'), ('pack_without_digits')) v(outcome))
SELECT k.outcome, CAST(COUNT(o.outcome) AS BIGINT) AS rows,
       CAST(COUNT(o.outcome) AS DOUBLE) / CAST(ANY_VALUE(n.total) AS DOUBLE) AS share
FROM k CROSS JOIN n LEFT JOIN o ON o.outcome = k.outcome
GROUP BY k.outcome
"""



def suggest_item_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of kept lines that are probably misspellings, each with the more frequent one it resembles."""
    kept = inputs(spark, data_dir).kept().where(F.col("item_desc").isNotNull())
    return C.suggest_aliases(kept.groupBy("item_desc").agg(F.count(F.lit(1)).alias("n")))


def month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sales month's totals move in later monthly runs, as late lines and corrections arrive."""
    return C.month_revisions(inputs(spark, data_dir).lines)


MONTH_REVISIONS_SQL = """
WITH versions AS (
    SELECT *, sale_date IS NOT NULL AND amount IS NOT NULL AND COALESCE(regexp_matches(pack_text, '[0-9]'), false) AS kept,
           CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           COALESCE(n_piece, TRY_CAST(regexp_extract(pack_text, '([0-9]+)', 1) AS INTEGER) * n_case) AS pieces
    FROM (SELECT DISTINCT ON (line_id, loaded_at) * FROM report_lines)
),
runs AS (
    SELECT CAST(r AS DATE) AS run_date, r + INTERVAL 6 HOUR AS at
    FROM (SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(least(loaded_at, COALESCE(CAST(sale_date AS TIMESTAMP), loaded_at)))) FROM report_lines),
        (SELECT date_trunc('month', max(loaded_at) - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH FROM report_lines),
        INTERVAL 1 MONTH)) AS r)
),
seen AS (
    SELECT r.run_date, v.*, row_number() OVER (PARTITION BY r.run_date, v.line_id ORDER BY v.loaded_at DESC) AS newest
    FROM runs r JOIN versions v ON v.loaded_at <= r.at
),
months AS (SELECT DISTINCT sale_month FROM versions WHERE kept)
SELECT m.sale_month, r.run_date, COUNT(s.line_id) AS lines, COALESCE(SUM(s.pieces), 0) AS demand,
       CAST(COALESCE(SUM(s.amount), 0) AS DECIMAL(28, 2)) AS amount
FROM months m JOIN runs r ON r.run_date > m.sale_month
LEFT JOIN seen s ON s.run_date = r.run_date AND s.sale_month = m.sale_month AND s.newest = 1 AND s.kept
GROUP BY m.sale_month, r.run_date
"""

__all__ = [
    "suggest_item_aliases",
    "month_revisions",
    "drop_incomplete_lines",
    "apply_item_aliases",
    "parse_pack_size",
    "impute_pieces",
    "item_dictionary",
    "clean_report_lines",
    "item_frequencies",
    "current_lines",
    "rejected_lines",
    "line_quality_report",
]
