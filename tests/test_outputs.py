"""Round trips of the sinks and reruns of the staged monthly refresh."""

from __future__ import annotations

import os
import shutil

from demandlab.operators import describe as D
from demandlab.plans import cleaning, outputs
from demandlab.plans.common import inputs
from demandlab.sources.sinks import CatalogTarget, JdbcTarget, publish
from demandlab.sources.tables import read_table


def _rows(df, cols=None):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, repr(v)) for v in row))


def test_parquet_stage_round_trip_and_rerun(spark, sf001, scratch):
    folder = os.path.join(scratch, "stage")
    first = outputs.stage_clean_lines(spark, sf001, folder)
    assert dict(first.dtypes)["sale_year"] == "int"
    first_rows = _rows(first)
    clean = cleaning.clean_report_lines(spark, sf001)
    assert _rows(first.drop("sale_year")) == _rows(clean.select(*first.drop("sale_year").columns))
    again = outputs.stage_clean_lines(spark, sf001, folder)
    assert _rows(again) == first_rows
    assert any(n.startswith("sale_year=") for n in os.listdir(folder))


def test_csv_round_trip_is_exact(spark, sf001, scratch):
    folder = os.path.join(scratch, "pareto")
    back = outputs.export_pareto_csv(spark, sf001, folder)
    panel, _ = inputs(spark, sf001).panel()
    assert back.dtypes == D.pareto(panel).dtypes
    assert _rows(back) == _rows(D.pareto(panel))
    # Texts with commas, quotes and accents, made up for the test.
    odd = spark.createDataFrame(
        [('A, "B"', 1.0000000000000002), ("CAFÉRA PIÑALUZ", None), (None, 0.1), ("line\nbreak", -0.0)], "t string, x double"
    )
    from demandlab.sources.files import read_csv, write_csv

    write_csv(odd, os.path.join(scratch, "odd"))
    assert _rows(read_csv(spark, os.path.join(scratch, "odd"), odd.schema)) == _rows(odd)


def test_clean_lines_are_published_without_a_copy(spark, sf001):
    tables = outputs.published_tables(spark, sf001)
    clean = tables["clean_report_lines"]
    assert any("report_lines.parquet" in file for file in clean.inputFiles())
    assert _rows(clean) == _rows(cleaning.clean_report_lines(spark, sf001), clean.columns)
    assert _rows(tables["item_dictionary"]) == _rows(cleaning.item_dictionary(spark, sf001), tables["item_dictionary"].columns)


def test_publish_to_catalog_and_jdbc(spark, scratch):
    tables = {
        "dates_table": spark.sql("SELECT DATE'2024-01-01' AS d, CAST(1.25 AS DECIMAL(18,2)) AS a, 'x' AS s"),
        "numbers_table": spark.range(5).selectExpr("id", "id * 1.5 AS v"),
    }
    cat = CatalogTarget(database="publish_test_db", location=os.path.join(scratch, "db"))
    counts = {r.table_name: r.rows for r in publish(spark, tables, cat).collect()}
    assert counts == {"dates_table": 1, "numbers_table": 5}
    assert dict(spark.table("publish_test_db.dates_table").dtypes)["d"] == "date"
    again = {r.table_name: r.rows for r in publish(spark, tables, cat).collect()}
    assert again == counts
    url = "jdbc:derby:memory:publish_test;create=true"
    jdbc = JdbcTarget(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert {r.table_name: r.rows for r in publish(spark, tables, jdbc).collect()} == counts


def test_cleaning_writes_every_line_once(spark, odd, scratch):
    clean = cleaning.clean_report_lines(spark, odd, scratch)
    rejected = spark.read.parquet(os.path.join(scratch, "rejected_lines"))
    assert clean.count() + rejected.count() == read_table(spark, odd, "report_lines").count()
    assert rejected.where("reason IS NULL").count() == 0
    dictionary = spark.read.parquet(os.path.join(scratch, "item_dictionary"))
    assert _rows(dictionary) == _rows(clean.select("item_desc", "item").distinct())
