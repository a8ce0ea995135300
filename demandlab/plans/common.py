"""Shared inputs of the jobs: typed tables, clean lines, dictionary and panels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import clean as C
from demandlab.operators import panel as P
from demandlab.sources.tables import read_table

CALENDAR = P.DEFAULT_CALENDAR


@dataclass
class Inputs:
    """Lazy views of one data folder; nothing is read until an action runs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def lines(self) -> DataFrame:
        return self.table("report_lines")

    @property
    def aliases(self) -> DataFrame:
        return self.table("item_aliases")

    @property
    def exclusions(self) -> DataFrame:
        return self.table("forecast_exclusions")

    def kept(self) -> DataFrame:
        return C.kept_lines(self.lines, self.aliases)

    def clean(self) -> tuple[DataFrame, DataFrame]:
        return C.clean_lines(self.lines, self.aliases)

    def panel(self) -> tuple[DataFrame, DataFrame]:
        """``(panel, dictionary)`` over the standard calendar, from one scan of the lines."""
        return P.panel_from_lines(self.lines, self.aliases, CALENDAR)

    def forecast_panel(self) -> DataFrame:
        panel, dictionary = self.panel()
        return P.forecast_items(panel, dictionary, self.exclusions)


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)
