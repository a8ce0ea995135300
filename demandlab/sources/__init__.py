"""Sources and sinks: typed table reads, workbook decoding, CSV, Parquet stages, publishing."""

from demandlab.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
