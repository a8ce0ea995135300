"""DataFrame operators: cleaning, ingest, panel, description, forecasting, evaluation, planning."""
