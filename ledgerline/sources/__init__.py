"""Inputs and outputs: Parquet tables, landed export files, CSV export."""

from ledgerline.sources.tables import BookInputs, load_inputs, read_table
from ledgerline.sources.store import TableStore, work_root

__all__ = ["BookInputs", "TableStore", "load_inputs", "read_table", "work_root"]
