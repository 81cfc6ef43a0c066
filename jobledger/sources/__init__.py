"""Reading raw exports and writing warehouse layers."""

from jobledger.sources.raw import RAW_COLUMNS, read_raw, read_raw_tables, raw_load_audit
from jobledger.sources.layers import LayerStore, scratch_dir

__all__ = ["RAW_COLUMNS", "read_raw", "read_raw_tables", "raw_load_audit", "LayerStore", "scratch_dir"]
