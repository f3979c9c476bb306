"""Readers for the raw inputs and writers for results."""

from lexifield.sources.tables import read_table, spread, work_dir
from lexifield.sources.dump import review_docs, read_dump_lines
from lexifield.sources.stopwords import stop_list

__all__ = ["read_table", "spread", "work_dir", "review_docs", "read_dump_lines", "stop_list"]
