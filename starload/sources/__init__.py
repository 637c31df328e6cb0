"""Readers and writers: the data dictionary, extract files and JDBC tables."""

from starload.sources.dictionary import Dictionary, Field, dictionary_from_csv, read_dictionary
from starload.sources.extract import (
    bind_by_position,
    dated_batch,
    read_extract_csv,
    read_extract_table,
)

__all__ = [
    "Dictionary",
    "Field",
    "bind_by_position",
    "dated_batch",
    "dictionary_from_csv",
    "read_dictionary",
    "read_extract_csv",
    "read_extract_table",
]
