"""Reading raw inputs and writing documents."""

from talkshelf.sources.responses import read_saved_responses
from talkshelf.sources.tables import Tables, read_csv_strings, read_json_records, read_table
from talkshelf.sources.documents import store, write_documents, write_json_lines

__all__ = [
    "Tables",
    "read_csv_strings",
    "read_json_records",
    "read_saved_responses",
    "read_table",
    "store",
    "write_documents",
    "write_json_lines",
]
