"""File parsers and table loaders, with one module per data provider.

`read_*` functions parse landed files into records without writing anything. `load_*` functions write the
records to a warehouse and return a `Load`, which also reports the rejected records.
"""


class NoValidInput(RuntimeError):
    """Raised when a job finds no readable input, usually because the download failed."""
