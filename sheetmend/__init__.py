"""sheetmend: merge, clean and audit tables from many sources with drifting
schemas, as Spark DataFrame operators whose corrections are replayable rule
tables."""

__version__ = "0.1.0"
