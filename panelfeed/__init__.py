"""panelfeed: Spark jobs for area-by-year indicator panels and hourly generation feeds.

Batch side: wide indicator exports are cleaned, unpivoted, joined with an area
dimension and doctor counts, typed, and published as CSV folders and tables.
Feed side: API documents are flattened into per-series readings, differenced
against the previous hour, packed into JSON messages, and those messages are
loaded into a typed table and a CSV archive, in batch or with Structured
Streaming.

Every public function is a plain ``DataFrame -> DataFrame`` (or
``Column -> Column``) transform on Spark's public API; I/O sits at the edges
in :mod:`panelfeed.sources` and :mod:`panelfeed.sinks`.
"""

__version__ = "0.1.0"
