"""kindred: a Spark-native related-articles engine.

Stored web pages become posts, posts become TF-IDF vectors, and an exact,
distributed cosine-similarity join finds each post's closest neighbours.
Crawl bookkeeping (link extraction, URL resolution, frontier admission,
politeness slots, fetch-log digestion) and the file exchange formats of a
crawl (URL lists, metadata CSV, body files, JSON Lines) are DataFrame jobs
too.  The package never fetches pages itself.

Layout:
    sources/    readers and writers with declared schemas
    functions/  Column -> Column expressions (text, URLs) and the per-row HTML helper
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs that chain operators over a folder of tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
