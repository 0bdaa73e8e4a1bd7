"""DataFrame-to-DataFrame operators over keyed records.

Records follow one column convention: ``seq`` (log position, unique per
record, comparable across joined inputs), ``key`` (nullable), ``value``
(nullable; null is a delete when the records are read as a table) and
optionally ``ts``.  Stateless operators work on batch and streaming
DataFrames alike.
"""
