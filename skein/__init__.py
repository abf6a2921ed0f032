"""skein: batch and streaming analytics over raw landed text lines, on Spark.

The package turns landing tables of raw lines into word counts, sorted and
deduplicated integer pairs, per-key minimums, rectangle area reports,
temperature rankings and friend-of-friend suggestions, using built-in Spark
expressions so that the same code runs on a laptop or a cluster.

Layout:

- ``skein.functions``: column expressions (tokens, strict integers, lenient dates).
- ``skein.sources``: landing tables, line parsers, text/compressed/SequenceFile readers.
- ``skein.sinks``: unquoted delimited text outputs, routed by bucket.
- ``skein.operators``: DataFrame-to-DataFrame building blocks.
- ``skein.plans``: the named queries over a folder of tables, and the batch jobs.
- ``skein.streaming``: continuously updated results over arriving line files.
"""
