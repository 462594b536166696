"""fillgauge: completeness scoring of nested field-trial documents on Spark.

The library picks changed documents from a change log or a key list, routes
each one to the completeness rules of its type, checks every mapped field
through nested lists and computes weighted completeness scores with the list
of missing fields.  It also keeps a result history, writes audit tables,
replays the run schedule and answers parent-child lineage questions.  Every
job is a DataFrame plan; the only Python UDFs are the zlib codec of the
result offload.
"""

__version__ = "0.1.0"
