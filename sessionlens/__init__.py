"""sessionlens: web-log, session and audience analytics as Spark DataFrame jobs.

The package turns raw access-log lines into parsed and pseudonymized request
tables, cuts them into user sessions, rolls sessions up into engagement and
segment metrics, mines interests from profile text with exact, fuzzy and
prefix keyword rules, and expands interested audiences over a friendship
graph.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes them down.

Layout:

``sources``    readers and writers (log files, archives, session tables, sinks)
``functions``  ``Column`` helpers (page rules, tokens, hashing, time)
``operators``  table operators (parsing, filters, sessions, metrics, graph ...)
``plans``      named jobs of ``(spark, data_dir)`` that wire operators to tables
``streaming``  Structured Streaming versions of the sessionizer and counters
"""

__version__ = "0.1.0"
