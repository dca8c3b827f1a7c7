"""tunelake: a star-schema toolkit for music-streaming logs, built on PySpark.

Raw inputs are a song catalogue (JSON records) and a listening log (JSON lines or CSV).
The library cleans them, matches plays to catalogue songs, builds the ``songs``,
``artists``, ``users``, ``time`` and ``songplays`` tables, loads them with conflict
handling, answers analytic queries and checks data quality.  Every operator is a
function from DataFrames to DataFrames, so Catalyst plans each output as one job.
"""

__version__ = "0.1.0"
