"""tablestakes: poker tournament hand histories as Spark DataFrame jobs.

The library turns folders of raw tournament logs into a validated table with
one row per seated player per hand (``player_hands``), models that table as a
star schema (an event fact plus three dimensions) and produces pseudonymized
copies for sharing.  Every job takes and returns DataFrames; nothing is
collected to the driver.

Subpackages:

* ``sources``    reading raw log folders and converted tables
* ``functions``  column-expression builders (text, times, cards, levels, hashing)
* ``operators``  the jobs: splitting, extraction, validation, events, strength,
                 dimensions, privacy and reports
* ``plans``      whole batch jobs that write tables (convert, model, share)
* ``streaming``  incremental ingest of delivered logs
"""

__version__ = "0.1.0"
