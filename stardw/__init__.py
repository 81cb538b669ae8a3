"""stardw: a star-schema warehouse for a retail bank, built from Spark DataFrame operators.

Raw landing tables become current-state snapshots, Type 1, 2 and 3
dimensions with deterministic surrogate keys, a calendar, and event facts
whose keys are resolved as of each event's time; marts, audits and
streaming loads sit on top.
"""

__version__ = "0.1.0"
