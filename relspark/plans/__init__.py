"""Named jobs over the lab tables.

Every job is a function ``(spark, base, **params)`` that reads the tables it
needs from folder ``base`` and returns a DataFrame. Jobs that write tables take
an ``out`` folder (default: a fresh folder under the session's checkpoint
folder) and return what they read back from it.
"""
