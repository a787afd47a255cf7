"""End-to-end views and jobs.

Each public function named after a result takes ``(spark, folder)`` (plus
optional parameters), reads the input tables of ``folder`` and returns a
lazy DataFrame.  The ``*_view`` functions below them take DataFrames, so a
caller can feed its own inputs.
"""
