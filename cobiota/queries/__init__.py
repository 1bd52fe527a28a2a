"""Ready-made analyses. Each takes a session and a snapshot folder and returns a DataFrame.

They double as worked examples of the operators and jobs. Those that write do so in a trial store in the
shared checkpoint folder, never in the snapshot. Beside a module, ``<module>_sql`` states the same results in
DuckDB's SQL where that is possible, and the tests hold the two to each other.
"""
