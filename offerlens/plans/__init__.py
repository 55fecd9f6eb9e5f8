"""Jobs: read tables, apply operators, write what needs keeping, and return the result.

Every job takes a session and a data folder. Its keyword arguments override single locations and set
parameters. Whatever has no location given is written to a new scratch folder, so a job never changes
anything that it wasn't pointed at.

Beside each module, ``*_sql`` states the same results in DuckDB SQL; the tests compare the two.
"""
