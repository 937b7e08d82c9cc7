"""The catalogue's jobs bound to a folder of input tables.

Every function here takes a session and the folder holding the raw inputs
(``<base>/<table>.parquet``) and returns a lazy DataFrame; the caller
collects it or writes it. ``write_*`` functions run a job and store its
output, replacing any earlier output.
"""
