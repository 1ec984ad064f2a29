"""Runnable jobs.

Every job takes a session and the folder of the input tables and returns its result. Jobs that
write also take `output_dir`; without one they write to a new folder under the shared checkpoint
folder. A `.sql` file states the result of the job of its name in DuckDB's dialect.
"""
