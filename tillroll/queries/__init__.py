"""Named queries: functions that take (spark, data_dir) and return a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`. The queries use the defaults in
`tillroll.settings`, and those that run a job publish its output to a new directory on shared scratch
storage. To override parameters or retain the output, call the operators and jobs directly.

Where a result can be expressed in plain SQL, a constant named after the query holds a reference
implementation in DuckDB's dialect, written for clarity rather than scale. The tests compare the two.
"""
