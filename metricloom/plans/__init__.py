"""The batch jobs.

Every public function here is a job. It takes the session and a `source` (see
`metricloom.sources.tables`), has keyword arguments for the rest, and returns its result. A job
that stores anything takes an `output` folder and writes named tables inside it; without one it
uses a new folder in shared storage.

The `*_sql` modules state the same results in DuckDB SQL, written independently for the tests.
"""
