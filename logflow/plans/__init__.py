"""Named jobs. Each takes a session and the folder holding the tables
(``<base>/<table>.parquet``) plus keyword parameters, and returns a
DataFrame; nothing is collected to the driver."""
