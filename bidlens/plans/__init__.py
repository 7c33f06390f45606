"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
workload's tables (``tracking_log``, ``zones``, ``countries``,
``device_types``, ``api_responses`` as ``<name>.parquet``) and returns a
DataFrame; jobs that persist a table write it under the session's shared
checkpoint folder and return what they wrote, read back."""
