"""Batch jobs and reports. Each public function takes ``(spark, tables_dir)``."""
