"""Jobs over the monitoring tables, each taking (spark, tables_dir)."""
