"""Jobs over a folder of stored tables: batch jobs, model jobs and streaming runs."""
