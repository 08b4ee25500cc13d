"""Named jobs over a folder of landed tables, the scheduled refresh, and
reference SQL for the jobs whose result SQL can state."""
