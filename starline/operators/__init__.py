"""Reusable table operators: key merges, gapless sequence ids, distributed
fill-forward, joins, sinks and table loads, quality checks and profiling."""
