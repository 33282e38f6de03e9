SELECT id, lastupdate, gap_ms FROM {{report_deltas}}
