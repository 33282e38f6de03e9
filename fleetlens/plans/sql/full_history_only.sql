SELECT id, span_start, datetime_to AS lastupdate FROM {{report_gap_extremes}}
