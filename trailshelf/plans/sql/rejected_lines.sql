-- The invalid export lines with their reasons.
WITH ${judged_lines}
SELECT line_id, file_name, line_no, reason, raw_line FROM judged_lines WHERE reason IS NOT NULL
