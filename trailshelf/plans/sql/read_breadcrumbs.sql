-- The trails on the valid export lines.
WITH ${judged_lines}
FROM exported_trails
