SELECT is_current, count(*) AS rows FROM @REPLAY(patient) GROUP BY is_current
