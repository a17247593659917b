SELECT * FROM @REPLAY(condition) WHERE is_current
