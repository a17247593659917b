SELECT * FROM @REPLAY(patient)
