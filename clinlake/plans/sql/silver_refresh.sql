SELECT * FROM @CURRENT(patient)
