SELECT * FROM @CURRENT(encounter)
