SELECT * FROM $apply_history
