SELECT * FROM subject_threshold
