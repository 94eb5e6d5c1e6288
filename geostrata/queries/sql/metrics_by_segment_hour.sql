SELECT * FROM segment_hours
