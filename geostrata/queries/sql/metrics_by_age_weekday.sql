SELECT * FROM age_weekdays
