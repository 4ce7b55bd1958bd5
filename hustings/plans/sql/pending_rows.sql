SELECT * EXCLUDE (uploaded) FROM ads WHERE NOT uploaded
