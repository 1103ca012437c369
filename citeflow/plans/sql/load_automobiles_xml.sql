SELECT * EXCLUDE (file_name) FROM file_automobiles
