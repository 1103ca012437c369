SELECT * FROM officers
