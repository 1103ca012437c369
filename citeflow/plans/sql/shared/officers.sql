SELECT * FROM people WHERE profession = 'Police Officer'
