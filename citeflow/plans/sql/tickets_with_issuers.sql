SELECT valid.id, ticket_time, officer_id, last_name AS officer_last_name,
    profession AS officer_profession, fee
FROM valid JOIN people ON people.id = officer_id
