WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY
        file_name DESC, person_id DESC, license_plate DESC, color DESC, year DESC) AS place
    FROM (SELECT * FROM automobiles UNION ALL BY NAME SELECT * FROM file_automobiles)
    WHERE vin IS NOT NULL
), stored AS (
    SELECT * FROM candidates WHERE file_name IS NULL QUALIFY place = min(place) OVER (PARTITION BY vin)
)
SELECT winner.* EXCLUDE (file_name, place), stored.vin IS NULL AS is_new,
    NOT is_new AND winner.person_id IS DISTINCT FROM stored.person_id AS owner_changed,
    NOT is_new AND winner.license_plate IS DISTINCT FROM stored.license_plate AS plate_changed
FROM candidates winner LEFT JOIN stored ON stored.vin = winner.vin
WHERE winner.place = 1
