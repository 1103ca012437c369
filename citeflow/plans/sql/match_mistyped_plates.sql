WITH written AS (
    SELECT license_plate, upper(regexp_replace(license_plate, '[^A-Za-z0-9]', '', 'g')) AS form,
        count(*) AS tickets
    FROM tickets ANTI JOIN automobiles USING (license_plate)
    GROUP BY ALL
), registered AS (
    SELECT DISTINCT license_plate AS plate,
        upper(regexp_replace(license_plate, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM automobiles
), compared AS (
    SELECT license_plate, tickets, plate, levenshtein(written.form, registered.form)::INT AS distance
    FROM written JOIN registered
        ON length(registered.form) BETWEEN length(written.form) - 1 AND length(written.form) + 1
    WHERE length(written.form) >= 4 AND length(registered.form) >= 4
)
SELECT license_plate, min(plate) AS suggested_plate, distance, count(*) AS candidates, tickets
FROM compared
WHERE distance <= 1
GROUP BY license_plate, distance, tickets
QUALIFY distance = min(distance) OVER (PARTITION BY license_plate)
