WITH months AS (
    SELECT year(first_day) AS year, month(first_day) AS month, strftime(first_day, '%b') AS name,
        count(day) AS tickets
    FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS calendar (first_day)
    LEFT JOIN dated ON date_trunc('month', day) = first_day
    GROUP BY ALL
), compared AS (
    SELECT 'month' AS kind, month AS position, name AS period, sum(tickets) AS ticket_count,
        avg(sum(tickets)) OVER () AS usual
    FROM months GROUP BY month, name
    UNION ALL
    SELECT 'season', season, ['winter', 'spring', 'summer', 'autumn'][season + 1], sum(tickets),
        avg(sum(tickets)) OVER ()
    FROM (SELECT month % 12 // 3 AS season, tickets FROM months) GROUP BY season
    UNION ALL
    SELECT 'year', year, year::VARCHAR, sum(tickets), lag(sum(tickets)) OVER (ORDER BY year)
    FROM months GROUP BY year
)
SELECT kind, 'highest' AS extreme, period, ticket_count::BIGINT AS ticket_count, ticket_count / usual AS ratio
FROM compared WHERE usual > 0
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY ticket_count / usual DESC, position) = 1
UNION ALL
SELECT kind, 'lowest', period, ticket_count::BIGINT, ticket_count / usual
FROM compared WHERE usual > 0
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY ticket_count / usual, position) = 1
