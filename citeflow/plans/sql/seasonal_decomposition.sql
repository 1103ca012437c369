WITH counts AS (
    SELECT n, (2020 + n // 12)::INT AS year, (n % 12 + 1)::INT AS month, count(day) AS ticket_count
    FROM range(48) months(n) LEFT JOIN dated ON (year(day) - 2020) * 12 + month(day) - 1 = n
    GROUP BY ALL
), smoothed AS (
    SELECT *, CASE WHEN n BETWEEN 6 AND 41 THEN (
        SELECT sum(other.ticket_count / CASE WHEN abs(other.n - this.n) = 6 THEN 2 ELSE 1 END) / 12
        FROM counts other WHERE abs(other.n - this.n) <= 6) END AS trend
    FROM counts this
), indexes AS (
    SELECT month, avg(ticket_count / trend) / nullif(avg(avg(ticket_count / trend)) OVER (), 0) AS seasonal_index
    FROM smoothed WHERE trend > 0 GROUP BY month
)
SELECT year, month, ticket_count, trend, seasonal_index,
    ticket_count / nullif(seasonal_index, 0) AS adjusted_count
FROM smoothed LEFT JOIN indexes USING (month)
