SELECT
    year,
    count(*) AS movie_count,
    avg(rating_score) AS avg_rating,
    (
        SELECT avg(rating_score) FROM films AS recent WHERE recent.year BETWEEN own.year::BIGINT - 4 AND own.year
    ) AS moving_avg_rating,
    (sum(count(*)) OVER (ORDER BY year))::BIGINT AS cumulative_count
FROM films AS own
GROUP BY year
