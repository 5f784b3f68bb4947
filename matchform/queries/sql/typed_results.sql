-- uses: deliveries
SELECT *
FROM deliveries
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
