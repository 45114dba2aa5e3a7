WITH daily AS (SELECT * FROM {{ad_records}} WHERE feed = 'ads')
SELECT * EXCLUDE (feed, run_date)
FROM daily AS record
WHERE run_date - impression_date IN (1, 2)
  AND NOT EXISTS (
      SELECT 1 FROM (SELECT DISTINCT platform, run_date FROM daily) AS later
      WHERE later.platform = record.platform AND later.run_date > record.run_date
        AND later.run_date <= record.impression_date + 2)
