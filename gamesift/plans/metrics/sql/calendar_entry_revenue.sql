WITH entries AS (
    SELECT document_id, date_start, CASE WHEN date_end >= date_start THEN date_end ELSE date_start END AS last_day
    FROM {{import_calendar_csv}}
), paid AS (SELECT * FROM {{valued_events}} WHERE is_paid)
SELECT document_id, date_start, last_day, count(event_id) AS purchases, count(DISTINCT distinct_id) AS payers,
       coalesce(sum(purchase_usd), 0)::DOUBLE AS revenue
FROM entries LEFT JOIN paid ON event_date BETWEEN date_start AND last_day
GROUP BY ALL
