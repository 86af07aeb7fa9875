SELECT client_id, event_date, count(*) AS n_events,
       coalesce(list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))), []) AS sources
FROM dispute_events
WHERE kind = 'alert' AND event_date BETWEEN DATE '2026-04-24' AND DATE '2026-04-30'
GROUP BY 1, 2
