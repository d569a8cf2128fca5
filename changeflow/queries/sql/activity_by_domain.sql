SELECT coalesce(meta.domain, server_name) AS domain, count(*) AS event_count,
       count(*) FILTER (type = 'edit') AS edits,
       count(*) FILTER (type = 'new') AS new_pages,
       count(*) FILTER (type = 'log') AS log_events,
       count(*) FILTER (type = 'categorize') AS categorizations,
       event_count - edits - new_pages - log_events - categorizations AS other_events
FROM change_history
GROUP BY 1
