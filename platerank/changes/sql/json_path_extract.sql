WITH events AS {{parsed_events}}
SELECT event_id, 'old' AS side, old IS NOT NULL AS readable, old_rating AS rating,
       old_review_count AS review_count
FROM events
UNION ALL
SELECT event_id, 'new', new IS NOT NULL, new_rating, new_review_count FROM events
