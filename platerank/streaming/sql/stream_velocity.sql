SELECT detected_at::DATE + ahead::INT AS as_of_date, place_id, count(*) AS updates,
       sum(new_rating::DECIMAL(9, 4) - old_rating::DECIMAL(9, 4))::DOUBLE AS net_change,
       net_change > 0 AS is_hot
FROM {{stg_cdc_events}}, range(31) AS days(ahead)
WHERE change_type = 'UPDATE' AND place_id IS NOT NULL AND old_rating + new_rating IS NOT NULL
  AND dayname(as_of_date) = 'Sunday'
GROUP BY 1, 2
