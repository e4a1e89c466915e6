WITH places AS (SELECT place_id, photo_url, {{tracked_image}} AS image FROM raw_restaurants),
     state AS (SELECT place_id, {{tracked_image}} AS image FROM restaurant_hashes),
     photos AS (SELECT place_id, photo_resource_name AS photo_url FROM raw_restaurant_photos),
     events AS (FROM cdc_events WHERE place_id IS NOT NULL)
SELECT place_id, 'no_state' AS problem FROM places ANTI JOIN state USING (place_id)
UNION
SELECT place_id, 'state_differs' FROM places JOIN state USING (place_id)
WHERE places.image <> state.image
UNION
SELECT place_id, 'no_insert'
FROM places ANTI JOIN (FROM events WHERE change_type = 'INSERT') USING (place_id)
UNION
SELECT place_id, 'photo_differs' FROM places ANTI JOIN photos USING (place_id, photo_url)
WHERE photo_url <> ''
UNION
SELECT place_id, 'orphan_state' FROM state ANTI JOIN places USING (place_id)
UNION
SELECT place_id, 'orphan_photo' FROM photos ANTI JOIN places USING (place_id)
UNION
SELECT place_id, 'orphan_events' FROM events ANTI JOIN places USING (place_id)
