WITH RECURSIVE named AS (
    SELECT *, nullif(regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g'), '') AS plain_name
    FROM raw_restaurants
), links AS (
    SELECT a.place_id AS here, b.place_id AS there
    FROM named AS a JOIN named AS b USING (plain_name)
    WHERE {{metres_from_a_to_b}} <= 100
), reachable(place_id, other) AS (
    SELECT place_id, place_id FROM named
    UNION
    SELECT place_id, there FROM reachable JOIN links ON other = here
)
SELECT reachable.place_id, min(other) AS group_id, count(*) AS group_size,
       first(other ORDER BY review_count DESC NULLS LAST, other) AS keep_place_id
FROM reachable JOIN named ON other = named.place_id
GROUP BY ALL
