-- Log rows with their images as JSON objects, or null, and the numbers in these.
WITH documents AS (
    SELECT *,
           if(try(json_type(old_value)) = 'OBJECT', old_value, NULL) AS old,
           if(try(json_type(new_value)) = 'OBJECT', new_value, NULL) AS new
    FROM cdc_events
), numbered AS (
    SELECT *,
           [nullif(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') FOR text IN
               [new ->> 'rating', old ->> 'rating', new ->> 'review_count', old ->> 'review_count']
           ] AS numbers
    FROM documents
)
SELECT * EXCLUDE (numbers), numbers[1]::DOUBLE AS new_rating, numbers[2]::DOUBLE AS old_rating,
       round(numbers[3]::DECIMAL(38, 12))::BIGINT AS new_review_count,
       round(numbers[4]::DECIMAL(38, 12))::BIGINT AS old_review_count
FROM numbered
