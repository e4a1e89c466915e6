-- Each response once, with the reason why it failed or else its array of results.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM search_responses
)
SELECT * EXCLUDE (document),
       CASE WHEN error IS NOT NULL THEN 'error'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
              OR json_type(document, '$.places') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
       END AS reason,
       CASE WHEN reason IS NULL THEN json_extract(document, '$.places[*]') END AS results
FROM parsed
