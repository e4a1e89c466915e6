WITH entries AS (
    SELECT DISTINCT place_id, regexp_extract(
        trim(regexp_replace(unnest(hours), '[\s\v\x85\pZ]+', ' ', 'g')),
        '^(\w+): (.*)$', ['day', 'rest']) AS entry
    FROM raw_restaurants
), spans AS (
    SELECT *, regexp_extract(
        unnest(split(if(entry.rest = 'Open 24 hours', '12:00 AM - 12:00 AM', entry.rest), ', ')),
        '^((?:1[0-2]|[1-9]):[0-5]\d)( [AP]M)? [–-] ((?:1[0-2]|[1-9]):[0-5]\d)( [AP]M)$',
        ['opens', 'opens_half', 'closes', 'closes_half']) AS span
    FROM entries
), timed AS (
    SELECT place_id, list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                                    'Saturday', 'Sunday'], entry.day) AS weekday,
           [(epoch(try_strptime(clock, '%I:%M %p')::TIME) / 60)::INT FOR clock IN [
               span.opens || coalesce(nullif(span.opens_half, ''), span.closes_half),
               span.closes || span.closes_half]] AS ends
    FROM spans
    QUALIFY bool_and(span.opens <> '') OVER (PARTITION BY place_id, entry)
)
SELECT DISTINCT place_id, weekday, ends[1] AS open_minute,
       ends[2] + if(ends[2] <= ends[1], 1440, 0) AS close_minute
FROM timed WHERE weekday IS NOT NULL
