-- Each event once, with the four parts of each URI that is well-formed.
SELECT DISTINCT *,
    IF(regexp_full_match(COLUMNS('(.*)_uri$'), '[^/]+://[^/]+/[^/]+/[^/]+'),
        string_split(replace(COLUMNS('(.*)_uri$'), '://', '/'), '/'), NULL) AS '\1_parts'
FROM cicd_events
