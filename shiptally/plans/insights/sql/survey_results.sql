-- uses: ingest_survey_responses
SELECT survey_id, question_id,
    IF(response_type IN ('LikertScale', 'MultipleChoice'), response, NULL) AS answer, response_type,
    count(*) AS responses,
    count(*) / sum(count(*)) OVER (PARTITION BY survey_id, question_id) AS share,
    avg(try_cast(regexp_extract(response, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE))
        FILTER (response_type = 'NumericEntry') AS mean_value
FROM ingest_survey_responses
WHERE response IS NOT NULL
GROUP BY 1, 2, 3, 4
