-- uses: valid_posts
WITH surveys AS (
    SELECT uid_source AS survey_id, last(doc->>'data_name' ORDER BY seq) AS survey_name
    FROM valid_posts WHERE endpoint = 'survey_survey' GROUP BY ALL
), questions AS (
    SELECT uid_source AS question_id, last(doc->>'data_question' ORDER BY seq) AS question,
        last(doc->>'data_response_category' ORDER BY seq) AS response_type
    FROM valid_posts WHERE endpoint = 'survey_question' GROUP BY ALL
), responses AS (
    SELECT concat_ws('|', doc->>'data_uid', survey, question) AS id,
        first(survey ORDER BY seq) AS survey_id, first(question ORDER BY seq) AS question_id,
        first(doc->>'data_response' ORDER BY seq) AS response,
        CAST(first(doc->>'data_submitted_at' ORDER BY seq) AS TIMESTAMPTZ) AS submitted_at,
        last(origin ORDER BY seq) AS origin
    FROM valid_posts WHERE endpoint = 'survey_question_response' GROUP BY id
)
SELECT id, survey_id, question_id, survey_name, question, response_type, response, submitted_at,
    origin
FROM responses LEFT JOIN surveys USING (survey_id) LEFT JOIN questions USING (question_id)
