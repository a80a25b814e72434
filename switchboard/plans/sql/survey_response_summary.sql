-- Answers per survey question slot and response text, with whether the response is valid.
WITH d AS (SELECT DISTINCT * FROM ctr_legs), a AS (
  SELECT 1 AS question, attributes_question1response AS response FROM d
  UNION ALL SELECT 2, attributes_question2response FROM d
  UNION ALL SELECT 3, attributes_question3response FROM d
  UNION ALL SELECT 4, attributes_question4response FROM d
  UNION ALL SELECT 5, attributes_question5response FROM d
)
SELECT CAST(question AS INTEGER) AS question, response, count(*) AS n,
       response IN ('1', '2', '3', '4', '5') AS valid
FROM a WHERE response IS NOT NULL GROUP BY 1, 2
