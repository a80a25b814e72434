-- Valid survey answers (exactly 1 to 5) per question and whether the call has any.
WITH t AS (
  SELECT contactid,
         CAST(coalesce(attributes_question1response IN ('1', '2', '3', '4', '5'), false) AS INTEGER) AS q1,
         CAST(coalesce(attributes_question2response IN ('1', '2', '3', '4', '5'), false) AS INTEGER) AS q2,
         CAST(coalesce(attributes_question3response IN ('1', '2', '3', '4', '5'), false) AS INTEGER) AS q3,
         CAST(coalesce(attributes_question4response IN ('1', '2', '3', '4', '5'), false) AS INTEGER) AS q4,
         CAST(coalesce(attributes_question5response IN ('1', '2', '3', '4', '5'), false) AS INTEGER) AS q5
  FROM ctr_legs
)
SELECT contactid, q1, q2, q3, q4, q5, CAST(q1 + q2 + q3 + q4 + q5 > 0 AS INTEGER) AS pipe_flag_survey FROM t
