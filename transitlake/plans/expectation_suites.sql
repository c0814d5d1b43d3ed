-- after evaluated.part.sql
SELECT suite, CAST(position AS INTEGER) AS position, check_type, column_name, CAST(observed AS BIGINT) AS observed, success
FROM evaluated
