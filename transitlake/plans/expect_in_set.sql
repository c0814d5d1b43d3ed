-- after evaluated.part.sql
SELECT suite, column_name, CAST(observed AS BIGINT) AS unexpected, success
FROM evaluated WHERE check_type = 'expect_column_values_to_be_in_set'
