-- after evaluated.part.sql
SELECT suite, column_name, CAST(min_value AS DOUBLE) AS min_value, CAST(max_value AS DOUBLE) AS max_value,
       CAST(observed AS BIGINT) AS unexpected, success
FROM evaluated WHERE check_type = 'expect_column_values_to_be_between'
