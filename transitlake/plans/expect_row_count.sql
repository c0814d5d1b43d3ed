-- after evaluated.part.sql
SELECT suite, CAST(observed AS BIGINT) AS row_count, CAST(min_value AS BIGINT) AS min_value,
       CAST(max_value AS BIGINT) AS max_value, success
FROM evaluated WHERE check_type = 'expect_table_row_count_to_be_between'
