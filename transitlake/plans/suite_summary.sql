-- after evaluated.part.sql
SELECT suite,
       CAST(COUNT(*) FILTER (WHERE success) AS INTEGER) AS passed,
       CAST(COUNT(*) AS INTEGER) AS total,
       COALESCE(LIST(check_type ORDER BY position) FILTER (WHERE NOT success), []) AS failed_types
FROM evaluated
GROUP BY suite
