-- The standard rules. Variants of grading replace this statement.
SELECT 10 AS min_percent, false AS chronological
