-- The activities that grading reads. Variants of grading replace this statement.
SELECT * FROM activities
