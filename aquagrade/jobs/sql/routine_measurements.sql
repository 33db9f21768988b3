-- The finite values of known characteristics from ordinary samples.
SELECT *
FROM results JOIN activities USING (activity_id)
WHERE isfinite(result_value) AND char_id IS NOT NULL
  AND activity_type IN ('FM', 'FMC', 'FMDL', 'LSR')
