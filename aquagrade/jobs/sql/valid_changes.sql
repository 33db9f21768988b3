-- The distinct changes that can be applied.
SELECT DISTINCT *
FROM result_changes
WHERE change_op IN ('I', 'U', 'D') AND result_id IS NOT NULL AND changed_at IS NOT NULL
