WITH RECURSIVE links AS (
    SELECT DISTINCT activity_id, group_id
    FROM memberships
    WHERE activity_id IS NOT NULL AND group_id IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.group_id AS near, b.group_id AS far
    FROM links a JOIN links b USING (activity_id)
), reached(group_id, other) AS (
    SELECT near, far FROM pairs
    UNION
    SELECT group_id, far FROM reached JOIN pairs ON near = other
), bundles AS (
    SELECT group_id, min(other) AS bundle_id FROM reached GROUP BY group_id
), sizes AS (
    SELECT bundle_id, count(DISTINCT group_id) AS n_groups,
           count(DISTINCT activity_id) AS n_activities
    FROM bundles JOIN links USING (group_id)
    GROUP BY bundle_id
)
SELECT group_id, bundle_id, n_groups, n_activities FROM bundles JOIN sizes USING (bundle_id)
