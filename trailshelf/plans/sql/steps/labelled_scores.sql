-- trails: every labelled trail with its best class; judged: those with both a trail and a label.
inputs AS (SELECT bread_crumbs AS text FROM labelled_trails),
chosen_models AS (SELECT 'current' AS model_name),
${scores},
trails AS (
    SELECT label_id, bread_crumbs, labelled_trails.category AS label, best.*
    FROM labelled_trails JOIN best ON text = coalesce(bread_crumbs, '')
),
judged AS (FROM trails WHERE bread_crumbs IS NOT NULL AND label IS NOT NULL)
