-- The usable rows by their category under the current and the candidate model.
WITH trail_rows AS (FROM breadcrumbs),
chosen_models AS (SELECT unnest(['current', 'candidate']) AS model_name),
${rollups}
SELECT if(complete.density > 0, complete.category_id, -1) AS current_id,
       if(best.density > 0, best.category_id, -1) AS candidate_id,
       count(*) AS row_count, sum(no_items)::BIGINT AS no_items, count(DISTINCT bread_crumbs) AS trails
FROM complete JOIN best USING (text_no)
WHERE complete.model_name = 'current' AND best.model_name = 'candidate' AND no_items > 0 GROUP BY ALL
