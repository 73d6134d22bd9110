-- The category behind the best class of each labelled trail.
WITH ${labelled_scores}
SELECT label_id, class_idx, category_id, category FROM trails
