-- The best class of each labelled trail.
WITH ${labelled_scores}
SELECT label_id, class_idx, confidence FROM trails
