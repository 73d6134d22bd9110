-- The unit vector of each labelled trail.
WITH ${labelled_scores}
SELECT label_id, feature_idx, unit_value FROM trails JOIN vectors USING (text_no)
