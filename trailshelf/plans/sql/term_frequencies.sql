-- The feature counts of each labelled trail, by index.
WITH ${labelled_scores}
SELECT label_id, feature_idx, occurrences FROM trails JOIN vectors USING (text_no)
